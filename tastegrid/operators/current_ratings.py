"""Maintain the current rating of each user-item pair from the rating history and subsequent events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tastegrid.model import PAIR_KEYS
from tastegrid.sources.keyed_table import KeyedTable
from tastegrid.sources.scratch import materialize
from tastegrid.sources.store import TableStore

PRECEDENCE = ("rated_at", "event_id", "rating")


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per user-item pair. Historical rows have a null `event_id`.

    Timestamp ties are broken by the larger event_id, then the larger rating. Nulls sort first, so a row
    without a timestamp is the oldest, and an event takes precedence over a historical row with the same
    timestamp. Duplicate input rows do not affect the result.
    """
    latest_df = rows.groupBy(*PAIR_KEYS).agg(F.max(struct(*PRECEDENCE)).alias("latest"))
    return latest_df.select(
        *PAIR_KEYS, "latest.rating", "latest.rated_at", "latest.event_id"
    )


def open_current_ratings_table(store: TableStore, history_df: DataFrame) -> KeyedTable:
    """Open the store's current ratings table, initializing it from `history_df` if it does not exist."""
    table = KeyedTable(
        store, "current_ratings", PAIR_KEYS, latest_per_pair, changes_win=True
    )
    if not table.exists():
        table.merge(history_df.withColumn("event_id", lit(None).cast("long")))
    return table


def upsert_events(table: KeyedTable, events_df: DataFrame) -> None:
    """Upsert the latest event per pair, writing it only if the pair is new or the event supersedes the stored row."""
    latest_df = materialize(latest_per_pair(events_df))
    stored_df = table.read_keys(latest_df.select(*PAIR_KEYS)).select(
        *PAIR_KEYS, struct(*PRECEDENCE).alias("stored")
    )
    is_newer = col("stored").isNull() | (struct(*PRECEDENCE) > col("stored"))
    updates_df = materialize(
        latest_df.join(stored_df, list(PAIR_KEYS), "left")
        .filter(is_newer)
        .drop("stored")
    )
    if not updates_df.isEmpty():
        table.merge(updates_df)
