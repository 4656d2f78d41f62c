"""Streaming metrics for rating data and prediction accuracy."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    current_timestamp,
    date_sub,
    explode,
    lit,
    pmod,
    sequence,
    trunc,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tastegrid.functions.ratings import density_pct, is_valid_row, squared_error
from tastegrid.model import PAIR_KEYS, FactorModel
from tastegrid.operators.partitioning import get_shuffle_partitions
from tastegrid.operators.scoring import predict_with_status
from tastegrid.sources.store import TableStore
from tastegrid.streaming.events import deduplicate_events
from tastegrid.streaming.sinks import Progress, commit_each_batch

USER_SLOTS_PER_PARTITION = 64


def track_profile(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain the single-row `profile` table of exact counts, matrix dimensions and density.

    Each batch contributes only previously unseen event, user and item IDs.
    """

    def process_batch(new_ids: DataFrame, progress: Progress) -> None:
        metrics = new_ids.selectExpr(
            "IF(kind = 'event', 1L, 0L) AS n_ratings",
            "IF(kind = 'user', 1L, 0L) AS n_users",
            "IF(kind = 'item', 1L, 0L) AS n_items",
            "IF(kind = 'user', id, NULL) AS max_user_id",
            "IF(kind = 'item', id, NULL) AS max_item_id",
        )
        profile = _union_with_stored(metrics, store, "profile").agg(
            *(_sum_or_zero(name) for name in ("n_ratings", "n_users", "n_items")),
            *(F.max(name).alias(name) for name in ("max_user_id", "max_item_id")),
        )
        store.commit(
            replace={"profile": profile.withColumn("density_pct", density_pct())},
            properties=progress,
        )

    ids = events.filter(is_valid_row()).selectExpr(
        "stack(3, 'event', event_id, 'user', user_id, 'item', item_id) AS (kind, id)"
    )
    return commit_each_batch(_deduplicate_stream(ids), store, process_batch).outputMode(
        "update"
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row in the micro-batch where it first appears. Requires update output mode.

    `dropDuplicates` would send every occurrence of a hot key to one task, whereas partial aggregation
    reduces them before the shuffle. Each batch has a single timestamp, which is preserved on replay.
    """
    grouped = df.withColumn("batch_time", current_timestamp()).groupBy(*df.columns)
    time_ranges = grouped.agg(
        F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen")
    )
    return time_ranges.filter("first_seen = last_seen").select(*df.columns)


def track_daily_error(
    events: DataFrame, model: FactorModel, store: TableStore
) -> DataStreamWriter:
    """Maintain the `daily_error` table of event counts, scored counts and prediction error by rating date.

    The table stores the sums used for each mean, so arbitrarily late events still update the correct day.
    """

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        metrics = predict_with_status(batch, model.needed_for(batch)).select(
            "rated_on",
            lit(1).alias("n_events"),
            col("prediction").isNotNull().cast("long").alias("n_scored"),
            squared_error().alias("sse"),
        )
        by_date = _union_with_stored(metrics, store, "daily_error").groupBy("rated_on")
        totals = by_date.agg(
            *(_sum_or_zero(name) for name in ("n_events", "n_scored", "sse"))
        )
        store.commit(
            replace={
                "daily_error": totals.withColumn("mse", try_divide("sse", "n_scored"))
            },
            properties=progress,
        )

    deduped = deduplicate_events(events.filter(col("rated_at").isNotNull()))
    ratings = deduped.select(
        *PAIR_KEYS, "rating", col("rated_at").cast("date").alias("rated_on")
    )
    return commit_each_batch(ratings, store, process_batch)


def match_feedback(
    events: DataFrame,
    predictions: DataFrame,
    n_salts: int = 1,
    is_hot_key: Column | bool = True,
) -> DataFrame:
    """Join each streamed rating to every prediction served for its user-item pair in the preceding 24 hours.

    Either side may arrive years late and must still match, so there is no watermark. The join key includes
    a time bucket, `period`, and a rating is stored in state once per bucket that its 24-hour lookback overlaps.

    `is_hot_key` is a predicate on the pair. Hot keys use daily buckets, so a rating is compared with only two
    days of its pair's predictions, and a frequently served pair is spread across state partitions. If a
    single day of one pair is still too large for a task, `n_salts` splits its predictions further, at the
    cost of replicating each hot-key rating that many times. Other keys use weekly buckets, so only Monday's
    ratings are stored twice. `n_salts` and `is_hot_key` must not change across restarts of a query.
    """

    def to_period(day: Column) -> Column:
        return when(lit(is_hot_key), day).otherwise(trunc(day, "week"))

    dated_events = events.filter(col("rated_at").isNotNull()).select(
        "event_id", *PAIR_KEYS, "rating", "rated_at"
    )
    rated_on = col("rated_at").cast("date")
    served_on = col("served_at").cast("date")
    lookback_periods = array_distinct(
        array(to_period(rated_on), to_period(date_sub(rated_on, 1)))
    )
    ratings = deduplicate_events(dated_events).withColumn(
        "period", explode(lookback_periods)
    )
    valid_predictions = predictions.filter(is_valid_row("prediction")).withColumn(
        "period", to_period(served_on)
    )
    salts_per_key = when(lit(is_hot_key), n_salts).otherwise(1)
    salt = pmod(F.hash("served_at", "model_tag", "prediction"), salts_per_key)
    exploded_salts = explode(sequence(lit(0), salts_per_key - 1))
    return (
        ratings.withColumn("salt", exploded_salts)
        .join(
            valid_predictions.withColumn("salt", salt), [*PAIR_KEYS, "period", "salt"]
        )
        .filter("rated_at BETWEEN served_at AND served_at + INTERVAL 24 HOURS")
        .select(
            "event_id",
            "model_tag",
            "served_at",
            "rating",
            "prediction",
            squared_error().alias("squared_error"),
        )
    )


def detect_hot_users(predictions: DataFrame) -> Column:
    """Return an `is_hot_key` predicate for `match_feedback` that flags high-volume users, such as a guest account.

    Rows of the stored prediction log are counted per user hash bucket, so the cost does not grow with the
    number of users. The few other users who share a hot user's bucket are flagged too.
    """
    n_buckets = USER_SLOTS_PER_PARTITION * get_shuffle_partitions(
        predictions.sparkSession
    )
    bucket = pmod(F.hash("user_id"), lit(n_buckets))
    bucket_sizes = dict(
        predictions.filter(is_valid_row("prediction")).groupBy(bucket).count().collect()
    )
    mean_size = sum(bucket_sizes.values()) / n_buckets
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > 2 * mean_size]
    )


def choose_salt_count(predictions: DataFrame, is_hot_key: Column | bool = True) -> int:
    """Return the `n_salts` that limits a hot key's daily rows in a stored log to half a shuffle partition per salt."""
    hot_key_day = when(
        lit(is_hot_key), xxhash64(*PAIR_KEYS, col("served_at").cast("date"))
    )
    daily_counts = (
        predictions.filter(is_valid_row("prediction"))
        .groupBy(hot_key_day.alias("busy_day"))
        .count()
    )
    max_count = F.max(when(col("busy_day").isNotNull(), col("count")))
    max_fraction = daily_counts.agg(max_count / F.sum("count")).first()[0] or 0
    return max(
        1,
        math.ceil(2 * get_shuffle_partitions(predictions.sparkSession) * max_fraction),
    )


def _union_with_stored(metrics: DataFrame, store: TableStore, name: str) -> DataFrame:
    return (
        metrics.unionByName(store.read(name).select(*metrics.columns))
        if name in store
        else metrics
    )


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)
