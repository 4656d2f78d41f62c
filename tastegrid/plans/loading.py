"""Jobs that load ratings into typed tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tastegrid.errors import InvalidLinesError
from tastegrid.functions.ratings import is_valid_row
from tastegrid.operators.current_ratings import (
    open_current_ratings_table,
    upsert_events,
)
from tastegrid.operators.frames import summary_table
from tastegrid.operators.profile import rating_profile
from tastegrid.plans.registry import job
from tastegrid.sources.store import TableStore
from tastegrid.sources.tables import Tables

log = logging.getLogger(__name__)


@job
def ratings_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rating_file: str | None = None,
) -> DataFrame:
    """Load the rating file into a typed table, and quarantine invalid lines with a rejection reason.

    Publishes `ratings` and `quarantine`, overwriting the previous run's tables, and returns `ratings`.
    Skips the write if the file has not changed since that run.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, output_dir)
    fingerprint = tables.stamp("rating_lines", rating_file)
    if store.properties.get("loaded_from") != fingerprint:
        tables.rating_file(rating_file).publish(store, stamp=fingerprint)
    return store.read("ratings")


@job
def ratings_file_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rating_file: str | None = None,
) -> DataFrame:
    """Count the rating file's lines by validation status, and load it only if all are valid.

    A validation error is logged and saved in the store's `refusal` property; the counts are returned either way.
    """
    store = TableStore(spark, output_dir)
    rating_file = Tables(spark, data_dir).rating_file(rating_file)
    try:
        rating_file.publish(store, strict=True)
        rejection_reason = None
    except InvalidLinesError as error:
        log.error("%s", error)
        rejection_reason = str(error)
    store.commit(properties={"refusal": rejection_reason})
    return summary_table(
        spark, rating_file.verdicts.items(), "verdict STRING, n_lines BIGINT"
    )


@job
def ratings_file_profile(
    spark: SparkSession, data_dir: str, rating_file: str | None = None
) -> DataFrame:
    """Report row, user and movie counts, matrix dimensions and density for the rating file's valid lines."""
    return rating_profile(Tables(spark, data_dir).rating_file(rating_file).ratings)


@job
def ratings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert rating events into the table of latest ratings per user-movie pair, and return that table.

    The first run initialises the table from the rating history. A late event never overwrites a newer
    rating. Only changed rows are written, so reapplying the same events is a no-op.
    """
    tables = Tables(spark, data_dir)
    current_ratings = open_current_ratings_table(
        TableStore(spark, output_dir), tables.ratings()
    )
    upsert_events(current_ratings, tables.raw("rating_events").filter(is_valid_row()))
    return current_ratings.read()
