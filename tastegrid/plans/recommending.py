"""Jobs that compute top-ten recommendations and nearest neighbours from the stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastegrid.functions.ratings import is_valid_row
from tastegrid.model import ITEM, USER
from tastegrid.operators.recommend import (
    compute_ranking_metrics,
    nearest_neighbours,
    recommend_top_k,
)
from tastegrid.plans.registry import job
from tastegrid.sources.store import TableStore
from tastegrid.sources.tables import Tables

MIN_RELEVANT_RATING = 4


@job
def recommend_top_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each user's top ten unrated movies as the `recommendations` table."""
    tables = Tables(spark, data_dir)
    users, items = tables.model()
    return TableStore(spark, output_dir).publish(
        "recommendations", recommend_top_k(users, items, tables.ratings())
    )


@job
def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies per user, scoring only candidates that rank highly for similar users."""
    tables = Tables(spark, data_dir)
    users, items = tables.model()
    return recommend_top_k(users, items, tables.ratings(), exact=False)


@job
def recommend_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten users by predicted rating, excluding those who have already rated it."""
    tables = Tables(spark, data_dir)
    users, items = tables.model()
    return recommend_top_k(items, users, tables.ratings())


@job
def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by cosine similarity of the stored vectors."""
    return nearest_neighbours(Tables(spark, data_dir).factors(ITEM))


@job
def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten approximate nearest neighbours, without comparing all pairs."""
    return nearest_neighbours(Tables(spark, data_dir).factors(USER), exact=False)


@job
def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-ten ranking metrics, treating movies a user later rated four stars or more as relevant."""
    tables = Tables(spark, data_dir)
    relevant_events = tables.raw("rating_events").filter(
        is_valid_row() & (col("rating") >= MIN_RELEVANT_RATING)
    )
    return compute_ranking_metrics(tables.model(), tables.ratings(), relevant_events)
