"""Synthetic text and table builders, and helpers for brute-force comparisons."""

import random
import string
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from tastegrid.operators.frames import summary_table
from tests.support import session_settings

# Column names that the operators use internally.
CLASHING_COLUMNS = "id count component score features ids queue places matches target place one found".split()


def generate_words(
    rng: random.Random, n: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n)]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame coalesced to three partitions, with extra columns that collide with internal names."""
    return (
        summary_table(spark, rows, schema)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("x")))
        .coalesce(3)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def smallest_linked(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE partition coalescing disabled."""
    with session_settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def run_duckdb_query(data_dir: str, table_name: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return sorted(connection.sql(sql).fetchall(), key=repr)
