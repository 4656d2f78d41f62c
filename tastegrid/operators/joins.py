"""Joins between skewed data, such as ratings, and lookup tables with one row per key, such as users or items."""

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tastegrid.operators.frames import summary_table
from tastegrid.operators.partitioning import get_parallelism, get_shuffle_partitions
from tastegrid.settings import DEFAULT_SEED
from tastegrid.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 40
HOT_KEY_SAMPLE_FRACTION = 0.01
MAX_TASK_ROWS = 1_500_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is unique on the `key` column, with a known upper bound on its row count."""

    table: DataFrame
    key: str
    max_rows: int
    payload_bytes: int = 8

    @classmethod
    def computed(cls, table: DataFrame, key: str) -> "Lookup":
        """Create a lookup by materializing a derived table and counting its rows."""
        materialized_df = materialize(table)
        return cls(materialized_df, key, materialized_df.count())

    def fits_broadcast(self) -> bool:
        estimated_bytes = self.max_rows * (ROW_OVERHEAD_BYTES + self.payload_bytes)
        return estimated_bytes <= _broadcast_limit(self.table.sparkSession)


def join_lookups(
    df: DataFrame, lookups: Iterable[Lookup], how: str = "inner"
) -> DataFrame:
    """Join `df` to each lookup in turn (inner, left, left_semi or left_anti), preserving column order.

    Lookups within the session's broadcast threshold are broadcast. The rest use a shuffle join that
    salts hot keys in proportion to their frequency and scales its partition count with the size of
    the inputs.
    """
    joined_df = df
    # Run shuffle joins first, while the rows are narrowest.
    for lookup in sorted(lookups, key=Lookup.fits_broadcast):
        if lookup.fits_broadcast():
            joined_df = joined_df.join(broadcast(lookup.table), lookup.key, how)
        else:
            joined_df = _salted_join(joined_df, lookup, how, df)
    return joined_df.select(
        *df.columns, *(name for name in joined_df.columns if name not in df.columns)
    )


def find_hot_keys(df: DataFrame, key: str) -> dict[int | None, int]:
    """Map each key that would overload a shuffle partition to the number of salt buckets it needs.

    Key frequencies are estimated from a sample. They only affect load balancing, never the join result.
    """
    return _sample_keys(df, key)[0]


def _sample_keys(df: DataFrame, key: str) -> tuple[dict[int | None, int], int]:
    """Sample `df` and return its hot keys (see `find_hot_keys`) and estimated row count."""
    n_buckets = 2 * get_shuffle_partitions(df.sparkSession)
    sample_df = df.select(key).sample(HOT_KEY_SAMPLE_FRACTION, DEFAULT_SEED)
    counts_df = sample_df.rollup(key).agg(
        count("*").alias("n"), grouping(key).alias("is_total")
    )
    # Fewer than n_buckets keys can need more than one bucket each, so the limit drops no hot key.
    top_counts = (
        counts_df.orderBy(desc("is_total"), desc("n")).limit(n_buckets + 1).collect()
    )
    buckets_by_key = {
        row[key]: math.ceil(n_buckets * row.n / top_counts[0].n)
        for row in top_counts[1:]
    }
    n_rows = round(top_counts[0].n / HOT_KEY_SAMPLE_FRACTION) if top_counts else 0
    return {value: n for value, n in buckets_by_key.items() if n > 1}, n_rows


def _key_hash(lookup: Lookup) -> Column:
    """Hash a join key of any type, casting it to the lookup's key type so both sides hash identically."""
    return xxhash64(col(lookup.key).try_cast(lookup.table.schema[lookup.key].dataType))


def _salted_join(
    df: DataFrame, lookup: Lookup, how: str, origin: DataFrame
) -> DataFrame:
    """Join `df` to `lookup`, salting any hot keys.

    `origin` is `df` before any other join. It is cheaper to sample, and the salt is hashed from its columns.
    """
    key_hash = _key_hash(lookup)
    hot_keys, n_rows = _sample_keys(origin.select(key_hash.alias("key")), "key")
    n_rows += lookup.max_rows
    if not hot_keys:
        return _partitioned_join(df, lookup.table, [lookup.key], how, n_rows)
    salt_counts_df = broadcast(
        summary_table(df.sparkSession, hot_keys.items(), "_hot_key BIGINT, _pieces INT")
    )

    def with_salt_count(table: DataFrame) -> DataFrame:
        joined_df = table.join(salt_counts_df, key_hash == col("_hot_key"), "left")
        return joined_df.drop("_hot_key").fillna({"_pieces": 1})

    # The partition id spreads exact duplicates across salts. Unlike a random salt, it is stable on task retry.
    salt = pmod(F.hash(spark_partition_id(), *origin.columns), col("_pieces"))
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    salted_df = with_salt_count(df).withColumn("_salt", salt).drop("_pieces")
    replicated_lookup_df = (
        with_salt_count(lookup.table).withColumn("_salt", all_salts).drop("_pieces")
    )
    return _partitioned_join(
        salted_df, replicated_lookup_df, [lookup.key, "_salt"], how, n_rows
    ).drop("_salt")


def _partitioned_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, n_rows: int
) -> DataFrame:
    """Join two DataFrames totalling `n_rows` rows, repartitioning if needed to bound the rows each task sorts."""
    spark = left.sparkSession
    n_tasks = math.ceil(n_rows / MAX_TASK_ROWS)
    if n_tasks > get_parallelism(spark):
        left, right = (
            df.repartition(max(n_tasks, get_shuffle_partitions(spark)), *keys)
            for df in (left, right)
        )
    return left.join(right, keys, how)


def _broadcast_limit(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
