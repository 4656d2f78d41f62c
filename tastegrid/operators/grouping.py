"""Aggregation by nearly unique keys, such as the user and item of a rating."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from tastegrid.operators.joins import find_hot_keys
from tastegrid.operators.partitioning import get_parallelism, get_shuffle_partitions
from tastegrid.sources.paths import estimate_input_bytes

# About a million rows of compressed ratings.
MAX_TASK_FILE_BYTES = 8_000_000


def aggregate_by(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Group by `keys` and `also_by` and aggregate, with a bounded number of groups per task.

    The `also_by` columns should have low cardinality within each key.

    Map-side aggregation does not reduce nearly unique keys, and needs a hash table for a whole input
    split. Large inputs are therefore repartitioned first, with a partition count based on input size.
    Only hot keys, which would overload a partition, are still aggregated map-side.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(estimate_input_bytes(df) / MAX_TASK_FILE_BYTES)

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys, *also_by).agg(*aggregates)

    if n_tasks <= get_parallelism(spark):
        return aggregate(df)
    n_tasks = max(n_tasks, get_shuffle_partitions(spark))
    key_hash = xxhash64(*keys)
    hot_keys = find_hot_keys(df.select(key_hash.alias("key")), "key")
    if not hot_keys:
        return aggregate(df.repartition(n_tasks, *keys))
    is_hot = key_hash.isin(*hot_keys)
    return aggregate(df.filter(~is_hot).repartition(n_tasks, *keys)).unionByName(
        aggregate(df.filter(is_hot))
    )
