"""Helpers for splitting work into partitions of bounded size."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from tastegrid.kernels.parcels import (
    PACKED_BLOCK_SCHEMA,
    CHUNK_ROWS,
    unpack_blocks,
    pack_batches_by_key,
)
from tastegrid.settings import DEFAULT_SEED

SAMPLE_ROWS_PER_RANGE = 5000
MAX_DIRECT_REPLICAS = 8
MIN_PACKED_BLOCK_ROWS = 100


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the cluster's parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_parallelism(spark)
    )


def choose_partition_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Choose one partition per core if each gets `min_rows` rows, or several per core if any would exceed `max_rows`."""
    min_partitions = math.ceil(n_rows / max_rows)
    n_cores = get_parallelism(spark)
    if min_partitions > n_cores:
        return math.ceil(min_partitions / n_cores) * n_cores
    return max(1, min_partitions, min(n_cores, n_rows // min_rows))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows with unique keys across all cores ahead of compute-heavy work.

    Adaptive query execution sizes partitions by bytes, and would run such work in too few tasks.
    Hashing the keys first prevents Spark from reusing such a partitioning.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), xxhash64(*keys))


def replicate_rows(
    df: DataFrame, index_col: str, n_copies: int, *keys: str
) -> DataFrame:
    """Replicate each row `n_copies` times, adding a zero-based `index_col`. `keys` must uniquely identify a row.

    A small table is read by a single task, which would be a bottleneck if it wrote every copy. Large
    fan-outs therefore take two stages: that task writes sqrt(n_copies) copies, and downstream tasks
    write the rest.
    """
    if n_copies <= MAX_DIRECT_REPLICAS:
        return df.withColumn(index_col, explode(sequence(lit(0), lit(n_copies - 1))))
    fanout = math.isqrt(n_copies)
    first_stage_df = spread(
        df.withColumn(index_col, explode(sequence(lit(0), lit(fanout - 1)))),
        index_col,
        *keys
    )
    return first_stage_df.withColumn(
        index_col, explode(sequence(index_col, lit(n_copies - 1), lit(fanout)))
    )


def repartition_round_robin(df: DataFrame, index_col: str, n_groups: int) -> DataFrame:
    """Repartition by a zero-based index column, assigning groups to partitions round-robin instead of by hash."""
    return df.repartitionById(
        min(n_groups, 4 * get_shuffle_partitions(df.sparkSession)), index_col
    )


def group_by_index(df: DataFrame, index_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based index column, distributing the groups evenly across tasks."""
    return repartition_round_robin(df, index_col, n_groups).groupBy(index_col)


def map_groups(
    df: DataFrame,
    index_col: str,
    n_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group from `group_by_index`. All columns must be numeric and non-null.

    Rows are shuffled in packed blocks, unless there are so many groups that the blocks would be tiny.
    """
    if n_groups * MIN_PACKED_BLOCK_ROWS > CHUNK_ROWS:
        return group_by_index(df, index_col, n_groups).applyInArrow(
            lambda group: func(group), schema
        )
    columns = df.columns
    blocks_df = df.mapInArrow(
        lambda batches: pack_batches_by_key(batches, index_col), PACKED_BLOCK_SCHEMA
    )
    return group_by_index(blocks_df, "number", n_groups).applyInArrow(
        lambda blocks: func(pa.table(unpack_blocks(blocks), names=columns)), schema
    )


def compute_range_boundaries(
    df: DataFrame, column: str, n_ranges: int, n_rows: int | None = None
) -> list[float]:
    """Return boundaries that split a numeric column into at most `n_ranges` ranges with similar row counts.

    If the row count is known, the boundaries are estimated from a sample.
    """
    if n_ranges < 2:
        return []
    sample_size = n_ranges * SAMPLE_ROWS_PER_RANGE
    if n_rows is not None and n_rows > sample_size:
        df = df.sample(sample_size / n_rows, DEFAULT_SEED)
    probabilities = [k / n_ranges for k in range(1, n_ranges)]
    return sorted(set(df.approxQuantile(column, probabilities, 0.02 / n_ranges)))


def with_range_index(
    df: DataFrame, input_col: str, boundaries: Sequence[float], output_col: str
) -> DataFrame:
    """Add the index of the range containing `input_col`. The index never decreases as the value increases."""
    if not boundaries:
        return df.withColumn(output_col, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=input_col,
        outputCol=output_col,
    )
    return bucketizer.transform(df).withColumn(output_col, col(output_col).cast("int"))
