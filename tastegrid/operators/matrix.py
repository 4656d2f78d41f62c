"""Sparse rating matrix operations. Each cell holds the sum of the ratings for one user-item pair."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    struct,
    var_pop,
)

from tastegrid.model import PAIR_KEYS
from tastegrid.operators.grouping import aggregate_by
from tastegrid.operators.partitioning import (
    compute_range_boundaries,
    get_shuffle_partitions,
    with_range_index,
)
from tastegrid.sources.scratch import materialize


def cell_values(ratings: DataFrame) -> DataFrame:
    """Sum `rating` per user-item pair, keeping pairs that sum to zero."""
    return aggregate_by(ratings, PAIR_KEYS, F.sum("rating").alias("rating"))


def pair_moments(
    df: DataFrame, *extra_keys: str, value_col: str = "rating"
) -> DataFrame:
    """Compute each pair's count (`n`), sum (`total`) and sum of squared deviations from the mean (`spread`).

    The sum of squared errors of a prediction x over a pair's rows is spread + n (total/n - x)^2,
    so downstream steps need only one row per pair, however often it repeats.
    """
    return aggregate_by(
        df,
        PAIR_KEYS,
        count("*").alias("n"),
        F.sum(value_col).alias("total"),
        (var_pop(value_col) * count("*")).alias("spread"),
        also_by=extra_keys,
    )


def materialize_pair_moments(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute and materialize the `pair_moments` of the ratings.

    Input without a `rating` column is treated as precomputed moments, so several fits can share them.
    """
    if "rating" not in df.columns:
        return df.select(*PAIR_KEYS, *extra_keys, "n", "total", "spread")
    return materialize(pair_moments(df, *extra_keys))


def to_coo(cells: DataFrame) -> DataFrame:
    """Convert the non-zero cells to zero-indexed coordinate (COO) format: row_idx, col_idx and value."""
    return cells.filter(col("rating") != 0).select(
        (col("user_id") - 1).alias("row_idx"),
        (col("item_id") - 1).alias("col_idx"),
        col("rating").alias("value"),
    )


def shape(cells: DataFrame) -> DataFrame:
    """Return a single row with the matrix dimensions, cell count and non-zero count."""
    return cells.agg(
        F.max("user_id").alias("n_rows"),
        F.max("item_id").alias("n_cols"),
        count("*").alias("n_cells"),
        count_if(col("rating") != 0).alias("nnz"),
    )


def to_csr(cells: DataFrame) -> DataFrame:
    """Convert the non-zero cells to compressed sparse row (CSR) format.

    `row_start` counts the entries in all preceding rows. This running total is computed in parallel
    within row ranges, then offset by the number of entries before each range. A row's arrays have at
    most one entry per item.
    """
    coo_df = materialize(to_coo(cells))
    boundaries = compute_range_boundaries(
        coo_df, "row_idx", get_shuffle_partitions(cells.sparkSession), coo_df.count()
    )
    bucketed_df = with_range_index(coo_df, "row_idx", boundaries, "part")
    range_sizes = dict(bucketed_df.groupBy("part").count().collect())
    offsets = accumulate(
        (range_sizes.get(range_idx, 0) for range_idx in range(len(boundaries))),
        initial=0,
    )
    range_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[part]")
    matrix_rows_df = (
        bucketed_df.repartitionById(len(boundaries) + 1, "part")
        .groupBy("part", "row_idx")
        .agg(
            count("*").alias("nnz"),
            sort_array(collect_list(struct("col_idx", "value"))).alias("entries"),
        )
    )
    cumulative_nnz = F.sum("nnz").over(Window.partitionBy("part").orderBy("row_idx"))
    return matrix_rows_df.select(
        "row_idx",
        (range_offset + cumulative_nnz - col("nnz")).alias("row_start"),
        "nnz",
        col("entries.col_idx").alias("col_indices"),
        col("entries.value").alias("cell_values"),
    )
