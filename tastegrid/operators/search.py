"""Distributed top-k vector similarity search.

The cross join is never materialized. Spark distributes the vectors into groups of bounded size, and
each task scores a group by matrix multiplication and emits only the top k matches per vector.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    lit,
    pmod,
    xxhash64,
)

from tastegrid.kernels.curve import WindowLayout, fit_curve_partitioner
from tastegrid.kernels.parcels import PACKED_BLOCK_SCHEMA
from tastegrid.kernels.search import (
    merge_windows,
    search_segment,
    search_tile,
    search_boundary_window,
    extract_segment_boundaries,
)
from tastegrid.model import Factors
from tastegrid.operators.partitioning import (
    replicate_rows,
    group_by_index,
    choose_partition_count,
    spread,
)
from tastegrid.settings import DEFAULT_SEED

MATCH_SCHEMA = "id BIGINT, place INT, match_id BIGINT, score DOUBLE, merit DOUBLE"
MIN_TILE_SIDE = 400
MAX_TILE_SIDE = 32_768
# One row per pair, plus a margin of four standard errors of `approx_count_distinct`.
MAX_ROWS_PER_PAIR = 1.2
WINDOW_SIZE = 2048
MIN_WINDOWS_PER_RANGE = 4
MAX_STRETCH_WINDOWS = 100
SAMPLE_ROWS_PER_RANGE = 50


def search_tiles(
    queries: Factors,
    candidates: Factors,
    excluded_pairs: DataFrame,
    k: int,
    method: str,
    max_tile_side: int = MAX_TILE_SIDE,
) -> DataFrame:
    """Return each query's top k candidates as id, place, match_id and score, breaking ties by smaller match_id.

    Both tables are hash-bucketed by id, and a tile pairs one bucket from each. Each (id, match_id) in
    `excluded_pairs` is routed to exactly one tile. Duplicate pairs do not affect the result but use
    memory in that tile; see `partially_deduplicate`. If the candidates fit in one bucket, as an item
    catalogue does, the per-tile results are final and the merge is skipped.
    """
    spark = excluded_pairs.sparkSession
    rank = queries.rank
    n_rows, n_cols = (
        max(1, math.ceil(factors.max_rows / max_tile_side))
        for factors in (queries, candidates)
    )
    if queries.max_rows >= candidates.max_rows:
        n_rows = choose_partition_count(
            spark, queries.max_rows, MIN_TILE_SIDE, max_tile_side
        )
    else:
        n_cols = choose_partition_count(
            spark, candidates.max_rows, MIN_TILE_SIDE, max_tile_side
        )

    def assign_tiles(df: DataFrame, **columns: Column) -> DataFrame:
        return (
            df.withColumns(columns)
            .withColumn("tile", col("row") * n_cols + col("col"))
            .drop("row", "col")
        )

    queries_df = assign_tiles(
        replicate_rows(queries.table, "col", n_cols, "id"),
        row=_hash_bucket("id", n_rows),
        is_seeker=lit(True),
    )
    candidates_df = assign_tiles(
        replicate_rows(candidates.table, "row", n_rows, "id"),
        col=_hash_bucket("id", n_cols),
        is_seeker=lit(False),
    )
    excluded_df = assign_tiles(
        excluded_pairs,
        row=_hash_bucket("id", n_rows),
        col=_hash_bucket("match_id", n_cols),
    )
    matches_df = (
        group_by_index(queries_df.unionByName(candidates_df), "tile", n_rows * n_cols)
        .cogroup(group_by_index(excluded_df, "tile", n_rows * n_cols))
        .applyInArrow(
            lambda vectors, pairs: search_tile(vectors, pairs, rank, k, method),
            MATCH_SCHEMA,
        )
    )
    return matches_df.drop("merit") if n_cols == 1 else _merge_tiles(matches_df, k)


def partially_deduplicate(pairs: DataFrame, larger_factors: Factors) -> DataFrame:
    """Deduplicate pairs only in buckets with many duplicates, bucketing `larger_factors` as `search_tiles` does.

    A full `distinct` would shuffle every pair again, usually to drop only a few duplicates. Instead, a scan finds
    the buckets with significantly more rows than distinct pairs, such as a guest account's, and deduplicates those.
    """
    bucket = _hash_bucket(
        larger_factors.side.key,
        choose_partition_count(
            pairs.sparkSession, larger_factors.max_rows, MIN_TILE_SIDE, MAX_TILE_SIDE
        ),
    )
    rows_per_pair = count("*") / approx_count_distinct(xxhash64(*pairs.columns))
    bucket_stats_df = pairs.groupBy(bucket.alias("piece")).agg(
        rows_per_pair.alias("rows_per_pair")
    )
    buckets_to_dedup = [
        row.piece
        for row in bucket_stats_df.filter(
            col("rows_per_pair") > MAX_ROWS_PER_PAIR
        ).collect()
    ]
    if not buckets_to_dedup:
        return pairs
    return pairs.filter(~bucket.isin(buckets_to_dedup)).unionByName(
        pairs.filter(bucket.isin(buckets_to_dedup)).distinct()
    )


def search_curves(
    vectors: Factors, k: int, seed: int = DEFAULT_SEED, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Find approximate nearest neighbours by cosine similarity, with the same output schema as `search_tiles`.

    The vectors are sorted along several random space-filling curves, and each is compared only with
    those in its window on each curve. Windows are equal in size, so dense regions and exact duplicates
    cannot cause skew, and the results do not depend on the cluster. The number of curves grows
    logarithmically with the table size to maintain recall.

    Each vector is shuffled once per curve, to the task that sorts and searches its segment of that curve.
    Segment sizes are counted first, so each task knows its window boundaries. Only windows that span
    segments are shuffled again.
    """
    spark = vectors.table.sparkSession
    rank = vectors.rank
    n_vectors = max(1, vectors.table.count())
    n_windows = math.ceil(n_vectors / window_size)
    n_curves = 3 + math.ceil(0.6 * math.log2(n_windows))
    n_segments = choose_partition_count(
        spark, n_windows, MIN_WINDOWS_PER_RANGE, MAX_STRETCH_WINDOWS
    )
    n_buckets = choose_partition_count(
        spark, vectors.max_rows, MIN_TILE_SIDE, MAX_TILE_SIDE
    )
    sample_df = vectors.table.sample(
        min(1.0, n_segments * SAMPLE_ROWS_PER_RANGE / n_vectors), DEFAULT_SEED
    )
    partitioner = fit_curve_partitioner(
        sample_df.toArrow(), rank, seed, n_curves, n_segments
    )
    vectors_df = spread(vectors.table, "id")
    counts_df = vectors_df.mapInArrow(
        lambda batches: partitioner.sizes(batches), "stretch BIGINT, n BIGINT"
    )
    segment_sizes = dict(counts_df.groupBy("stretch").sum("n").collect())
    offsets = accumulate(
        (segment_sizes.get(segment, 0) for segment in range(n_curves * n_segments)),
        initial=0,
    )
    layout = WindowLayout(partitioner, list(offsets), n_vectors, n_windows)
    blocks_df = vectors_df.mapInArrow(
        lambda batches: partitioner.parcels(batches), PACKED_BLOCK_SCHEMA
    )
    segments = group_by_index(blocks_df, "number", n_curves * n_segments)
    segment_matches_df = segments.applyInArrow(
        lambda blocks: search_segment(blocks, layout, k, n_buckets), PACKED_BLOCK_SCHEMA
    )
    boundaries_df = segments.applyInArrow(
        lambda blocks: extract_segment_boundaries(blocks, layout), PACKED_BLOCK_SCHEMA
    )
    boundary_matches_df = group_by_index(
        boundaries_df, "number", n_curves * n_segments
    ).applyInArrow(
        lambda blocks: search_boundary_window(blocks, k, n_buckets), PACKED_BLOCK_SCHEMA
    )
    buckets = group_by_index(
        segment_matches_df.unionByName(boundary_matches_df), "number", n_buckets
    )
    return buckets.applyInArrow(
        lambda blocks: merge_windows(blocks, k), MATCH_SCHEMA
    ).drop("merit")


def _merge_tiles(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top k matches per id. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(desc("merit"), "match_id")
    )
    return (
        matches.withColumn("place", row_number).filter(col("place") <= k).drop("merit")
    )


def _hash_bucket(id_col: str, n_buckets: int) -> Column:
    return pmod(F.hash(id_col), lit(n_buckets))
