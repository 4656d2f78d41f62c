"""Skew-tolerant pairwise comparison within hash buckets.

Pairs are never materialized as rows. Each group is split into blocks, and a task compares one pair of
blocks (a tile) at a time as a matrix. Core members need no comparison with each other and are compared
only with non-core members, so a very large group of near-duplicates is processed in linear time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tastegrid.llm.arrays import run_offsets
from tastegrid.llm.batches import rebatch_by_key
from tastegrid.operators.joins import Lookup, join_lookups
from tastegrid.sources.scratch import materialize

TILE_KEYS = ["group", "low_block", "high_block"]


@dataclass(frozen=True)
class Tile:
    """One tile of a batch: its row slice (`rows`) and a square mask of the pairs to compare (`due`)."""

    rows: slice
    due: np.ndarray


def find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return the (bucket, id) entries of multi-member buckets, with the bucket's `n_members` and minimum id (`hub`)."""
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("hub"), count("*").alias("n_members")
    )
    return materialize(
        join_lookups(
            entries, [Lookup.computed(buckets.filter("n_members > 1"), "bucket")]
        )
    )


def find_multi_component_buckets(entries: DataFrame, components: Lookup) -> DataFrame:
    """Return the entries of buckets that span multiple components.

    The output columns are bucket, id, component and `core`, the bucket's most frequent component.
    An id missing from `components` is treated as a singleton component.
    """
    labeled = join_lookups(entries.select("bucket", "id"), [components], "left")
    labeled = materialize(labeled.withColumn("component", coalesce("component", "id")))
    component_counts = labeled.groupBy("bucket", "component").count()
    most_frequent = min_by("component", struct(-col("count"), "component"))
    cores = component_counts.groupBy("bucket").agg(
        most_frequent.alias("core"), count("*").alias("n_components")
    )
    return join_lookups(
        labeled,
        [
            Lookup.computed(
                cores.filter("n_components > 1").drop("n_components"), "bucket"
            )
        ],
    )


def compare_in_tiles(
    members: DataFrame,
    payloads: Lookup,
    load: Column,
    compare: Callable[[pa.RecordBatch, Iterator[Tile]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run `compare` on tiles that cover each pair in a group exactly once, skipping pairs of core members.

    `members` has the columns group, id and in_core, and `payloads` supplies the data to compare. `load` is
    an expression over `payloads` giving the fraction of a block's capacity that a member uses.
    """
    loads = payloads.table.select("id", least(load, lit(1.0)).alias("load"))
    members = materialize(members.join(loads, "id"))
    n_outer, n_core = (
        ceil(F.sum(col("load") * (col("in_core") == flag).cast("int")))
        for flag in (False, True)
    )
    groups = members.groupBy("group").agg(
        F.sum("load").alias("load"), n_outer.alias("n_outer"), n_core.alias("n_core")
    )
    large_groups = Lookup.computed(groups.filter("load > 1").drop("load"), "group")
    tile_assignments = _assign_tiles(
        join_lookups(members.drop("load"), [large_groups], "left")
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, TILE_KEYS):
            yield compare(batch, _iter_tiles(batch))

    tile_rows = join_lookups(tile_assignments, [payloads]).repartition(*TILE_KEYS)
    return tile_rows.sortWithinPartitions(*TILE_KEYS, "id").mapInArrow(
        compare_batches, schema
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Explode each member into one row per tile. Core blocks are numbered last; a small group is a single block."""
    id_hash = xxhash64("id")
    n_outer = col("n_outer")
    n_core = col("n_core")
    block = when(col("in_core"), n_outer + pmod(id_hash, n_core)).otherwise(
        pmod(id_hash, n_outer)
    )
    n_partners = when(col("in_core"), n_outer).otherwise(n_outer + n_core)
    return (
        members.withColumn("block", coalesce(block, lit(0)))
        .withColumn(
            "partner", explode(sequence(lit(0), coalesce(n_partners, lit(1)) - 1))
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner", "n_outer", "n_core")
    )


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
    group, low, high, block = (batch[name].to_numpy() for name in [*TILE_KEYS, "block"])
    is_outer = ~batch["in_core"].to_numpy(zero_copy_only=False)
    order = np.where(low == high, np.arange(len(batch)), block)
    for start, stop in pairwise(run_offsets(group, low, high).tolist()):
        if stop - start > 1:
            rows = slice(start, stop)
            yield Tile(
                rows,
                (order[rows, None] < order[rows])
                & (is_outer[rows, None] | is_outer[rows]),
            )
