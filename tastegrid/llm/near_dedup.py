"""Near-duplicate document detection using SetSketch LSH banding, a likelihood filter and exact Jaccard verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tastegrid.llm.arrays import binary_column, get_byte_buffers
from tastegrid.llm.batches import map_text_chunks, sanitize_text
from tastegrid.llm.buckets import (
    Tile,
    compare_in_tiles,
    find_multi_component_buckets,
    find_shared_buckets,
)
from tastegrid.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from tastegrid.llm.set_sketch import (
    N_REGISTERS,
    JointJaccardEstimator,
    band_width,
    compute_band_keys,
    compute_set_sketches,
)
from tastegrid.llm.shingles import intersection_sizes, shingle_sets
from tastegrid.operators.joins import Lookup, join_lookups
from tastegrid.sources.scratch import materialize, scratch_scope

SKETCH_TYPE = "STRUCT<n_shingles BIGINT, fingerprint BINARY, registers BINARY>"
PAIRS_PER_ESTIMATE = 4096


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and search settings for near-duplicate detection.

    `miss_rate` bounds the false negative rate of banding and of the sketch estimate, separately, for a
    pair exactly at the threshold; the rate falls steeply above it. The block sizes bound memory per
    task and never affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-4
    block_documents: int = 400
    block_shingles: int = 400_000

    @property
    def band_width(self) -> int:
        return band_width(self.min_percent / 100, self.miss_rate)


def near_duplicate_groups(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    For each row, returns doc_id, n_shingles, component_id (the smallest doc_id in its connected
    component) and kept (whether doc_id equals component_id). Texts that are null or have no words are
    never matched. Rows with a null doc_id are never matched and are always kept. Duplicate input rows
    produce duplicate output rows. Only doc_id and text are read.
    """
    documents = documents.select(col("doc_id").cast("long").alias("id"), "text")
    with scratch_scope() as keep:
        sketch_col = map_text_chunks(
            partial(_compute_sketches, settings.shingle_words), SKETCH_TYPE, "text"
        )
        sketches = materialize(
            documents.select("id", sketch_col.alias("sketch")).select("id", "sketch.*")
        )
        distinct_sketches = materialize(_deduplicate_shingle_sets(sketches))
        components = _cluster_shingle_sets(distinct_sketches, documents, settings)
        clusters = distinct_sketches.join(components.table, "id", "left")
        clusters = clusters.select(
            "fingerprint", coalesce("component", "id").alias("component")
        )
        clustered = join_lookups(
            sketches.drop("registers"),
            [Lookup.computed(clusters, "fingerprint")],
            "left",
        )
        component = when(col("id").isNotNull(), coalesce("component", "id"))
        return keep(
            clustered.select(
                col("id").alias("doc_id"),
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep the rows with the smallest doc_id in each of the `near_duplicate_groups`, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(documents, settings).filter(~col("kept")).select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_sketches(shingle_words: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    fingerprints = pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets])
    registers = binary_column(
        compute_set_sketches(np.concatenate(sets), sizes).ravel(),
        np.arange(len(sets) + 1) * N_REGISTERS,
    )
    return pa.StructArray.from_arrays(
        [sizes, fingerprints, registers], ["n_shingles", "fingerprint", "registers"]
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate sketches by fingerprint, keeping the smallest id as the representative of each shingle set."""
    sketch_aggs = (any_value(name).alias(name) for name in ("n_shingles", "registers"))
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    return valid_sketches.groupBy("fingerprint").agg(
        F.min("id").alias("id"), *sketch_aggs
    )


def _cluster_shingle_sets(
    distinct_sketches: DataFrame, documents: DataFrame, settings: NearDedupSettings
) -> Lookup:
    """Compute the connected components of the distinct shingle sets in two passes.

    The first pass compares each set only with the hub it shares the most buckets with, which links
    most near-duplicates with one comparison each. The second compares all pairs that share a bucket
    but are still in different components. Buckets with the same core are processed together to
    shuffle a text once instead of once per band.
    """
    entries = find_shared_buckets(_band_entries(distinct_sketches, settings.band_width))
    content_lookup = _load_candidate_contents(entries, distinct_sketches, documents)
    row_load = greatest(
        lit(1 / settings.block_documents), col("n_shingles") / settings.block_shingles
    )

    def find_links(members: DataFrame) -> DataFrame:
        return compare_in_tiles(
            members,
            content_lookup,
            row_load,
            partial(_verified_links, settings),
            EDGE_SCHEMA,
        )

    initial_components = connected_components(find_links(_group_by_hub(entries)))
    unresolved = find_multi_component_buckets(entries, initial_components)
    members = unresolved.selectExpr(
        "core AS `group`", "id", "component", "component = core AS in_core"
    ).distinct()
    return connected_components(find_links(members).union(initial_components.table))


def _band_entries(sketches: DataFrame, width: int) -> DataFrame:
    band = explode(sequence(lit(0), lit(N_REGISTERS // width - 1))).alias("band")
    bucket = xxhash64("band", substring("registers", col("band") * width + 1, width))
    return sketches.select("id", "registers", band).select(bucket.alias("bucket"), "id")


def _load_candidate_contents(
    entries: DataFrame, sketches: DataFrame, documents: DataFrame
) -> Lookup:
    """Build a lookup of the sketch and text of each document that shares a bucket."""
    candidates = sketches.select("id", "n_shingles", "registers").join(
        entries.select("id").distinct(), "id"
    )
    texts = documents.select("id", sanitize_text("text").alias("text"))
    table = materialize(
        candidates.join(texts, "id")
        .dropDuplicates(["id"])
        .withColumn("n_bytes", octet_length("text"))
    )
    n_rows, mean_bytes = table.agg(count("*"), ceil(avg("n_bytes"))).first()
    return Lookup(table.drop("n_bytes"), "id", n_rows, N_REGISTERS + (mean_bytes or 0))


def _group_by_hub(entries: DataFrame) -> DataFrame:
    """Group each set with the hub it shares the most buckets with.

    Non-hub members are flagged `in_core`, so they are compared only with the hub.
    """
    shared_counts = entries.filter("id != hub").groupBy("id", "hub").count()
    assignments = shared_counts.groupBy("id").agg(
        min_by("hub", struct(-col("count"), "hub")).alias("group")
    )
    members = assignments.select(
        "group", explode(array("id", "group")).alias("id")
    ).distinct()
    return members.withColumns(
        {"component": col("id"), "in_core": col("id") != col("group")}
    )


def _verified_links(
    settings: NearDedupSettings, batch: pa.RecordBatch, tiles: Iterator[Tile]
) -> pa.RecordBatch:
    """Find the pairs in each tile that meet the Jaccard threshold and return star edges with the same connectivity."""
    ids, components, sizes = (
        batch[name].to_numpy() for name in ("id", "component", "n_shingles")
    )
    registers = get_byte_buffers(batch["registers"])[0].reshape(-1, N_REGISTERS)
    edge_batches = [build_star_edges(ids[:0], ids[:0])]
    for tile in tiles:
        rows = tile.rows
        pair_mask = tile.due & (components[rows, None] != components[rows])
        left, right = _filter_candidate_pairs(
            pair_mask, registers[rows], sizes[rows], settings
        )
        if len(left):
            n_shared = intersection_sizes(
                shingle_sets(batch["text"][rows], settings.shingle_words), left, right
            )
            is_similar = 100 * n_shared >= settings.min_percent * (
                sizes[rows][left] + sizes[rows][right] - n_shared
            )
            edge_batches.append(
                build_star_edges(
                    ids[rows][left[is_similar]], ids[rows][right[is_similar]]
                )
            )
    return pa.concat_batches(edge_batches)


def _filter_candidate_pairs(
    pair_mask: np.ndarray,
    registers: np.ndarray,
    sizes: np.ndarray,
    settings: NearDedupSettings,
) -> np.ndarray:
    """Return the pairs in `pair_mask` that share a band and may meet the threshold according to their sketches."""
    band_keys = compute_band_keys(registers, settings.band_width)
    pairs = np.argwhere(pair_mask)
    candidates = []
    for chunk in np.array_split(pairs, 1 + len(pairs) // PAIRS_PER_ESTIMATE):
        chunk = chunk[(band_keys[chunk[:, 0]] == band_keys[chunk[:, 1]]).any(axis=1)]
        estimator = JointJaccardEstimator(*registers[chunk.T], *sizes[chunk.T])
        candidates.append(
            chunk[estimator.may_reach(settings.min_percent / 100, settings.miss_rate)]
        )
    return np.concatenate(candidates).T
