"""Near-duplicate detection for embeddings using p-stable LSH and exact cosine verification."""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    size,
    when,
    xxhash64,
)

from tastegrid.llm.buckets import (
    Tile,
    compare_in_tiles,
    find_multi_component_buckets,
    find_shared_buckets,
)
from tastegrid.llm.components import connected_components, label_local_components
from tastegrid.llm.stable_hashing import HashTables, StableHashing, UnitVectors
from tastegrid.operators.joins import Lookup, join_lookups
from tastegrid.sources.scratch import materialize, scratch_scope

LINK_RESULT_SCHEMA = "id BIGINT, parent BIGINT, n_links BIGINT"
CONTENT = "struct(label, vector) AS content"
VECTORS_PER_PRODUCT = 1024


def near_duplicate_vectors(
    embeddings: DataFrame, hashing: StableHashing = StableHashing()
) -> DataFrame:
    """Link vectors with the same label and dimension whose cosine similarity is at least `min_cosine`.

    Similarity is computed in double precision. For each row, returns vec_id, n_links (the number of
    other rows directly linked to it), component_id (the smallest vec_id in its connected component)
    and kept (whether vec_id equals component_id). A row has no links if its id, label or vector is
    null, or if the vector is all zeros or contains a null or non-finite value. Repeated rows are
    treated as ordinary duplicates. Only vec_id, embedding and label are read.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long"), "label", col("embedding").alias("vector")
    )
    with scratch_scope() as keep:
        grouped = vectors.filter(_is_comparable()).groupBy("label", "vector")
        distinct_vectors = materialize(
            grouped.agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
        )
        clusters = _cluster_vectors(distinct_vectors, hashing)
        has_id = col("vec_id").isNotNull()
        component = when(has_id, coalesce("component", "vec_id"))
        return keep(
            join_lookups(
                vectors.selectExpr("vec_id", CONTENT), [clusters], "left"
            ).select(
                "vec_id",
                coalesce(when(has_id, col("n_links")), lit(0)).alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _is_comparable() -> Column:
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return has_id_and_label & is_finite & exists("vector", lambda value: value != 0)


def _cluster_vectors(distinct_vectors: DataFrame, hashing: StableHashing) -> Lookup:
    """Return a lookup of n_links and component, keyed by `content` (a struct of label and vector)."""
    label_stats = distinct_vectors.groupBy("label").agg(
        count("*").alias("n"), F.max(size("vector")).alias("length")
    )
    n_vectors, max_label_count, max_dim = (
        label_stats.agg(F.sum("n"), F.max("n"), F.max("length")).fillna(0).first()
    )
    hashing = hashing.sized_for(max_label_count)
    scoped = distinct_vectors.withColumn("scope", xxhash64("label")).drop("label")
    vector_lookup = Lookup(scoped, "id", n_vectors, payload_bytes=8 * max_dim)
    entries = materialize(
        vector_lookup.table.mapInArrow(
            partial(_bucket_entries, hashing), "bucket BIGINT, id BIGINT"
        )
    )
    entries = find_shared_buckets(entries)
    cliques = _find_cliques(entries, vector_lookup, hashing)
    unresolved = find_multi_component_buckets(entries, cliques)
    members = unresolved.selectExpr(
        "bucket AS `group`", "id", "component", "component = core AS in_core"
    )
    row_load = lit(1 / hashing.block_vectors)
    links = materialize(
        compare_in_tiles(
            members,
            vector_lookup,
            row_load,
            partial(_find_exact_links, hashing),
            LINK_RESULT_SCHEMA,
        )
    )
    components = connected_components(links.select("id", "parent").union(cliques.table))

    with_centre = distinct_vectors.join(cliques.table, "id", "left").withColumn(
        "centre", coalesce("component", "id")
    )
    clique_sizes = Lookup.computed(
        with_centre.groupBy("centre").agg(F.sum("copies").alias("clique_size")),
        "centre",
    )
    cross_clique_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_outside"))
    with_counts = join_lookups(with_centre.drop("component"), [clique_sizes]).join(
        cross_clique_counts, "id", "left"
    )
    clusters = with_counts.join(components.table, "id", "left").selectExpr(
        CONTENT,
        "clique_size - 1 + coalesce(n_outside, 0) AS n_links",
        "coalesce(component, id) AS component",
    )
    return replace(vector_lookup, table=materialize(clusters), key="content")


def _bucket_entries(
    hashing: StableHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hash_tables = HashTables(hashing)
    for batch in batches:
        vectors = UnitVectors(batch["vector"])
        ids = batch["id"].to_numpy()
        scopes = batch["scope"].to_numpy()
        for same_dim_rows in vectors.by_length(slice(0, len(batch))):
            for rows in np.array_split(
                same_dim_rows, 1 + len(same_dim_rows) // VECTORS_PER_PRODUCT
            ):
                buckets = (
                    hash_tables.buckets(vectors[rows]).view(np.int64)
                    ^ scopes[rows, None]
                )
                yield pa.record_batch(
                    {
                        "bucket": buckets.ravel(),
                        "id": np.repeat(ids[rows], buckets.shape[1]),
                    }
                )


def _find_cliques(
    entries: DataFrame, vector_lookup: Lookup, hashing: StableHashing
) -> Lookup:
    """Assign vectors in large buckets to a hub within half the threshold angle, returned as `component`.

    Any two vectors that close to the same hub are guaranteed to be linked, so links within a clique
    can be counted without pairwise comparisons. A hub with assigned vectors stays in its own clique.
    """
    pairs = entries.filter(
        (col("n_members") >= hashing.crowd) & (col("id") != col("hub"))
    ).select("id", "hub")
    hubs = vector_lookup.table.selectExpr(
        "id AS hub", "vector AS hub_vector", "scope AS hub_scope"
    )
    pairs = join_lookups(
        materialize(pairs.distinct()),
        [vector_lookup, replace(vector_lookup, table=hubs, key="hub")],
    )
    pairs = pairs.filter("scope = hub_scope AND size(vector) = size(hub_vector)")
    is_close = (
        arrow_udf(_cosines, "DOUBLE")("vector", "hub_vector")
        > math.sqrt((1 + hashing.min_cosine) / 2) + 1e-9
    )
    assignments = materialize(
        pairs.filter(is_close).groupBy("id").agg(F.min("hub").alias("component"))
    )
    return Lookup.computed(
        assignments.join(
            assignments.selectExpr("component AS id").distinct(), "id", "left_anti"
        ),
        "id",
    )


def _cosines(left: pa.Array, right: pa.Array) -> pa.Array:
    left = UnitVectors(left)
    right = UnitVectors(right)
    return pa.array(np.add.reduceat(left.values * right.values, left.starts))


def _find_exact_links(
    hashing: StableHashing, batch: pa.RecordBatch, tiles: Iterator[Tile]
) -> pa.RecordBatch:
    """Return the number of linked rows and the smallest reachable id for each linked vector in each tile."""
    hash_tables = HashTables(hashing)
    vectors = UnitVectors(batch["vector"])
    ids, cliques, scopes, copy_counts = (
        batch[name].to_numpy() for name in ("id", "component", "scope", "copies")
    )
    results = [np.zeros((3, 0), dtype=np.int64)]
    for tile in tiles:
        for rows in vectors.by_length(tile.rows):
            unit_vectors = vectors[rows]
            positions = rows - tile.rows.start
            left, right = np.nonzero(
                tile.due[positions[:, None], positions]
                & (unit_vectors @ unit_vectors.T >= hashing.min_cosine)
            )
            if len(left):
                is_eligible = (cliques[rows[left]] != cliques[rows[right]]) & (
                    scopes[rows[left]] == scopes[rows[right]]
                )
                buckets = (
                    hash_tables.buckets(unit_vectors).view(np.int64)
                    ^ scopes[rows, None]
                )
                left, right = _filter_first_collisions(
                    batch["group"][rows[0]].as_py(),
                    buckets,
                    left[is_eligible],
                    right[is_eligible],
                )
                n_links = np.bincount(
                    np.append(left, right),
                    copy_counts[rows[np.append(right, left)]],
                    len(rows),
                )
                parents = ids[rows[label_local_components(len(rows), left, right)]]
                results.append(
                    np.stack([ids[rows], parents, n_links.astype(np.int64)])[
                        :, n_links > 0
                    ]
                )
    return pa.record_batch(
        list(np.ascontiguousarray(np.hstack(results))), ["id", "parent", "n_links"]
    )


def _filter_first_collisions(
    bucket: int, buckets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collide in an earlier hash table, so that each link is counted once."""
    for table_buckets in buckets.T[: np.argmax(buckets[0] == bucket)]:
        if not len(left):
            break
        no_collision = table_buckets[left] != table_buckets[right]
        left = left[no_collision]
        right = right[no_collision]
    return left, right
