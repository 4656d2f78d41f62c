"""Substring deduplication: remove repeated passages from a corpus using difference-cover anchors.

A difference cover modulo a period contains a pair of residues for every difference. For any two equal
windows, some offset smaller than the period therefore moves both start positions onto the cover. Only
the short n-grams at cover positions (the anchors) are hashed across the whole corpus. Each duplicate
anchor is then expanded to the full windows containing it. These are also matched by hash, which
avoids pairwise comparison of the occurrences of a frequent passage.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, octet_length, size

from tastegrid.llm.arrays import (
    MIX_MULTIPLIERS,
    counts_to_offsets,
    interval_mask,
    list_column,
    counts_to_row_indices,
    concat_ranges,
    run_offsets,
    struct_column,
)
from tastegrid.llm.batches import map_text_chunks, iter_chunk_slices, sanitize_text
from tastegrid.llm.words import Words, hash_ngrams
from tastegrid.operators.partitioning import group_by_index, choose_partition_count

PACKED_BLOCK_SCHEMA = (
    "shard INT, hashes ARRAY<BIGINT>, doc_ids ARRAY<BIGINT>, places ARRAY<INT>"
)
DEDUP_RESULT_TYPE = "STRUCT<n_words BIGINT, n_removed BIGINT, text STRING>"
# Minimum and maximum bytes of source text per shard. Each shard's hashes are matched in a single task.
SHARD_TEXT_BYTES = 1 << 20, 16 << 20
BLOCK_TEXT_BYTES = 4 << 20
NO_POSITION = -1

NgramPositions = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class AnchorSettings:
    """Settings for matching windows of `window` words using anchors at the `cover` positions modulo `period`."""

    window: int = 35
    period: int = 21
    cover: tuple[int, ...] = (0, 1, 4, 14, 16)

    def __post_init__(self) -> None:
        if (
            len({(a - b) % self.period for a in self.cover for b in self.cover})
            < self.period
        ):
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}."
            )
        if self.period > self.window:
            raise ValueError("The period must not be longer than the window.")

    @property
    def anchor_words(self) -> int:
        """The longest anchor, in words, that still fits in a window at the maximum offset."""
        return self.window - self.period + 1

    def anchors(self, words: Words, _: pa.RecordBatch) -> NgramPositions:
        """Return the row index and word position of each anchor. Texts shorter than a window have none."""
        n_periods = np.where(
            words.counts >= self.window, words.counts // self.period + 1, 0
        )
        rows = np.repeat(counts_to_row_indices(n_periods), len(self.cover))
        positions = (
            concat_ranges(0, n_periods)[:, None] * self.period
            + np.mod(self.cover, self.period)
        ).ravel()
        in_bounds = positions + self.anchor_words <= words.counts[rows]
        return rows[in_bounds], positions[in_bounds]

    def windows_around(self, words: Words, batch: pa.RecordBatch) -> NgramPositions:
        """Return the row index and word position of each window containing an anchor from `batch["places"]`."""
        rows, positions = _flatten_positions(batch["places"])
        min_starts = np.maximum(positions - self.period + 1, 0)
        max_starts = np.minimum(positions, words.counts[rows] - self.window)
        starts, ends = (words.bounds[rows] + [min_starts, max_starts + 1])[
            :, min_starts <= max_starts
        ]
        is_start = interval_mask(starts, ends, len(words.starts))
        return (
            counts_to_row_indices(words.counts)[is_start],
            concat_ranges(0, words.counts)[is_start],
        )


def remove_repeated_passages(
    documents_df: DataFrame, settings: AnchorSettings = AnchorSettings()
) -> DataFrame:
    """Remove all words covered by a window that is duplicated within or across documents.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    including the first. Returns doc_id, n_words, n_removed and text (the remaining words, joined by single
    spaces) for each row. Null text is treated as empty. Duplicate rows count as repeated passages. Rows
    with a null doc_id are excluded from matching and keep their words. Only doc_id and text are read.
    """
    texts_df = documents_df.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    n_bytes = documents_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = choose_partition_count(
        documents_df.sparkSession, n_bytes, *SHARD_TEXT_BYTES
    )
    anchors_df = _find_repeated_ngrams(
        texts_df, settings.anchors, settings.anchor_words, n_shards
    )
    # Both joins are outer joins so that Spark shuffles the texts once and reuses the exchange.
    candidates_df = texts_df.join(anchors_df, "doc_id", "left").filter(
        coalesce(size("places") > 0, col("doc_id").isNull())
    )
    windows_df = _find_repeated_ngrams(
        candidates_df, settings.windows_around, settings.window, n_shards
    )
    dedup_result = map_text_chunks(
        partial(_remove_windows, settings.window), DEDUP_RESULT_TYPE, "text", "places"
    )
    return (
        texts_df.join(windows_df, "doc_id", "left")
        .select("doc_id", dedup_result.alias("cut"))
        .select("doc_id", "cut.*")
    )


def _find_repeated_ngrams(
    texts_df: DataFrame,
    select_ngrams: Callable[[Words, pa.RecordBatch], NgramPositions],
    ngram_size: int,
    n_shards: int,
) -> DataFrame:
    """Find duplicates among the n-grams chosen by `select_ngrams`, and return their positions (`places`) per doc_id.

    One hash assigns an n-gram to a shard and a second is compared within it. Shard size is bounded, so
    the false match probability per n-gram stays below 1e-12 for a corpus of any size.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(
                batch["text"], BLOCK_TEXT_BYTES, math.inf
            ):
                chunk = batch[chunk_slice].filter(
                    batch["doc_id"][chunk_slice].is_valid()
                )
                words = Words.of(chunk["text"])
                rows, positions = select_ngrams(words, chunk)
                word_hashes, starts = words.hashes(), words.bounds[rows] + positions
                hashes, shard_hashes = (
                    hash_ngrams(word_hashes, starts, ngram_size, base).view(np.int64)
                    for base in MIX_MULTIPLIERS
                )
                yield _pack_ngrams_by_shard(
                    shard_hashes % n_shards,
                    hashes,
                    chunk["doc_id"].to_numpy()[rows],
                    positions,
                    n_shards,
                )

    shards = group_by_index(
        texts_df.mapInArrow(hash_batches, PACKED_BLOCK_SCHEMA), "shard", n_shards
    )
    duplicates_df = shards.applyInArrow(
        _find_duplicates_in_shard, "doc_id BIGINT, place INT"
    )
    return duplicates_df.groupBy("doc_id").agg(collect_set("place").alias("places"))


def _pack_ngrams_by_shard(
    shards: np.ndarray,
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    n_shards: int,
) -> pa.RecordBatch:
    """Pack the n-grams of a chunk into one row per shard.

    N-grams duplicated within the chunk match each other in any shard, so they are moved together to a
    salted shard. Only one representative, without a position, goes to the original shard. This keeps
    frequent passages from causing skew.
    """
    is_duplicate, representatives = _find_duplicate_hashes(hashes)
    salted_shards = np.where(
        is_duplicate,
        (shards + hashes.sum() % n_shards + doc_ids.sum() % n_shards) % n_shards,
        shards,
    )
    shards = np.concatenate([salted_shards, shards[representatives]]).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, kind="stable")
    offsets = run_offsets(shards[order])
    columns = {
        "hashes": np.concatenate([hashes, hashes[representatives]]),
        "doc_ids": np.concatenate([doc_ids, np.zeros_like(representatives)]),
        "places": np.concatenate(
            [positions, np.full_like(representatives, NO_POSITION)]
        ).astype(np.int32),
    }
    list_arrays = {
        name: list_column(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shards[order[offsets[:-1]]].astype(np.int32), **list_arrays}
    )


def _find_duplicates_in_shard(parcels: pa.Table) -> pa.Table:
    hashes, doc_ids, positions = (
        pc.list_flatten(parcels[name]).to_numpy()
        for name in ("hashes", "doc_ids", "places")
    )
    is_duplicate = _find_duplicate_hashes(hashes)[0] & (positions != NO_POSITION)
    return pa.table({"doc_id": doc_ids[is_duplicate], "place": positions[is_duplicate]})


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the hashes that occur more than once, and the index of one occurrence of each."""
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    counts = np.diff(offsets)
    is_duplicate = np.zeros(len(hashes), dtype=bool)
    is_duplicate[order[np.repeat(counts > 1, counts)]] = True
    return is_duplicate, order[offsets[:-1][counts > 1]]


def _flatten_positions(positions: pa.Array) -> NgramPositions:
    return (
        counts_to_row_indices(positions.value_lengths().fill_null(0).to_numpy()),
        positions.flatten().to_numpy(),
    )


def _remove_windows(
    window_size: int, texts: pa.Array, duplicate_positions: pa.Array
) -> pa.Array:
    words = Words.of(texts)
    rows, positions = _flatten_positions(duplicate_positions)
    starts = (words.bounds[rows] + positions)[
        positions + window_size <= words.counts[rows]
    ]
    is_removed = interval_mask(starts, starts + window_size, len(words.starts))
    n_removed = np.diff(counts_to_offsets(is_removed)[words.bounds])
    return struct_column(
        n_words=words.counts, n_removed=n_removed, text=words.joined(~is_removed)
    )
