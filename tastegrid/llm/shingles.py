"""Word shingle sets, represented as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    run_offsets,
)
from tastegrid.llm.batches import iter_chunk_slices
from tastegrid.llm.words import Words, hash_ngrams

SHINGLES_PER_PRODUCT = 4096


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields one shingle of all its words. A text without words yields none.
    """
    sets = []
    for chunk_slice in iter_chunk_slices(texts):
        words = Words.of(pc.ascii_lower(texts[chunk_slice]))
        lengths = np.clip(words.counts, 1, shingle_size)
        counts = words.counts - lengths + 1
        hashes = hash_ngrams(
            words.hashes(),
            concat_ranges(words.bounds[:-1], counts),
            np.repeat(lengths, counts),
        )
        sets += [
            shingles[run_offsets(shingles)[:-1]]
            for shingles in map(
                np.sort, np.split(hashes, counts_to_offsets(counts)[1:-1])
            )
        ]
    return sets


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of sets `left[i]`, `right[i]` using incidence matrix products."""
    set_ids, pair_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    elements = np.concatenate([sets[index] for index in set_ids])
    order = np.argsort(elements)
    doc_freqs = np.diff(run_offsets(elements[order]))
    rows = counts_to_row_indices([len(sets[index]) for index in set_ids])[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    columns = counts_to_row_indices(doc_freqs[doc_freqs > 1])
    overlap_counts = np.zeros((len(set_ids), len(set_ids)), dtype=np.int64)
    splits = run_offsets(columns // SHINGLES_PER_PRODUCT)[1:-1]
    for block_rows, block_columns in zip(
        np.split(rows, splits), np.split(columns % SHINGLES_PER_PRODUCT, splits)
    ):
        incidence = np.zeros(
            (len(set_ids), block_columns.max(initial=0) + 1), dtype=np.float32
        )
        incidence[block_rows, block_columns] = 1
        overlap_counts += (incidence @ incidence.T).astype(np.int64)
    return overlap_counts[tuple(pair_indices.reshape(2, -1))]
