"""Vectorized word splitting, word hashing and n-gram hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastegrid.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    binary_column,
    counts_to_offsets,
    interval_mask,
    mix64,
    concat_ranges,
)

# Lookup table of the byte values that can be part of a word.
NOT_WHITE_SPACE = bytes(not bytes([value]).isspace() for value in range(256))

LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], dtype=np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets into a shared byte buffer.

    Word w is `data[starts[w]:ends[w]]`, and text t contains the words `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
        """Split non-null texts into words, defined as maximal runs of the bytes flagged in `word_bytes`."""
        rows = texts.cast(pa.large_binary()).to_pylist()
        # The padding lets `hashes` read eight bytes from any offset.
        data = b" ".join([*rows, b" " * 8])
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
        )
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        text_starts = counts_to_offsets([len(row) + 1 for row in rows])
        return cls(
            np.frombuffer(data, np.uint8),
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def stems(self, n_bytes: int) -> Words:
        """Return the first `n_bytes` bytes of each word, skipping shorter words."""
        long_words = np.flatnonzero(self.lengths >= n_bytes)
        return Words(
            self.data,
            self.starts[long_words],
            self.starts[long_words] + n_bytes,
            np.searchsorted(long_words, self.bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.lengths
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(n_remaining, 8)])
                + n_remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            ),
        )
        return hashes

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by `keep_mask`, separated by single spaces."""
        starts = self.starts[keep_mask]
        ends = self.ends[keep_mask] + 1
        offsets = counts_to_offsets(keep_mask)[self.bounds]
        data = self.data.copy()
        data[ends - 1] = ord(" ")
        ends[offsets[1:][np.diff(offsets) > 0] - 1] -= 1
        return binary_column(
            data[interval_mask(starts, ends, len(data))],
            counts_to_offsets(ends - starts)[offsets],
        ).cast(pa.string())


def hash_ngrams(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    base: np.uint64 = MIX_MULTIPLIERS[0],
) -> np.ndarray:
    """Compute a 64-bit rolling hash in constant time per n-gram. Each odd `base` gives a different hash function."""
    size = len(word_hashes) + 1
    powers = np.cumprod(np.full(size, base))
    inverse_powers = np.cumprod(
        np.full(size, pow(int(base), -1, 1 << 64), dtype=np.uint64)
    )
    prefix_sums = np.zeros(size, dtype=np.uint64)
    np.cumsum(word_hashes * powers[:-1], out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
