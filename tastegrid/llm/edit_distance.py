"""Myers' bit-parallel edit distance (JACM 1999) between a pattern and the closest substring of a text."""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np

WORD_BITS = 64

Bits = TypeVar("Bits", int, np.ndarray)


def infix_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between a non-empty pattern and any substring of the text."""
    if pattern in text:
        return 0
    bitmasks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        bitmasks[char] = bitmasks.get(char, 0) | 1 << position
    return min(
        _iter_myers_distances((bitmasks.get(char, 0) for char in text), len(pattern)),
        default=len(pattern),
    )


def infix_distances(
    patterns: np.ndarray,
    lengths: np.ndarray,
    pattern_idx: np.ndarray,
    texts: np.ndarray,
) -> np.ndarray:
    """Compute a vectorized `infix_distance` between `patterns[pattern_idx[i]]` and `texts[i]` for each row i.

    Both matrices hold bytes. `lengths` gives each pattern's length, which must not exceed `WORD_BITS`.
    """
    bitmasks = np.zeros((len(patterns), 256), dtype=np.uint64)
    for position, symbols in enumerate(patterns.T):
        bitmasks[np.arange(len(patterns)), symbols] |= np.uint64(1 << position)
    match_masks = (bitmasks.ravel()[pattern_idx * 256 + symbols] for symbols in texts.T)
    return reduce(
        np.minimum,
        _iter_myers_distances(match_masks, lengths[pattern_idx].astype(np.uint64)),
    ).astype(np.int64)


def _iter_myers_distances(match_masks: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """Yield the edit distance at each text character, given its bitmask of matching pattern positions.

    One column of the DP matrix is stored as two bit vectors: its positive and negative vertical deltas.
    The same code handles one pattern of any length (Python integers) or many short ones (NumPy arrays).
    """
    last_bit = length - 1
    full_mask = ((1 << last_bit) - 1) * 2 + 1
    vert_pos = full_mask
    vert_neg = 0
    distance = length
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance
