"""SetSketch (Ertl, VLDB 2021): a compact set sketch that supports merging, LSH banding and comparison.

Each element generates an exponentially distributed arrival time per register. A register stores the
minimum over the set, quantized to a power of `BASE`. The sketch of a union is the element-wise maximum,
and the probability that two registers match is at least the Jaccard similarity of the sets.
"""

import numpy as np

from tastegrid.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_row_indices

N_REGISTERS = 256
# With these parameters, one byte per register covers cardinalities from one to a billion.
BASE, RATE = 1.125, 20.0
SIMILARITY_GRID = np.linspace(0, 1, 41)


def compute_set_sketches(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set, given the sets' concatenated 64-bit hashes and their sizes.

    An element's arrival times are generated in ascending order, each for a random register, so the
    element can be dropped once its latest time exceeds the largest minimum among its set's registers.
    """
    min_times = np.full((len(sizes), N_REGISTERS), np.inf)
    set_ids = counts_to_row_indices(sizes)
    last_times = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        steps = np.arange(n_drawn, n_drawn + 1 + n_drawn // 4, dtype=np.uint64)
        random_bits = mix64(elements + steps[:, None] * GOLDEN_GAMMA)
        uniform = ((random_bits >> np.uint64(12)).view(np.int64) + 0.5) / 2.0**52
        arrivals = last_times - np.cumsum(np.log(uniform), axis=0) / (
            RATE * N_REGISTERS
        )
        register_indices = set_ids * N_REGISTERS + (
            random_bits.view(np.int64) & (N_REGISTERS - 1)
        )
        np.minimum.at(min_times.ravel(), register_indices.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[-1] < min_times.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_times = arrivals[-1, active]
        n_drawn = n_drawn + len(steps)
    return np.clip(np.floor(1 - np.log(min_times) / np.log(BASE)), 0, 255).astype(
        np.uint8
    )


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest band width, in registers, whose false negative rate at `similarity` is within `miss_rate`."""
    valid_widths = (
        width
        for width in range(1, 9)
        if (1 - similarity**width) ** (N_REGISTERS // width) <= miss_rate
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Pack each LSH band of each sketch into a 64-bit key."""
    n_bands = N_REGISTERS // width
    padded = np.zeros((len(registers), n_bands, 8), dtype=np.uint8)
    padded[:, :, :width] = registers[:, : n_bands * width].reshape(-1, n_bands, width)
    return padded.view(np.uint64)[:, :, 0]


class JointJaccardEstimator:
    """Maximum likelihood estimator of Jaccard similarity from pairs of sketches and their set sizes.

    The likelihood uses the counts of greater, smaller and equal registers, which is more informative
    than the fraction of equal registers alone.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._n_greater = (left > right).sum(axis=1, keepdims=True)
        self._n_smaller = (left < right).sum(axis=1, keepdims=True)
        self._left_share = (left_sizes / (left_sizes + right_sizes))[:, None]
        self._ceiling = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )
        log_likelihoods = self._log_likelihood(self._ceiling[:, None] * SIMILARITY_GRID)
        self._peak = log_likelihoods.max(axis=1)
        self.most_likely = (
            self._ceiling * SIMILARITY_GRID[log_likelihoods.argmax(axis=1)]
        )

    def may_reach(self, similarity: float, miss_rate: float) -> np.ndarray:
        """Run a likelihood-ratio test that rejects at most `miss_rate` of the pairs with the given similarity."""
        at_threshold = self._log_likelihood(
            np.minimum(similarity, self._ceiling)[:, None]
        )[:, 0]
        is_plausible = (self.most_likely >= similarity) | (
            at_threshold - self._peak >= np.log(miss_rate)
        )
        return is_plausible & (self._ceiling >= similarity)

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        left_share = self._left_share
        right_share = 1 - self._left_share
        p_greater = -np.log1p(
            (right_share * similarity - left_share) * (1 - 1 / BASE)
        ) / np.log(BASE)
        p_smaller = -np.log1p(
            (left_share * similarity - right_share) * (1 - 1 / BASE)
        ) / np.log(BASE)
        n_equal = N_REGISTERS - self._n_greater - self._n_smaller
        outcomes = (
            (self._n_greater, p_greater),
            (self._n_smaller, p_smaller),
            (n_equal, 1 - p_greater - p_smaller),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-12))
            for count, probability in outcomes
        )
