"""Z-order sort keys that cluster vectors by direction."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrays import sorted_vectors
from tastegrid.kernels.parcels import iter_table_chunks, pack_blocks, unpack_blocks

VALUES_PER_CHUNK = 2_000_000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow and underflow. Zero rows are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def z_order_keys(unit_vectors: np.ndarray, seed: int | list[int]) -> np.ndarray:
    """Return each vector's binary sort key on a randomly rotated and shifted Z-order curve."""
    n, rank = unit_vectors.shape
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(rank, rank)))[0]
    in_unit_cube = (
        np.einsum("nk,kj->nj", unit_vectors, rotation) + 1 + 2 * rng.random(rank)
    ) / 4
    grid = np.ascontiguousarray(in_unit_cube * 0xFFFF, dtype=">u2")
    bits = np.unpackbits(grid.view(np.uint8), axis=1).reshape(n, rank, 16)
    interleaved = np.packbits(bits.transpose(0, 2, 1).reshape(n, 16 * rank), axis=1)
    return interleaved.view(f"S{2 * rank}")[:, 0]


def unique_z_order_keys(
    ids: np.ndarray, unit_vectors: np.ndarray, seed: int, curve: int
) -> np.ndarray:
    """Return unique binary sort keys: the Z-order key for `seed` and `curve`, plus a hashed id as a tiebreaker."""
    z_keys = z_order_keys(unit_vectors, [seed, curve])
    fields = np.empty(len(ids), dtype=[("place", z_keys.dtype), ("copy", ">i8")])
    fields["place"], fields["copy"] = z_keys, ids * (
        np.random.default_rng(curve).integers(2**62) | 1
    )
    return fields.view(f"S{fields.itemsize}")


class CurvePartitioner(NamedTuple):
    """Range partitioner that splits each curve into the same number of segments at the boundaries in `cuts`.

    Segment ids (the `stretch` column) are consecutive across all curves.
    """

    rank: int
    seed: int
    cuts: list[np.ndarray]

    @property
    def n_stretches(self) -> int:
        return len(self.cuts[0]) + 1

    def sizes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial counts of (id, features) rows per segment."""
        for segments, _, _ in self._placed(batches):
            yield pa.record_batch(
                list(np.unique(segments, return_counts=True)), names=["stretch", "n"]
            )

    def parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack ids and vectors into blocks keyed by segment, emitting each vector once per curve."""
        for assignments in self._placed(batches):
            yield pack_blocks(*assignments)

    def _placed(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for chunk in iter_table_chunks(batches, VALUES_PER_CHUNK // self.rank):
            ids, vectors = sorted_vectors(chunk, self.rank)
            unit_vectors = normalize_rows(vectors)
            for curve, boundaries in enumerate(self.cuts):
                segments = boundaries.searchsorted(
                    unique_z_order_keys(ids, unit_vectors, self.seed, curve)
                )
                yield curve * self.n_stretches + segments, ids, vectors


def fit_curve_partitioner(
    sample: pa.Table, rank: int, seed: int, n_curves: int, n_segments: int
) -> CurvePartitioner:
    """Fit segment boundaries that split a sample of (id, features) rows evenly along each curve."""
    ids, vectors = sorted_vectors(sample, rank)
    unit_vectors = normalize_rows(vectors)
    splits = np.arange(1, min(n_segments, len(ids))) * len(ids) // n_segments
    boundaries = [
        np.sort(unique_z_order_keys(ids, unit_vectors, seed, curve))[splits]
        for curve in range(n_curves)
    ]
    return CurvePartitioner(rank, seed, boundaries)


class WindowLayout(NamedTuple):
    """Layout of `n_windows` equal-sized windows per curve. `offsets` counts the vectors before each segment."""

    curves: CurvePartitioner
    offsets: list[int]
    n_vectors: int
    n_windows: int

    def of_stretch(self, blocks: pa.Table, whole: bool) -> list[np.ndarray]:
        """Return a segment's window ids, vector ids and unit vectors, sorted by window.

        If `whole` is true, select the windows fully contained in the segment; otherwise, those crossing its boundaries.
        """
        (ids, vectors), segment = unpack_blocks(blocks), blocks["number"][0].as_py()
        unit_vectors = normalize_rows(vectors)
        order = np.argsort(
            unique_z_order_keys(
                ids, unit_vectors, self.curves.seed, segment // self.curves.n_stretches
            )
        )
        curves, positions = np.divmod(
            self.offsets[segment] + np.arange(-1, len(ids) + 1), self.n_vectors
        )
        windows = curves * self.n_windows + positions * self.n_windows // self.n_vectors
        segment_windows = windows[1:-1]
        adjacent_windows = windows[[0, -1]]
        mask = np.isin(segment_windows, adjacent_windows) != whole
        return [segment_windows[mask], ids[order[mask]], unit_vectors[order[mask]]]
