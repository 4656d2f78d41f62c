"""Tests for array packing: compressed size and lossless round trips."""

import numpy as np

from tastegrid.kernels.arrays import pack_arrays, unpack


def test_round_trip_preserves_dtype_shape_and_bytes():
    arrays = [
        np.array([np.nan, -0.0, np.inf, 5e-324, 0.1]),
        np.array([-(2**63), -1, 2**63 - 1]),
        np.array([3, 1, 2], dtype=np.int32),
        np.array([1, 255], dtype=np.uint8),
        np.array([True, False]),
        np.arange(20)[::3],
        np.arange(12.0).reshape(3, 4)[:, :1],
        np.empty((0, 3)),
        np.empty(0, dtype=np.int64),
    ]
    for actual, expected in zip(unpack(pack_arrays(*arrays)), arrays, strict=True):
        assert (actual.dtype, actual.shape, actual.tobytes()) == (
            expected.dtype,
            expected.shape,
            expected.tobytes(),
        )


def test_vectors_and_ratings_are_compressed():
    rng = np.random.default_rng(1)
    assert len(pack_arrays(rng.random((20_000, 10)))) < 7.2 * 200_000
    assert len(pack_arrays(rng.integers(1, 11, 200_000) / 2)) < 200_000


def test_sorted_ids_compress_to_a_few_bits_each():
    ids = 5_000_000_000 + np.random.default_rng(2).integers(1, 5, 100_000).cumsum()
    assert len(pack_arrays(ids)) < 0.4 * len(ids)
