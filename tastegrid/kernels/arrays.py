"""Conversions between Arrow columns and NumPy arrays."""

import io
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Packed array header: dtype, row count, column count (-1 if 1-D), compressed size in bytes, delta encoding flag.
HEADER = "<3sqiq?"


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Copy a column of equal-length lists into a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(-1, width).copy()


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sorted_vectors(factors: pa.Table, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of a factor table in ascending order, and their vectors as a matrix."""
    factors = factors.sort_by("id")
    return factors["id"].to_numpy(), to_matrix(factors["features"], rank)


def lookup_indices(sorted_ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the index of each of `lookup_ids` in `sorted_ids`, or -1 if it is missing."""
    if len(sorted_ids) == 0:
        return np.full(len(lookup_ids), -1)
    indices = np.searchsorted(sorted_ids, lookup_ids)
    return np.where(sorted_ids.take(indices, mode="clip") == lookup_ids, indices, -1)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise numeric vectors and matrices into one binary value to avoid per-element overhead in Spark.

    Each array is split into byte planes (all first bytes, then all second bytes, and so on), so that signs,
    exponents and leading zeros compress well. The encoding is lossless. Sorted integer vectors are delta-encoded.
    """
    codec, parts = pa.Codec("zstd", 1), []
    for array in arrays:
        is_delta = (
            array.ndim == 1
            and array.dtype.kind in "iu"
            and (array[1:] >= array[:-1]).all()
        )
        if is_delta:
            array = np.concatenate([array[:1], np.diff(array)])
        planes = np.ascontiguousarray(
            array.ravel().view(np.uint8).reshape(-1, array.itemsize).T
        )
        payload = codec.compress(planes.ravel())
        n_columns = array.shape[1] if array.ndim > 1 else -1
        parts += [
            struct.pack(
                HEADER,
                array.dtype.str.encode(),
                len(array),
                n_columns,
                len(payload),
                is_delta,
            ),
            payload,
        ]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialise the arrays written by `pack_arrays`."""
    codec = pa.Codec("zstd")
    buffer = io.BytesIO(packed)
    arrays = []
    while header := buffer.read(struct.calcsize(HEADER)):
        dtype, n_rows, n_columns, n_bytes, is_delta = struct.unpack(HEADER, header)
        array = np.empty(
            n_rows if n_columns < 0 else (n_rows, n_columns), dtype.decode()
        )
        planes = np.frombuffer(
            codec.decompress(buffer.read(n_bytes), array.nbytes), np.uint8
        )
        for byte_offset, plane in enumerate(planes.reshape(array.itemsize, -1)):
            array.ravel().view(np.uint8)[byte_offset :: array.itemsize] = plane
        arrays.append(array.cumsum(dtype=array.dtype) if is_delta else array)
    return arrays


def unpack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode rows of `side` and `vectors` (packed ids and factor matrix) into (side, id, features) rows."""
    for row in iter_rows(batches):
        ids, vectors, *_ = unpack(row["vectors"])
        side = pa.repeat(row["side"], len(ids))
        yield pa.record_batch(
            {"side": side, "id": ids, "features": from_matrix(vectors)}
        )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as Python dicts, converting one at a time because rows can be large."""
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()
