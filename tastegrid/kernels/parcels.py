"""Pack numeric rows into binary blocks for shuffling, with one block per integer group key."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrays import pack_arrays, unpack

PACKED_BLOCK_SCHEMA = "number INT, parcel BINARY"
CHUNK_ROWS = 500_000


def iter_table_chunks(
    batches: Iterator[pa.RecordBatch], n_rows: int = CHUNK_ROWS
) -> Iterator[pa.Table]:
    """Combine record batches into non-empty tables of about `n_rows` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def pack_blocks(keys: np.ndarray, *arrays: np.ndarray) -> pa.RecordBatch:
    """Pack the rows of all arrays into one block per distinct key, preserving row order within each block."""
    order = np.argsort(keys, kind="stable")
    unique_keys, offsets = np.unique(keys[order], return_index=True)
    blocks = [
        pack_arrays(*(values[indices] for values in arrays))
        for indices in np.split(order, offsets)[1:]
    ]
    return pa.record_batch(
        {
            "number": pa.array(unique_keys, pa.int32()),
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def unpack_blocks(blocks: pa.Table) -> list[np.ndarray]:
    """Unpack all blocks and concatenate their corresponding arrays."""
    return [
        np.concatenate(parts)
        for parts in zip(*map(unpack, blocks["parcel"].to_pylist()))
    ]


def pack_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_column: str
) -> Iterator[pa.RecordBatch]:
    """Pack all columns into blocks by `key_column`, sorting by the first non-key column so it compresses better."""
    for chunk in iter_table_chunks(batches):
        chunk = chunk.sort_by(
            next(
                (name for name in chunk.column_names if name != key_column), key_column
            )
        )
        yield pack_blocks(
            chunk[key_column].to_numpy(),
            *(column.to_numpy() for column in chunk.columns),
        )
