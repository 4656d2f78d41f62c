"""Helpers for passing Spark's Arrow batches to NumPy code in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tastegrid.llm.arrays import get_byte_buffers, run_offsets

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 256


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    return make_valid_utf8(coalesce(column, lit("")))


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield row slices that split a text column into chunks. Only a single-row chunk can exceed `max_bytes`."""
    _, offsets = get_byte_buffers(texts)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_text_chunks(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: Column | str,
    *other_cols: Column | str,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Column:
    """Apply `func(texts, *other_cols)` as an Arrow UDF, one chunk of rows at a time."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = iter_chunk_slices(columns[0], max_bytes, max_rows)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    return arrow_udf(apply_in_chunks, return_type)(sanitize_text(text_col), *other_cols)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric keys so that no key group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(
            run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
        )
        if last_group_start and sum(map(len, pending)) + last_group_start >= min_rows:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending, batch = [], batch.slice(last_group_start)
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
