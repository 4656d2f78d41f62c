"""Pack documents into training sequences that each mix the sources in target proportions."""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    grouping,
    lit,
    octet_length,
    rpad,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tastegrid.llm.arrays import (
    binary_column,
    counts_to_offsets,
    get_byte_buffers,
    run_offsets,
)
from tastegrid.llm.batches import iter_chunk_slices
from tastegrid.llm.round_robin import RoundRobin
from tastegrid.llm.tokenizing import TextEncoder
from tastegrid.operators.frames import summary_table
from tastegrid.operators.partitioning import (
    repartition_round_robin,
    get_shuffle_partitions,
)
from tastegrid.operators.wide_rows import WideRows
from tastegrid.settings import DEFAULT_SEED

PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, source STRING"
)
SEGMENTS_PER_TASK = 2


@dataclass(frozen=True)
class MixtureSettings:
    """Sequence length and source mixture settings for packing.

    `shares` maps sources to their target fraction of each sequence. Unlisted sources split the remainder
    in proportion to their token counts, so by default each sequence matches the corpus distribution and
    no source is exhausted early. The `max_queues` largest unlisted sources get dedicated queues and the
    rest share one. `seed` controls the random order of documents within each queue.
    """

    sequence_tokens: int = 1024
    shares: Mapping[str, float] = field(default_factory=dict)
    end_id: int = 0
    max_queues: int = 64
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        shares = self.shares.values()
        if (
            self.sequence_tokens < 1
            or min(shares, default=1) <= 0
            or round(sum(shares), 6) > 1
        ):
            raise ValueError(
                f"Sequences need room, and shares must be positive and add up to at most 1: {self}"
            )


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    mixture: MixtureSettings = MixtureSettings(),
) -> DataFrame:
    """Split documents into pieces and assign them to sequences by deficit round-robin over the sources.

    Each document is encoded as its token ids followed by `end_id`. Returns one row per piece: doc_id,
    start (token offset within the document), length, ids (little-endian uint32), doc_tokens, sequence_id,
    offset (within the sequence) and source. Every sequence except the last is full. The result does not
    depend on input partitioning. Null text is treated as empty, and a null source uses the shared queue.
    Duplicate rows and rows with a null doc_id are packed normally. Only doc_id, text and source are read.
    """
    encoded = documents.select(
        col("doc_id").cast("long"), "source", encoder.ids("text").alias("ids")
    )
    n_ids = (octet_length("ids") / encoder.id_type.itemsize).cast("long")
    materialized = WideRows(encoded.withColumn("doc_tokens", n_ids + 1))
    sources, queue_tokens = _plan_queues(materialized.table, mixture)
    scheduler = RoundRobin.over(
        queue_tokens,
        _compute_queue_weights(sources, queue_tokens, mixture.shares),
        mixture.sequence_tokens,
    )
    queued = _assign_queue_offsets(materialized, sources, queue_tokens, mixture.seed)
    return queued.mapInArrow(
        partial(_split_batches_into_pieces, scheduler, mixture, encoder.id_type),
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: sequence_id, n_tokens, piece_offsets and ids.

    The ids use the same encoding as the pieces. A sequence is padded to `sequence_tokens` unless its
    length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, lit(4 * sequence_tokens), lit(pad_id.to_bytes(4, "little")))
    ids = when(bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        ids.alias("ids"),
    )


def _plan_queues(
    encoded: DataFrame, mixture: MixtureSettings
) -> tuple[list[str], list[int]]:
    """Return the sources with a dedicated queue and the token count of each queue, with the shared queue last."""
    totals = encoded.rollup("source").agg(
        F.sum("doc_tokens").alias("n"), grouping("source").alias("is_total")
    )
    sort_keys = (
        desc("is_total"),
        col("source").isin(*mixture.shares).desc(),
        desc("n"),
        "source",
    )
    ranked = totals.filter("is_total = 1 OR source IS NOT NULL").orderBy(*sort_keys)
    rows = ranked.limit(1 + len(mixture.shares) + mixture.max_queues).collect()
    dedicated_tokens = [row.n for row in rows[1:]]
    return [row.source for row in rows[1:]], [
        *dedicated_tokens,
        rows[0].n - sum(dedicated_tokens) if rows else 0,
    ]


def _compute_queue_weights(
    sources: list[str], queue_tokens: list[int], shares: Mapping[str, float]
) -> list[float]:
    queues = list(zip([*sources, None], queue_tokens))
    unlisted_tokens = max(1, sum(n for source, n in queues if source not in shares))
    remaining_share = max(1e-9, 1 - sum(shares.values()))
    return [
        shares.get(source, remaining_share * n / unlisted_tokens)
        for source, n in queues
    ]


def _assign_queue_offsets(
    materialized: WideRows, sources: list[str], queue_tokens: list[int], seed: int
) -> DataFrame:
    """Add each document's `queue` and `head`, its starting token offset within that queue.

    To handle skew, each queue is split into segments in proportion to its size, so a dominant source is
    summed by many tasks. Each segment's running sum starts from the total of the preceding segments.
    There are only a few segments per shuffle partition regardless of corpus size, so their totals can
    be collected and broadcast. The sums need only document lengths, so they avoid shuffling token ids.
    """
    encoded = materialized.table
    spark = materialized.table.sparkSession
    n_segments = [
        1
        + n
        * SEGMENTS_PER_TASK
        * get_shuffle_partitions(spark)
        // max(1, sum(queue_tokens))
        for n in queue_tokens
    ]
    queue = col("queue")
    doc_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 32)
    segment = lit(counts_to_offsets(n_segments).tolist())[queue] + shiftright(
        doc_hash * lit(n_segments)[queue], 32
    )
    segmented = encoded.withColumn("queue", _queue_index(sources)).withColumn(
        "segment", segment.cast("int")
    )
    base_offsets, running_totals = [], Counter()
    for segment_id, queue_id, n in sorted(
        segmented.groupBy("segment", "queue").sum("doc_tokens").collect()
    ):
        base_offsets.append((segment_id, running_totals[queue_id]))
        running_totals[queue_id] += n
    sortable = _with_tie_breaker(materialized, segmented, sum(n_segments))
    with_base = sortable.join(
        broadcast(summary_table(spark, base_offsets, "segment INT, base BIGINT")),
        "segment",
    )
    segment_window = Window.partitionBy("segment").orderBy(
        doc_hash, "doc_id", "tie_breaker"
    )
    cumulative_tokens = F.sum("doc_tokens").over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    queue_offset = (col("base") + cumulative_tokens - col("doc_tokens")).alias("head")
    queue_offsets = repartition_round_robin(
        with_base, "segment", sum(n_segments)
    ).select("bucket", "row", queue_offset)
    return materialized.attach(segmented, queue_offsets, "head").select(
        "doc_id", "source", "ids", "queue", "head"
    )


def _with_tie_breaker(
    materialized: WideRows, segmented: DataFrame, n_segments: int
) -> DataFrame:
    """Add a `tie_breaker` sort key: ids and source for rows that share a doc_id within a segment, otherwise null."""
    is_repeated = count("*").over(Window.partitionBy("segment", "doc_id")) > 1
    flagged = repartition_round_robin(segmented, "segment", n_segments).withColumn(
        "is_repeated", is_repeated
    )
    if flagged.filter("is_repeated").isEmpty():
        return segmented.withColumn("tie_breaker", lit(None))
    tie_breaker = when(col("is_repeated"), struct("ids", "source"))
    return materialized.attach(segmented, flagged, "is_repeated").withColumn(
        "tie_breaker", tie_breaker
    )


def _queue_index(sources: list[str]) -> Column:
    position = array_position(lit(sources).cast("ARRAY<STRING>"), col("source"))
    return when(position > 0, position - 1).otherwise(len(sources)).cast("int")


def _split_batches_into_pieces(
    scheduler: RoundRobin,
    mixture: MixtureSettings,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sorted_batch = batch.sort_by([("queue", "ascending"), ("head", "ascending")])
        for start, end in pairwise(run_offsets(sorted_batch["queue"].to_numpy())):
            queue_batch = sorted_batch[start:end]
            for rows in iter_chunk_slices(queue_batch["ids"]):
                yield _split_queue_documents(
                    queue_batch[rows], scheduler, mixture, id_type
                )


def _split_queue_documents(
    documents: pa.RecordBatch,
    scheduler: RoundRobin,
    mixture: MixtureSettings,
    id_type: np.dtype,
) -> pa.RecordBatch:
    """Split documents at round-robin turn and sequence boundaries. Expects rows from one queue, sorted by `head`."""
    queue = documents["queue"][0].as_py()
    queue_offsets = documents["head"].to_numpy()
    seq_len = mixture.sequence_tokens
    data, byte_offsets = get_byte_buffers(documents["ids"])
    ids = np.insert(
        data.view(id_type).astype("<u4"),
        byte_offsets[1:] // id_type.itemsize,
        mixture.end_id,
    )
    doc_tokens = np.diff(byte_offsets) // id_type.itemsize + 1
    doc_starts = counts_to_offsets(doc_tokens)[:-1]
    turn_starts = scheduler.turn_starts(
        queue, queue_offsets, queue_offsets + doc_tokens
    )
    output_offsets = scheduler.places(queue, turn_starts)
    # Convert token offsets within the whole queue to offsets within this batch.
    piece_starts = (
        turn_starts
        - (queue_offsets - doc_starts)[
            np.searchsorted(queue_offsets, turn_starts, side="right") - 1
        ]
    )
    while (
        overflows := np.flatnonzero(
            output_offsets % seq_len + np.diff(piece_starts, append=len(ids)) > seq_len
        )
    ).size:
        remaining_capacity = seq_len - output_offsets[overflows] % seq_len
        piece_starts, output_offsets = (
            np.insert(values, overflows + 1, values[overflows] + remaining_capacity)
            for values in (piece_starts, output_offsets)
        )
    doc_indices = np.searchsorted(doc_starts, piece_starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": np.diff(piece_starts, append=len(ids)),
            "ids": binary_column(ids, np.append(piece_starts, len(ids))),
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": output_offsets // seq_len,
            "offset": output_offsets % seq_len,
            "source": documents["source"].take(doc_indices),
        }
    )
