"""Streaming ingestion of ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tastegrid.model import PAIR_KEYS
from tastegrid.operators.matrix import cell_values
from tastegrid.sources.keyed_table import KeyedTable
from tastegrid.sources.rating_files import parse_lines
from tastegrid.sources.store import TableStore
from tastegrid.streaming.events import deduplicate_events
from tastegrid.streaming.sinks import append_to_folder, commit_each_batch


def load_lines(lines: DataFrame, output_dir: str) -> DataStreamWriter:
    """Parse rating lines into one table, partitioned by `verdict`.

    `verdict=valid` holds the parsed ratings, and the other partitions hold quarantined lines. Using a
    single sink guarantees that each line is written to exactly one of the two.
    """
    return append_to_folder(parse_lines(lines), output_dir).partitionBy("verdict")


def cell_table(store: TableStore) -> KeyedTable:
    """Return the table of rating sums per user-item pair. Zero cells are retained, as they may become non-zero."""
    return KeyedTable(store, "cells", PAIR_KEYS, cell_values)


def add_to_cells(
    events: DataFrame, history: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Add each event's rating to its matrix cell. A new store is initialised from `history`."""
    cells = cell_table(store)
    if not cells.exists():
        cells.merge(history)
    return commit_each_batch(
        deduplicate_events(events).select(*PAIR_KEYS, "rating"), store, cells.merge
    )
