"""Validation and deduplication of the rating event stream."""

from pyspark.sql import DataFrame

from tastegrid.functions.ratings import is_valid_row


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop invalid events and deduplicate by `event_id`.

    An event may be redelivered arbitrarily late, so there is no watermark and the state retains
    every event_id. Use the RocksDB state store, as `build_session` does, to keep the state off-heap.
    """
    return events.filter(is_valid_row()).dropDuplicates(["event_id"])
