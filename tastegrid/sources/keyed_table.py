"""Upserts into a published table that has one row per key."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, max_by, struct

from tastegrid.sources.store import TableStore


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as a base directory plus delta directories.

    `combine` reduces rows to one per key, by summing them or selecting the latest. Its result must
    not depend on how the rows are batched. A merge writes only a delta, so its cost scales with batch
    size rather than table size. After `max_pending` merges, the deltas are compacted into the base. If
    `changes_win` is set, a delta row always replaces the base row, and reads scan the base only once.
    """

    store: TableStore
    name: str
    keys: tuple[str, ...]
    combine: Callable[[DataFrame], DataFrame]
    max_pending: int = 32
    changes_win: bool = False

    def exists(self) -> bool:
        return self.name in self.store

    def read(self) -> DataFrame:
        """Return the current row for every key."""
        return self._current(None)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current row for each distinct key in `keys_df`."""
        return self.combine(
            self.store.read(self.name).join(keys_df, list(self.keys), "left_semi")
        )

    def merge(
        self, changes: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> None:
        """Upsert `changes` and set `properties` in a single commit."""
        merge_atomically({self: changes}, properties)

    def _current(self, changes: DataFrame | None) -> DataFrame:
        """Apply the deltas and `changes`, combining only changed keys to avoid shuffling a large base."""
        base_path, *delta_paths = self.store.folders(self.name)
        base = self.store.read(self.name, [base_path])
        if delta_paths:
            deltas = self.store.read(self.name, delta_paths)
            changes = deltas if changes is None else deltas.unionByName(changes)
        if changes is None:
            return base
        keys = list(self.keys)
        changed_keys = changes.select(*keys)
        if not self.changes_win:
            changes = base.join(changed_keys, keys, "left_semi").unionByName(changes)
        return base.join(changed_keys, keys, "left_anti").unionByName(
            self.combine(changes)
        )


def merge_atomically(
    changes: Mapping[KeyedTable, DataFrame], properties: Mapping[str, Any] | None = None
) -> None:
    """Upsert into multiple tables of the same store and set `properties` in a single commit."""
    compacted, appended = {}, {}
    for table, df in changes.items():
        if table.exists() and len(table.store.folders(table.name)) > table.max_pending:
            compacted[table.name] = table._current(table.combine(df))
        else:
            appended[table.name] = table.combine(df)
    (store,) = {table.store for table in changes}
    store.commit(compacted, appended, properties)


def last_write_wins_table(store: TableStore, name: str, *keys: str) -> KeyedTable:
    """Return a table that keeps the row with the highest `revision` per key. Null revisions rank lowest."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in keys))
        latest = max_by(values, coalesce("revision", lit(-1))).alias("latest")
        return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")

    return KeyedTable(store, name, keys, get_latest_records, changes_win=True)


def with_revision(df: DataFrame, store: TableStore) -> DataFrame:
    """Add a `revision` column that is higher than any revision in the store."""
    return df.withColumn("revision", lit(store.version).cast("long"))
