"""Atomic commits across a job's Parquet tables.

Overwriting a directory deletes the old table before the new one exists. Each write therefore goes
to a new directory, and a small manifest, written last, lists the current directories:

    <root>/user_factors/commit=00000002-5f0c1e9a/part-*.parquet
    <root>/_manifests/00000002.json

A job that fails mid-commit writes no manifest, so readers still see the previous consistent snapshot.
Only one writer is supported at a time. It deletes only its own output, once that has been unreferenced for
`RETAINED_VERSIONS` commits. `TableStore.superseded_folders` lists stale directories from earlier runs.
"""

import json
import uuid
from collections import deque
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastegrid.errors import StoreError
from tastegrid.session import map_concurrently
from tastegrid.sources.paths import HadoopPath
from tastegrid.sources.scratch import new_folder_path

RETAINED_VERSIONS = 8


class TableStore:
    """Named tables and JSON properties under one root directory, as of the latest manifest."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        """Open the store at `root`, or a new one under the shared root. Pass `version` to open an earlier snapshot."""
        self.spark = spark
        self.root = root or new_folder_path(spark, "output")
        self._manifests = HadoopPath(spark, f"{self.root}/_manifests")
        self._manifest: dict[str, Any] = {"version": 0, "tables": {}, "properties": {}}
        self._own_folders: set[str] = set()
        self._own_commits: deque[tuple[HadoopPath, set[str]]] = deque()
        self.refresh(version)

    def refresh(self, version: int | None = None) -> None:
        """Load the latest manifest to pick up other jobs' commits, or the manifest of `version` if given."""
        if version := version or self._latest_version():
            if not self._manifest_path(version).exists():
                raise StoreError(f"{self.root} does not hold version {version}.")
            self._manifest = json.loads(self._manifest_path(version).read_text())

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def properties(self) -> Mapping[str, Any]:
        return self._manifest["properties"]

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet directories, oldest first."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._entry(name)["folders"]
        ]

    def read(self, name: str, folders: list[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given directories."""
        schema = StructType.fromJson(self._entry(name)["schema"])
        return self.spark.read.schema(schema).parquet(*(folders or self.folders(name)))

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically overwrite the `replace` tables, append to the `append` tables and set `properties`."""
        append = append or {}
        writes = {**(replace or {}), **append}
        folder = f"commit={self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        paths = {name: f"{self.root}/{name}/{folder}" for name in writes}
        map_concurrently(
            self.spark, lambda name: writes[name].write.parquet(paths[name]), writes
        )
        self._own_folders.update(paths.values())
        tables = dict(self._manifest["tables"])
        for name, df in writes.items():
            existing_folders = (
                tables[name]["folders"] if name in append and name in tables else []
            )
            tables[name] = {
                "schema": df.schema.jsonValue(),
                "folders": [*existing_folders, folder],
            }
        self._put_live(tables, {**self.properties, **(properties or {})})

    def restore(self, version: int) -> None:
        """Roll back tables and properties to an earlier version, as a new commit. No data is copied."""
        snapshot = TableStore(self.spark, self.root, version)
        self._put_live(snapshot._manifest["tables"], snapshot.properties)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return a DataFrame that reads the committed data."""
        self.commit(replace={name: df})
        return self.read(name)

    def claim(self, name: str, value: Any) -> None:
        """Record a provenance property, raising `StoreError` if the saved results have a different value for it."""
        if name not in self.properties:
            self.commit(properties={name: value})
        elif self.properties[name] != value:
            raise StoreError(
                f"{self.root} holds results for {name} {self.properties[name]}, not {value}. "
                "Use another output folder."
            )

    def superseded_folders(self) -> list[str]:
        """List superseded and uncommitted directories, for a retention job to delete once no job uses them."""
        return [
            f"{self.root}/{name}/{folder}"
            for name, entry in self._manifest["tables"].items()
            for folder in HadoopPath(self.spark, f"{self.root}/{name}").names()
            if folder not in entry["folders"]
        ]

    def _put_live(
        self, tables: Mapping[str, Any], properties: Mapping[str, Any]
    ) -> None:
        manifest = {
            "version": self.version + 1,
            "tables": tables,
            "properties": properties,
        }
        temp_path = self._manifests / f"{uuid.uuid4().hex}.draft"
        path = self._manifest_path(self.version + 1)
        conflict_error = StoreError(
            f"Another job has written to {self.root} in the meantime."
        )
        if self._latest_version() != self.version:
            raise conflict_error
        temp_path.write_text(json.dumps(manifest))
        try:
            temp_path.rename(path)
        except FileExistsError as error:
            raise conflict_error from error
        self._manifest = manifest
        self._own_commits.append(
            (path, {folder for name in tables for folder in self.folders(name)})
        )
        if len(self._own_commits) > RETAINED_VERSIONS:
            self._own_commits.popleft()[0].remove()
            for folder in self._own_folders.difference(
                *(referenced for _, referenced in self._own_commits)
            ):
                HadoopPath(self.spark, folder).remove()
                self._own_folders.remove(folder)

    def _latest_version(self) -> int:
        return max(
            (
                int(name[:-5])
                for name in self._manifests.names()
                if name.endswith(".json")
            ),
            default=0,
        )

    def _manifest_path(self, version: int) -> HadoopPath:
        return self._manifests / f"{version:08d}.json"

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise StoreError(f"{self.root} has no published table '{name}'.")
        return self._manifest["tables"][name]
