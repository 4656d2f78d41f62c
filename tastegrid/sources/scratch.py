"""Intermediate results, written to shared storage so that they survive executor loss."""

import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod
from pyspark.sql.types import BinaryType, StructType

from tastegrid.errors import StoreError
from tastegrid.sources.paths import HadoopPath

# Binary columns hold multi-megabyte packed arrays. Parquet must not buffer 100 such rows before
# checking their size, and dictionary encoding does not help. Small row groups let readers skip
# the rows they do not need.
PACKED_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
SKIPPABLE_ROW_OPTIONS = {**PACKED_ROW_OPTIONS, "parquet.block.row.count.limit": "1"}
# With this many candidate labels per bucket, the probability that none hashes to a given bucket is exp(-50).
CANDIDATES_PER_BUCKET = 50

_scoped_folders: ContextVar[list[HadoopPath] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else Hadoop's temporary folder on the default file system.

    A cluster whose default file system is each machine's own disk has to name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        hadoop_conf = sc._jsc.hadoopConfiguration()
        if (
            hadoop_conf.get("fs.defaultFS").startswith("file:")
            and sc.master.partition("[")[0] != "local"
        ):
            raise StoreError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = hadoop_conf.get("hadoop.tmp.dir")
    return root


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/tastegrid/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> HadoopPath:
    """Create a directory that is deleted when the enclosing `scratch_scope` ends, or at exit if there is none."""
    folder = HadoopPath(spark, new_folder_path(spark, "scratch"))
    folder.make_folder()
    _register_cleanup(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch directories created within the block when it exits.

    Yields a `retain(df)` callback that defers cleanup of the directories `df` reads to the enclosing scope.
    """
    folders: list[HadoopPath] = []
    retained_names: set[str] = set()

    def retain(table: DataFrame) -> DataFrame:
        if folders:
            retained_names.update(
                name for file in table.inputFiles() for name in file.split("/")
            )
        return table

    token = _scoped_folders.set(folders)
    try:
        yield retain
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            if folder.name in retained_names:
                _register_cleanup(folder)
            else:
                folder.remove()


class Buckets:
    """A bucket spec with one value of `column` per bucket. Tables saved with it are cogrouped without a shuffle."""

    def __init__(self, spark: SparkSession, column: str, count: int):
        self.column, self.count = column, count
        candidates = spark.range(
            0, CANDIDATES_PER_BUCKET * count, numPartitions=1
        ).selectExpr("int(id) AS label")
        bucket_labels = candidates.groupBy(pmod(F.hash("label"), lit(count))).min(
            "label"
        )
        self.labels = sorted(label for _, label in bucket_labels.collect())

    def assign(self, table: DataFrame, index: Column) -> DataFrame:
        """Add the bucket column, mapping the zero-based `index` round-robin onto the labels in ascending order."""
        labels = expr(f"array({', '.join(map(str, self.labels))})")
        return table.withColumn(self.column, labels[index % self.count])

    def gather(self, table: DataFrame) -> DataFrame:
        """Repartition by the bucket column to match the partitioning of a bucketed scan."""
        return table.repartition(self.count, self.column)

    def cogroup(
        self,
        left: DataFrame,
        right: DataFrame,
        func: Callable,
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup both DataFrames by bucket and apply `func` to each pair of Arrow tables."""
        return (
            left.groupBy(self.column)
            .cogroup(right.groupBy(self.column))
            .applyInArrow(func, schema)
        )


def materialize(
    table: DataFrame,
    *partition_by: str,
    reader: SparkSession | None = None,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch storage and return a Parquet scan with accurate size statistics and no lineage.

    The scan uses the `reader` session, which defaults to the session of `table`.
    """
    spark = reader or table.sparkSession
    return _write_and_read(spark, table, scratch_folder(spark), partition_by, buckets)


class RollingTable:
    """Checkpointed state of an iterative job. Only the latest versions are retained, to bound disk usage."""

    def __init__(self, max_versions: int = 1):
        self._n_kept = max_versions
        self._folders: deque[HadoopPath] = deque()

    def save(
        self, table: DataFrame, *partition_by: str, buckets: Buckets | None = None
    ) -> DataFrame:
        """Like `materialize`, but the returned DataFrame becomes unreadable after `max_versions` more saves."""
        self._folders.append(scratch_folder(table.sparkSession))
        saved_df = _write_and_read(
            table.sparkSession, table, self._folders[-1], partition_by, buckets
        )
        if len(self._folders) > self._n_kept:
            self._folders.popleft().remove()
        return saved_df


class GrowingTable:
    """An appendable scratch table that passes rows to later iterations, each reading only its own partitions."""

    def __init__(
        self, spark: SparkSession, *partition_by: str, parent: HadoopPath | None = None
    ):
        """If `parent` is given, the table is stored in that directory and outlives the scratch scope."""
        self.spark = spark
        self._partition_by = partition_by
        self._folder = parent / uuid.uuid4().hex if parent else scratch_folder(spark)

    def append(self, df: DataFrame) -> None:
        _writer(df, self._partition_by, SKIPPABLE_ROW_OPTIONS).mode("append").parquet(
            str(self._folder)
        )

    def folder(self, **partition: int) -> HadoopPath:
        """Return the directory for the given values of the leading partition columns."""
        return self._folder / "/".join(
            f"{name}={partition[name]}" for name in self._partition_by[: len(partition)]
        )

    def remove(self, **partition: int) -> None:
        """Drop the partitions matching the given values of the leading partition columns."""
        self.folder(**partition).remove()


def read_folders(
    spark: SparkSession, schema: str, folders: Iterable[HadoopPath]
) -> DataFrame:
    """Recursively read the directories that exist, without partition columns. Columns missing from a file are null."""
    existing_paths = [str(folder) for folder in folders if folder.exists()]
    return spark.read.schema(schema).parquet(*existing_paths, recursiveFileLookup=True)


def read_per_task(
    spark: SparkSession,
    schema: str,
    folders_by_task: Mapping[int, Iterable[HadoopPath]],
) -> DataFrame:
    """Read each task's directories into its own partition without a shuffle, adding a `task` ID column."""
    # A union of only single-partition inputs would collapse into one partition. The empty range prevents that.
    result = spark.range(0).selectExpr("int(id) AS task")
    for task_id, task_folders in folders_by_task.items():
        task_df = (
            read_folders(spark, schema, task_folders)
            .coalesce(1)
            .selectExpr(f"{task_id} AS task", "*")
        )
        result = result.unionByName(task_df, allowMissingColumns=True)
    return result


def _register_cleanup(folder: HadoopPath) -> None:
    scope_folders = _scoped_folders.get()
    if scope_folders is None:
        folder.remove_at_exit()
    else:
        scope_folders.append(folder)


def _write_and_read(
    spark: SparkSession,
    table: DataFrame,
    folder: HadoopPath,
    partition_by: tuple[str, ...],
    buckets: Buckets | None,
) -> DataFrame:
    path = f"{folder}/table"
    writer = _writer(table, partition_by, PACKED_ROW_OPTIONS)
    if buckets is None:
        writer.parquet(path)
        return spark.read.schema(table.schema).parquet(path)
    # Bucketing requires a catalog table. It is external, so its files and the scan remain valid after DROP TABLE.
    table_name = folder.name.replace("-", "_")
    writer.bucketBy(buckets.count, buckets.column).saveAsTable(
        table_name, "parquet", path=path
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _writer(
    table: DataFrame, partition_by: tuple[str, ...], packed_options: dict[str, str]
) -> DataFrameWriter:
    is_packed = any(isinstance(field.dataType, BinaryType) for field in table.schema)
    return table.write.options(**(packed_options if is_packed else {})).partitionBy(
        *partition_by
    )
