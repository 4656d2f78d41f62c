"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

MAX_FILES_TO_STAT = 200


class HadoopPath:
    """A path on any file system accessible to the session: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to this file, which must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: HadoopPath) -> None:
        """Move this path to `target`, which must not exist yet."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"Cannot move {self} to {target}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def get_input_fingerprint(
    spark: SparkSession, path: str
) -> dict[str, str | int | None]:
    """Return a fingerprint that identifies a file or directory and detects changes to it. Reads only metadata."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    totals = files.selectExpr(
        "sum(length) AS n_bytes",
        "bit_xor(xxhash64(path, length, modificationTime)) AS listing",
    )
    return {"path": path, **totals.first().asDict()}


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, estimated from a sample if there are many."""
    files = sorted(df.inputFiles())
    sizes = [
        HadoopPath(df.sparkSession, unquote(uri)).size()
        for uri in files[:: 1 + len(files) // MAX_FILES_TO_STAT]
    ]
    return sum(sizes) * len(files) // max(1, len(sizes))
