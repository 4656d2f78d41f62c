"""Reader for corpus tables, stored as `<name>.parquet` files or folders under one directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, embeddings or pages."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
