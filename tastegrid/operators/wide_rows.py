"""A bucketed join that adds a column computed by a shuffle to wide rows, without shuffling the rows themselves."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from tastegrid.operators.partitioning import get_shuffle_partitions
from tastegrid.session import temporary_setting
from tastegrid.sources.paths import estimate_input_bytes
from tastegrid.sources.scratch import Buckets, materialize

INPUT_BYTES_PER_BUCKET = 64_000_000
ROWS_PER_RUN = 4096


class WideRows:
    """A bucketed scratch `table`. Each task's output goes to one `bucket`, with unique, consecutive `row` ids."""

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        target_buckets = max(
            get_shuffle_partitions(spark),
            math.ceil(estimate_input_bytes(df) / INPUT_BYTES_PER_BUCKET),
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        self._buckets = Buckets(spark, "bucket", min(target_buckets, max_buckets))
        indexed_df = self._buckets.assign(df, spark_partition_id()).withColumn(
            "row", monotonically_increasing_id()
        )
        # Without concurrent file writers, Spark sorts each task's rows by bucket even though they all share one.
        with temporary_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
            self.table = materialize(indexed_df, buckets=self._buckets)

    def attach(
        self, wide_df: DataFrame, values_df: DataFrame, value_col: str
    ) -> DataFrame:
        """Add `value_col` from `values_df` to `wide_df`, shuffling only `values_df`.

        Both inputs must contain every row of `table` exactly once.

        Spark avoids shuffling a bucketed table only if the bucket column is the entire join key. Values are
        therefore collected into chunks of bounded length, and each row looks up its value in the chunk that
        covers its row id.
        """
        bucketed_values_df = self._buckets.gather(
            values_df.select("bucket", "row", value_col)
        )
        chunks_df = bucketed_values_df.groupBy(
            "bucket", expr(f"row DIV {ROWS_PER_RUN}")
        ).agg(
            F.min("row").alias("first_row"),
            F.max("row").alias("last_row"),
            sort_array(collect_list(struct("row", value_col)))[value_col].alias(
                "values"
            ),
        )
        row_id = col("row")
        first_row_id = col("first_row")
        joined_df = wide_df.join(chunks_df.hint("shuffle_hash"), "bucket").filter(
            row_id.between(first_row_id, col("last_row"))
        )
        return joined_df.select(
            *wide_df.columns, col("values")[row_id - first_row_id].alias(value_col)
        )
