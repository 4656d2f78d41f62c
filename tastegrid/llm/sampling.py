"""Size-bounded, deterministic sampling of training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, struct, xxhash64

from tastegrid.operators.joins import Lookup
from tastegrid.settings import DEFAULT_SEED


def stratified_sample(
    labelled_df: DataFrame, key: str, max_per_label: int, seed: int = DEFAULT_SEED
) -> Lookup:
    """Sample at most `max_per_label` rows for each value of `label`, dropping rows that contain a null.

    Rows are hashed on `key` into `max_per_label` buckets, and the row with the lowest hash in each bucket
    is selected. Returns the input columns plus `place` (the bucket) and `n_rivals` (its row count).
    """
    key_hash = xxhash64(lit(seed), key)
    min_hash_row = F.min(struct(key_hash, *labelled_df.columns)).alias("winner")
    buckets = labelled_df.dropna().groupBy(
        "label", pmod(key_hash, lit(max_per_label)).alias("place")
    )
    sampled_df = buckets.agg(min_hash_row, count("*").alias("n_rivals"))
    columns = (col("winner")[name].alias(name) for name in labelled_df.columns)
    return Lookup.computed(sampled_df.select(*columns, "place", "n_rivals"), key)


def filter_to_sample(
    df: DataFrame, sample: Lookup, max_broadcast_rows: int = 2_000_000
) -> DataFrame:
    """Inner join `df` with the sample. Samples within `max_broadcast_rows` are broadcast to avoid shuffling `df`."""
    return df.join(
        (
            broadcast(sample.table)
            if sample.max_rows <= max_broadcast_rows
            else sample.table
        ),
        sample.key,
    )
