"""Predicates and metrics for rating rows."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_valid_row(value_column: str = "rating") -> Column:
    """Check that a row has positive ids and a finite `value_column`. Nulls do not satisfy either condition."""
    return (col("user_id") > 0) & (col("item_id") > 0) & is_finite(value_column)


def residual() -> Column:
    """Return rating minus prediction, or null for an unscored row."""
    return col("rating") - col("prediction")


def squared_error() -> Column:
    """Return the squared residual."""
    return residual() * residual()


def density_pct() -> Column:
    """Return the rating matrix density as a percentage. Uses doubles because the cell count may overflow 64 bits."""
    return (
        100.0
        * col("n_ratings")
        / (col("max_user_id").cast("double") * col("max_item_id"))
    )


def epoch_micros(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to Unix epoch microseconds, independent of the session time zone."""
    seconds = f"CAST({timestamp} - {EPOCH} AS DECIMAL(20, 6))"
    return expr(f"CAST({seconds} * 1000000 AS BIGINT)")


def timestamp_literal_from_micros(micros: int) -> Column:
    """Return the inverse of `epoch_micros` as a constant suitable for predicate pushdown."""
    return expr(f"{EPOCH} + INTERVAL {micros} MICROSECONDS")
