"""Arithmetic on fixed-length ARRAY<DOUBLE> columns.

Expressions are unrolled per component, because `zip_with` and `aggregate` would disable whole-stage
codegen for the operator. They are built as SQL strings, so each needs only one JVM call.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, arrow_udf, expr

from tastegrid.kernels.arrays import from_matrix, to_matrix


def _expand_template(template: str, rank: int) -> list[str]:
    return [template.format(k=k) for k in range(rank)]


def build_vector_expr(template: str, rank: int) -> Column:
    """Build an array column by substituting each component index for `{k}` in the SQL `template`.

    The template may contain aggregates: `build_vector_expr("sum(p[{k}])", rank)` sums vectors element-wise.
    """
    return expr(f"array({', '.join(_expand_template(template, rank))})")


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two vector columns, or null if either is null."""
    return expr(" + ".join(_expand_template(f"{left}[{{k}}] * {right}[{{k}}]", rank)))


def squared_norm(vector: str, rank: int) -> Column:
    """Return the squared L2 norm of a vector column."""
    return dot(vector, vector, rank)


def is_valid_vector(vector: str, rank: int) -> Column:
    """Check that a vector has exactly `rank` components, all finite. Never returns null."""
    finite_checks = _expand_template(
        f"abs(get({vector}, {{k}})) < double('Infinity')", rank
    )
    return expr(f"(size({vector}) = {rank} AND {' AND '.join(finite_checks)}) IS TRUE")


def is_nonzero_vector(vector: str) -> Column:
    """Check that a vector has a non-zero component, as required for cosine similarity."""
    return (array_min(vector) < 0) | (array_max(vector) > 0)


def map_vector_batches(
    function: Callable[[np.ndarray], np.ndarray], vector: str, width: int
) -> Column:
    """Apply a matrix function to batches of row vectors in an Arrow UDF. Use for logic that SQL cannot express."""

    @arrow_udf("ARRAY<DOUBLE>")
    def map_batch(vectors: pa.Array) -> pa.Array:
        return from_matrix(function(to_matrix(vectors, width)))

    return map_batch(vector)
