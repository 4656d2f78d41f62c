"""Deterministic, hash-based pseudorandom numbers.

Each value is a hash of a label, a seed and the row's ids. Unlike `rand`, it does not depend on
row order or partitioning, so it is reproducible across task retries, runs and SQL engines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tastegrid.functions.vectors import build_vector_expr


def hash_uniform(label: str, seed: int, *columns: str) -> Column:
    """Return a uniform value in [0, 1): the first 32 bits of the MD5 of `label:seed:value:value...` divided by 2^32."""
    return expr(hash_uniform_sql(label, seed, *columns))


def hash_uniform_sql(label: str, seed: int, *expressions: str) -> str:
    """Return `hash_uniform` as a SQL string for use in a larger expression."""
    digest = f"md5(concat_ws(':', '{label}:{seed}', {', '.join(expressions)}))"
    return f"(bigint(conv(substr({digest}, 1, 8), 16, 10)) / {2**32}D)"


def hash_uniform_vector(label: str, seed: int, id_column: str, rank: int) -> Column:
    """Return a vector of `rank` uniform values per id. A lower-rank vector is a prefix of a higher-rank one."""
    return build_vector_expr(hash_uniform_sql(label, seed, id_column, "{k}"), rank)
