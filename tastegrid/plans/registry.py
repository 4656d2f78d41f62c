"""What all jobs have in common."""

from collections.abc import Callable
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame

from tastegrid.sources.scratch import scratch_scope

P = ParamSpec("P")

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """List a function in `JOBS`, and have it remove all scratch tables that its result does not read."""

    @wraps(function)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope() as keep:
            return keep(function(*args, **kwargs))

    JOBS[function.__name__] = run
    return run
