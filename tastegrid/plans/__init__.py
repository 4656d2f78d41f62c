"""Predefined jobs that run on a directory of input tables.

Each job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write output
also accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Jobs that
parse raw lines also accept a `rating_file`, a text file or directory that overrides the default input.
"""

from tastegrid.plans import (
    backfills,
    baselines,
    evaluating,
    exploring,
    least_squares,
    lifecycle,
    loading,
    recommending,
)
from tastegrid.plans.registry import JOBS

__all__ = [
    "JOBS",
    "backfills",
    "baselines",
    "evaluating",
    "exploring",
    "least_squares",
    "lifecycle",
    "loading",
    "recommending",
]
