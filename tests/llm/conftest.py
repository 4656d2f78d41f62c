"""Fixtures for the corpus operators."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest

from tests.support import DataSet


@pytest.fixture(scope="session")
def sample_rows(sample: DataSet) -> Callable[[str], list[dict]]:
    """Return a function that reads a sample table as a list of rows."""
    return lambda name: pq.read_table(f"{sample.path}/{name}.parquet").to_pylist()
