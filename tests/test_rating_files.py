"""Tests for parsing and loading rating files. All input lines are synthetic."""

import pytest

from tastegrid.errors import InvalidLinesError
from tastegrid.operators.frames import summary_table
from tastegrid.plans import loading
from tastegrid.sources.rating_files import (
    RatingFile,
    invalid_lines,
    parse_lines,
    valid_rows,
)
from tastegrid.sources.store import TableStore
from tests import made_up_tables
from tests.made_up_tables import EXPECTED_PARSE_RESULTS
from tests.support import assert_same_rows


def test_each_line_parses_to_values_or_rejection_reason(spark):
    parsed = parse_lines(
        summary_table(spark, zip(EXPECTED_PARSE_RESULTS), "value STRING")
    )
    assert_same_rows(
        valid_rows(parsed),
        [row for row in EXPECTED_PARSE_RESULTS.values() if isinstance(row, tuple)],
    )
    assert_same_rows(
        invalid_lines(parsed),
        [pair for pair in EXPECTED_PARSE_RESULTS.items() if isinstance(pair[1], str)],
    )


def test_accepts_crlf_line_endings_and_leading_bom(spark, tmp_path):
    (tmp_path / "ratings.dat").write_bytes(
        b"\xef\xbb\xbf1::2::3\r\n4::5::0.5::978300760\r\n"
    )
    loaded = RatingFile.read(spark, str(tmp_path / "ratings.dat"))
    assert (loaded.n_valid, loaded.n_skipped) == (2, 0)
    assert_same_rows(loaded.ratings, [(1, 2, 3.0), (4, 5, 0.5)])


def test_ingest_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        loading.ratings_ingest(spark, awkward.path, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert_same_rows(store.read("ratings"), awkward.file_ratings)
    n_invalid = len(awkward.query("SELECT * FROM rating_lines")) - len(
        awkward.file_ratings
    )
    assert (
        store.read("quarantine").count()
        == store.properties["n_skipped_lines"]
        == n_invalid
    )


def test_strict_load_raises_with_rejection_reasons(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("1::2::3\n\n1::x::3\n")
    store = TableStore(spark)
    with pytest.raises(
        InvalidLinesError, match="2 of 3 lines .* 1 bad_item_id, 1 blank"
    ):
        RatingFile.read(spark, str(tmp_path)).publish(store, strict=True)
    assert "ratings" not in store


@pytest.mark.parametrize(
    ("last_line", "accepted"), [("4::5::1", True), ("4::5", False)]
)
def test_validation_writes_table_only_for_valid_file(
    spark, tmp_path, last_line, accepted
):
    data_dir = made_up_tables.write(
        tmp_path / "in", {"rating_lines": [("1::2::3",), (last_line,)]}
    )
    report = loading.ratings_file_validation(spark, data_dir, str(tmp_path / "out"))
    assert sum(row.n_lines for row in report.collect()) == 2
    store = TableStore(spark, str(tmp_path / "out"))
    assert ("ratings" in store) == accepted == (store.properties["refusal"] is None)
