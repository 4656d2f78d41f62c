"""Tests for running the corpus jobs from the command line."""

import pytest

from tastegrid.llm import __main__ as command_line
from tastegrid.llm import queries
from tests.llm.support import sorted_rows


def test_job_writes_result(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(["decontamination", sample.path, f"{tmp_path}/leaks"])
    output_df = spark.read.parquet(f"{tmp_path}/leaks")
    assert sorted_rows(output_df) == sorted_rows(
        queries.decontamination(spark, sample.path)
    )


def test_help_lists_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert "html_extraction" in help_text and "read_table" not in help_text
