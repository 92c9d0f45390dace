"""Tests for the command-line interface."""

import inspect
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from riskloom import cli
from riskloom.jobs import JOBS


def get_job_kwargs(job_name, *cli_args):
    """Run the CLI with a mocked job and return the keyword arguments passed to it."""
    mock_job = mock.create_autospec(JOBS[job_name])
    mock_job.__doc__ = JOBS[job_name].__doc__
    with mock.patch.dict(JOBS, {job_name: mock_job}):
        cli.main([job_name, "raw", *cli_args])
    return mock_job.call_args.kwargs


def test_all_jobs_require_spark_and_source_and_are_documented():
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    for name, job in JOBS.items():
        required_params = [
            p.name
            for p in inspect.signature(job).parameters.values()
            if p.default is p.empty
        ]
        assert (
            required_params == ["spark", "source"]
            and job.__doc__
            and f"`{name}`" in job_docs
        )


def test_job_prints_and_saves_result(spark, small_book, tmp_path, capsys):
    cli.main(
        [
            "risk_by",
            small_book,
            "--keys",
            "risk_band",
            "term_bucket",
            "--save",
            str(tmp_path),
        ]
    )
    assert "high_risk_exposure" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "risk_by_result")).columns[:2] == [
        "risk_band",
        "term_bucket",
    ]


def test_accepts_named_input_paths(spark, small_book, capsys):
    cli.main(["loan_period", f"loans={small_book}/loans.parquet"])
    assert "min_month" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["nothing", "raw"], ["loan_period", "raw", "loans=elsewhere"]]
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
