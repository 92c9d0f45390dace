"""Tests for the input handling and output files of the layer, exploration and extract jobs."""

import csv
import logging
from datetime import date
from unittest import mock

import pyarrow.csv
import pytest
from pyspark.sql import DataFrameWriter
from riskloom.feeds import COMPLAINT_HEADERS, CORE_FEEDS, MACRO_SERIES
from riskloom.jobs import JOBS
from riskloom.plans import exploration, layers, macro
from riskloom.runtime.limits import MAX_CSV_BYTES_PER_FILE, MAX_CSV_RECORDS_PER_FILE
from riskloom.runtime.session import session_settings
from riskloom.sources.tables import CSV, read_table, write_and_read_table
from riskloom.star_schema import TABLES
from tests.books import read_sample_table, write_input_tables
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def downloads(tmp_path_factory):
    """Write the five inputs as published: CSV with source column names, extra columns and no load timestamps."""
    download_dir = tmp_path_factory.mktemp("downloads")
    loans = (
        read_sample_table("loans")
        .sort_by("row_id")
        .drop_columns(["row_id", "loaded_at"])
    )
    loans = loans.append_column("paid.total (`usd`)", loans["balance"])
    complaints = read_sample_table("complaints").drop_columns("loaded_at")
    files = {
        "loans_export.csv": loans.rename_columns(
            {"interest_rate": "int_rate", "annual_income": "annual_inc"}
        ),
        "complaints-extract.csv": complaints.rename_columns(COMPLAINT_HEADERS),
    } | {
        f"{s.code}.csv": read_sample_table(s.dataset).rename_columns(
            {s.value_column: s.code}
        )
        for s in MACRO_SERIES
    }
    for name, table in files.items():
        pyarrow.csv.write_csv(table, download_dir / name)
    return download_dir


@pytest.fixture(scope="module")
def catalog_book(spark, small_book):
    spark.sql("CREATE DATABASE raw")
    for name in (*(feed.name for feed in CORE_FEEDS), "loan_files"):
        spark.read.parquet(f"{small_book}/{name}.parquet").drop(
            "row_id"
        ).write.saveAsTable(f"raw.{name}")
    return "table:raw"


def read_folder_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def count_records_per_file(folder):
    options = pyarrow.csv.ParseOptions(newlines_in_values=True)
    return sorted(
        len(pyarrow.csv.read_csv(part, parse_options=options))
        for part in folder.glob("part-*")
    )


def test_processed_complaints_respect_max_records_per_file(spark, tmp_path):
    # Synthetic two-line narratives.
    rows = [(i, f'I said "{i}",\nand left') for i in range(25)]
    source = write_input_tables(
        tmp_path / "raw",
        complaints=[{"complaint_id": n, "complaint_narrative": t} for n, t in rows],
    )
    with session_settings(spark, {MAX_CSV_RECORDS_PER_FILE.setting: "10"}):
        written_df = layers.complaints_processed(spark, source, str(tmp_path))
    assert count_records_per_file(tmp_path / "complaints_processed") == [5, 10, 10]
    assert (
        collect_sorted_rows(written_df.select("complaint_id", "complaint_narrative"))
        == rows
    )


def test_oversized_record_does_not_cause_small_files(spark, tmp_path):
    df = spark.range(0, 256, numPartitions=2).selectExpr(
        "id", "repeat('x', IF(id = 70, 50000, 100)) AS `a.b`"
    )
    with session_settings(spark, {MAX_CSV_BYTES_PER_FILE.setting: "10000"}):
        written_df = write_and_read_table(df, str(tmp_path), "texts", CSV)
    assert count_records_per_file(tmp_path / "texts") == [64] * 4
    assert collect_sorted_rows(written_df) == collect_sorted_rows(df)


def test_table_with_short_records_is_written_once(spark, tmp_path):
    with mock.patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=DataFrameWriter.save
    ) as mock_save:
        assert (
            write_and_read_table(
                spark.range(100), str(tmp_path), "numbers", CSV
            ).count()
            == 100
        )
    assert mock_save.call_count == 1


def test_directory_with_unrelated_files_is_not_overwritten(spark, small_book, tmp_path):
    (tmp_path / "dim_loan_product").mkdir()
    (tmp_path / "dim_loan_product/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        layers.dim_loan_product(spark, small_book, str(tmp_path))
    assert (tmp_path / "dim_loan_product/notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("loans", "issue_month"),
        ("complaints", "date_received"),
        ("macro_dff", "dff"),
        ("macro_cpi", "observation_date"),
    ],
)
def test_missing_required_column_fails_before_writing(spark, tmp_path, table, column):
    source = write_input_tables(
        tmp_path / "raw", **{table: read_sample_table(table).drop_columns(column)}
    )
    with pytest.raises(ValueError, match=column):
        layers.build_analytics_layers(
            spark, source, str(tmp_path / "out"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_no_parseable_issue_month_fails_before_writing(spark, tmp_path):
    source = write_input_tables(tmp_path / "raw", loans=[{"issue_month": "pending"}])
    with pytest.raises(ValueError, match="readable"):
        layers.build_analytics_layers(
            spark, source, str(tmp_path / "out"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job",
    [
        layers.build_analytics_layers,
        exploration.explore_raw_data,
        macro.macro_diagnostics,
    ],
)
def test_missing_input_raises_file_not_found(spark, small_book, job):
    with pytest.raises(FileNotFoundError):
        job(spark, {"loans": f"{small_book}/loans.parquet"})


def test_exploration_saves_types_and_samples_of_csv_inputs(spark, downloads, tmp_path):
    report_df = exploration.explore_raw_data(spark, str(downloads), str(tmp_path))
    assert (
        report_df.filter("section = 'shape' AND dataset = 'loans' AND item = 'columns'")
        .first()
        .value
        == 27
    )
    assert ("loans", "interest_rate", "double") in collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "column_types"))
    )
    sample_counts_df = (
        spark.read.parquet(str(tmp_path / "sample_rows")).groupBy("dataset").count()
    )
    assert [row["count"] for row in sample_counts_df.collect()] == [3] * 5


def test_diagnostics_save_observations_in_date_range(spark, downloads, tmp_path):
    report_df = macro.macro_diagnostics(
        spark, str(downloads), date(2010, 1, 1), date(2010, 2, 1), str(tmp_path)
    )
    saved_df = spark.read.parquet(str(tmp_path / "macro_observations"))
    assert collect_sorted_rows(
        saved_df.groupBy("dataset").count()
    ) == collect_sorted_rows(report_df.select("dataset", "window_rows"))
    assert tuple(
        saved_df.selectExpr("min(observation_date)", "max(observation_date)").first()
    ) == (
        date(2010, 1, 1),
        date(2010, 2, 1),
    )


def test_month_filter_prunes_fact_partitions(spark, small_book, tmp_path):
    layers.partitioned_fact_sink(spark, small_book, str(tmp_path))
    month_df = spark.read.parquet(str(tmp_path / "fact_loans")).filter(
        "issue_month_start = DATE'2024-03-01'"
    )
    plan = get_physical_plan(month_df.filter("grade = 'A'"))
    assert (
        "PartitionFilters: [isnotnull(issue_month_start" in plan
        and "EqualTo(grade,A)" in plan
    )
    statuses = [row.loan_status for row in month_df.collect() if row.loan_status]
    assert statuses and statuses == sorted(statuses)
    assert (
        tmp_path / "fact_complaints_by_product_month/month_start=2024-03-01"
    ).is_dir()


def test_issue_months_can_be_parsed_with_single_format(spark, tmp_path):
    source = write_input_tables(
        tmp_path,
        loans=[{"issue_month": month} for month in ("2018-01", "Feb-2019", "Mar-2019")],
    )
    summary_df = layers.build_analytics_layers(
        spark, source, file_format="parquet", one_month_form=True
    )
    assert summary_df.filter("table_name = 'fact_loans'").first()[2:] == (
        3,
        date(2019, 2, 1),
        date(2019, 3, 1),
    )


def test_loan_period_requires_parseable_month(spark, tmp_path):
    with pytest.raises(ValueError, match="readable"):
        exploration.loan_period(
            spark, write_input_tables(tmp_path, loans=[{"issue_month": "pending"}])
        )


def test_empty_series_has_zero_loan_period_coverage(spark, tmp_path):
    source = write_input_tables(
        tmp_path,
        loans=[{"issue_month": "2018-01"}, {"issue_month": "2018-03"}],
        macro_cpi=[],
    )
    assert ("macro_cpi", 0, 0, 0, 3) in collect_sorted_rows(
        macro.macro_period_coverage(spark, source)
    )
