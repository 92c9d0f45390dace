"""Tests that versioned tables and incremental jobs are idempotent, restartable and avoid unnecessary rewrites."""

from contextlib import contextmanager
from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from riskloom.plans import incremental
from riskloom.runtime import filesystem
from riskloom.sources.stored import CommitLog, VersionedTable
from tests.books import write_input_tables
from tests.support import collect_sorted_rows

EARLY = datetime(2024, 1, 1)
LATE = datetime(2025, 6, 1)

# Synthetic rows: in each dataset, one month is revised, one is emptied or added, and one is unchanged.
COMPLAINT_ROWS = [
    {"complaint_id": 1, "date_received": "2020-01-05", "product": "Card"},
    {"complaint_id": 1, "date_received": "unknown", "product": "Card"},
    {"complaint_id": 2, "date_received": "2020-02-05", "product": "Card"},
    {"complaint_id": 3, "date_received": "2020-03-05", "product": "Card"},
]
COMPLAINT_UPDATE_ROWS = [
    {
        "update_id": 1,
        "extracted_at": LATE,
        "complaint_id": 1,
        "date_received": "2/6/20",
        "product": "Loan",
    },
    {
        "update_id": 2,
        "extracted_at": EARLY,
        "complaint_id": 4,
        "date_received": "4/1/20",
        "product": "Card",
    },
    {
        "update_id": 3,
        "extracted_at": EARLY,
        "complaint_id": 1,
        "date_received": "1/5/20",
        "product": "Stale",
    },
    {
        "update_id": 4,
        "extracted_at": EARLY,
        "complaint_id": 4,
        "date_received": "4/1/20",
        "product": "Loan",
    },
    {
        "update_id": 5,
        "extracted_at": EARLY,
        "complaint_id": None,
        "date_received": "3/1/20",
        "product": "Card",
    },
]
LOAN_ROWS = [
    {
        "issue_month": month,
        "annual_income": income,
        "loaded_at": loaded_at,
        "loan_amount": 100.0,
    }
    for month, income, loaded_at in [
        ("2020-01", 10.0, EARLY),
        *(("2020-02", income, EARLY) for income in (20.0, 30.0, 40.0, 50.0)),
        *(("2020-03", income, LATE) for income in (60.0, 70.0, 80.0)),
        ("2020-01", 90.0, LATE),
        (None, None, LATE),
    ]
]
MACRO_REVISION_ROWS = [
    {"series_name": "unrate", "observation_date": "2/1/2020", "revised_value": 12.5},
    {"series_name": "gdp", "observation_date": "2020-01-01", "revised_value": 1.0},
    {"series_name": "cpi", "observation_date": "soon", "revised_value": 1.0},
]


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    tables = {
        "complaints": COMPLAINT_ROWS,
        "complaint_updates": COMPLAINT_UPDATE_ROWS,
        "loans": LOAN_ROWS,
        "macro_revisions": MACRO_REVISION_ROWS,
    }
    return write_input_tables(tmp_path_factory.mktemp("book"), **tables)


@contextmanager
def stopped_before_second_version(table):
    """Inject and expect a failure after the table's version 2 files are written but before they are committed."""
    original_create_json = filesystem.create_json

    def create_json_or_fail(spark, path, document):
        if path.endswith(f"/{table}/journal/00000002.json"):
            raise InterruptedError
        original_create_json(spark, path, document)

    with mock.patch.object(
        filesystem, "create_json", create_json_or_fail
    ), pytest.raises(InterruptedError):
        yield


def get_unchanged_partitions(table):
    return {
        partition_dir.rpartition("=")[2]
        for partition_dir in set(table.folders(1)) & set(table.folders())
    }


def test_versioned_table_updates_partitions_atomically(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "part int, value string")

    table = VersionedTable(spark, str(tmp_path), "part")
    table.replace(make_df((1, "a"), (2, "b"), (None, "c")))
    table.update(make_df((1, "d"), (2, "e")), replacing=[2, None])
    with pytest.raises(PySparkException):
        table.update(
            make_df((1, "f")).selectExpr(
                "part", "string(raise_error('lost')) AS value"
            ),
            replacing=[1],
        )
    assert collect_sorted_rows(table.read()) == [(1, "a"), (1, "d"), (2, "e")]
    assert collect_sorted_rows(table.read(version=1)) == [
        (1, "a"),
        (2, "b"),
        (None, "c"),
    ]
    table.update(make_df(), replacing=[1, 2])
    assert (table.read().columns, table.read().count()) == (["part", "value"], 0)


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.add({"writer": 1})
    with pytest.raises(FileExistsError):
        commit_log.add({"writer": 2}, after=0)
    assert (len(commit_log), commit_log.entry()) == (1, {"writer": 1})


def test_refresh_removes_months_with_no_remaining_complaints(spark, book, tmp_path):
    incremental.refresh_complaint_facts(spark, book, str(tmp_path))
    monthly_table = VersionedTable(spark, str(tmp_path / "fact_complaints_monthly"))
    assert collect_sorted_rows(monthly_table.read()) == [
        (date(2020, 2, 1), 2),
        (date(2020, 3, 1), 1),
        (date(2020, 4, 1), 1),
    ]
    assert get_unchanged_partitions(monthly_table) == {"2020-03-01"}


def test_rerunning_segment_merge_preserves_surrogate_keys(spark, small_book, tmp_path):
    initial_rows = collect_sorted_rows(
        incremental.merge_borrower_segments(spark, small_book, str(tmp_path)).drop(
            "status"
        )
    )
    rerun_df = incremental.merge_borrower_segments(spark, small_book, str(tmp_path))
    assert collect_sorted_rows(rerun_df.drop("status")) == initial_rows


def test_macro_revisions_propagate_to_loans_and_persist_across_runs(
    spark, book, tmp_path
):
    store_dir = str(tmp_path / "store")
    incremental.restate_macro_revisions(spark, book, store_dir)
    later_revisions = [
        {
            "revision_id": 9,
            "series_name": "unrate",
            "observation_date": "2020-03-01",
            "revised_value": None,
        }
    ]
    incremental.restate_macro_revisions(
        spark,
        write_input_tables(
            tmp_path / "raw", loans=LOAN_ROWS, macro_revisions=later_revisions
        ),
        store_dir,
    )
    loans_df = VersionedTable(spark, f"{store_dir}/fact_loans").read()
    rates_by_month = dict(
        loans_df.select("issue_month_start", "unemployment_rate").distinct().collect()
    )
    assert (
        loans_df.count(),
        rates_by_month[date(2020, 2, 1)],
        rates_by_month[date(2020, 3, 1)],
    ) == (len(LOAN_ROWS), 12.5, None)
    quarantine_df = VersionedTable(spark, f"{store_dir}/quarantined_revisions").read()
    assert collect_sorted_rows(quarantine_df.select("revision_id", "reason")) == [
        (2, "unknown_series"),
        (3, "undated"),
    ]
