"""Test that streaming results match batch results regardless of micro-batch order, size or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from riskloom.plans.ingestion import ingest_complaint_files
from riskloom.runtime.limits import MAX_WHOLE_FILE_BYTES
from riskloom.runtime.session import session_settings
from riskloom.sources.change_log import ChangeLog
from riskloom.sources.stored import CommitLog, VersionedTable
from riskloom.streaming import complaints
from riskloom.streaming.running import StreamOptions
from tests.books import make_table, read_sample_table
from tests.support import assert_same_rows, collect_sorted_rows

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1, state_partitions=3)


class FileStreamSource:
    """A Parquet source appended to one file at a time. Each new file's mtime is a year earlier than the last."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self._delivered = 0
        folder.mkdir()

    def deliver(self, table) -> None:
        self._delivered += 1
        staging_path = self.folder / "_arriving"
        pq.write_table(table, staging_path)
        mtime = staging_path.stat().st_mtime - self._delivered * 365 * 86_400
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(self.folder / f"part-{self._delivered}.parquet")


@contextmanager
def dying_after_a_commit():
    """Inject and expect a stream failure after a batch is committed but before the checkpoint records it."""
    original_add = CommitLog.add

    def commit_then_fail(*args):
        original_add(*args)
        raise InterruptedError

    with mock.patch.object(CommitLog, "add", commit_then_fail), pytest.raises(
        StreamingQueryException
    ):
        yield


def test_alert_is_retracted_when_late_data_raises_baseline(spark, tmp_path):
    source = FileStreamSource(tmp_path / "complaints")

    def ingest_and_collect_alerts(*dates):
        source.deliver(
            make_table(
                "complaints",
                [
                    {"complaint_id": 1, "product": "X", "date_received": d}
                    for d in dates
                ],
            )
        )
        return complaints.stream_complaint_spike_alerts(
            spark, str(tmp_path), str(tmp_path / "store")
        ).collect()

    assert [
        alert.excess
        for alert in ingest_and_collect_alerts("1/1/20", "2/1/20", "2/2/20", "2/3/20")
    ] == [2]
    assert ingest_and_collect_alerts("1/2/20") == []


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    source = FileStreamSource(tmp_path / "complaints")
    store_dir = str(tmp_path / "store")
    fact_table = VersionedTable(spark, f"{store_dir}/complaint_facts")
    complaint = make_table(
        "complaints", [{"complaint_id": 1, "date_received": "1/1/20"}]
    )
    source.deliver(complaint)
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            complaints.stream_complaint_facts,
            spark,
            str(tmp_path),
            store_dir,
            StreamOptions("1 second"),
        )

        def wait_for_version(version):
            deadline = time.monotonic() + 120
            while (
                fact_table.version < version
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)

        try:
            wait_for_version(1)
            source.deliver(complaint)
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert [row.complaints_count for row in future.result().collect()] == [2]


def test_file_stream_ingests_exactly_once_and_matches_batch_job(spark, tmp_path):
    landing_dir = tmp_path / "complaint_files"
    store_dir = str(tmp_path / "store")
    landing_dir.mkdir()
    files = [
        (file["file_name"], file["body"])
        for file in read_sample_table("complaint_files").to_pylist()
    ]
    large_file = (
        "large [1] 100%.csv",
        "Date received,Issue\n" + '1/2/20,"two\nlines"\n1/3/20,5" phone\n' * 9_000,
    )
    file_batches = (
        [],
        [*files[:2], ("empty.csv", "")],
        [("also empty.csv", "")],
        [*files[2:], large_file],
    )

    def run_stream():
        with session_settings(spark, {MAX_WHOLE_FILE_BYTES.setting: "300000"}):
            return complaints.stream_complaint_files(
                spark, str(tmp_path), store_dir, StreamOptions(files_per_batch=3)
            )

    for file_batch in file_batches:
        for name, body in file_batch:
            (landing_dir / name).write_bytes(body.encode())
        if large_file in file_batch:
            with dying_after_a_commit():
                run_stream()
        summary_df = run_stream()
        assert summary_df.count() == len(list(landing_dir.iterdir()))
    ingest_complaint_files(spark, str(tmp_path), str(tmp_path / "batch"))
    actual_df = VersionedTable(spark, f"{store_dir}/complaint_records").read()
    expected_df = spark.read.parquet(str(tmp_path / "batch/complaint_records"))
    # `position` only orders records within a file: it counts lines in streamed blocks but records in whole-file reads.
    assert_same_rows(
        actual_df.drop("position").collect(), expected_df.drop("position").collect()
    )
    assert summary_df.filter("rows_loaded = 18000").count() == 1


def test_incremental_update_writes_only_changed_status_rows(spark, tmp_path):
    source = FileStreamSource(tmp_path / "complaint_updates")
    store_dir = str(tmp_path / "store")
    for first_serial, ids in ((1, range(500)), (1_000, range(495, 505))):
        source.deliver(
            make_table(
                "complaint_updates", [{"complaint_id": n} for n in ids], first_serial
            )
        )
        statuses_df = complaints.stream_complaint_status(
            spark, str(tmp_path), store_dir, ONE_FILE_PER_BATCH
        )
    assert spark.read.parquet(f"{store_dir}/complaint_status/data").count() == 510
    assert collect_sorted_rows(statuses_df.groupBy("n_updates").count()) == [
        (1, 500),
        (2, 5),
    ]


def test_change_log_compaction_drops_superseded_rows(spark, tmp_path):
    change_log = ChangeLog(spark, str(tmp_path), "id", "version", max_changes=2)
    for rows in ([(1, 1), (2, 1)], [(1, 2)], [(1, 2), (3, 1)]):
        change_log.append(spark.createDataFrame(rows, "id int, version int"))
    assert (
        collect_sorted_rows(change_log.read())
        == collect_sorted_rows(VersionedTable(spark, str(tmp_path)).read())
        == [(1, 2), (2, 1), (3, 1)]
    )


def test_distinct_counts_keep_one_state_row_per_product_and_id(spark, tmp_path):
    source = FileStreamSource(tmp_path / "complaints")
    store_dir = str(tmp_path / "store")
    for dates in (["2024-01-01", "2024-01-07"], ["2024-01-02", "2024-01-15"]):
        source.deliver(
            make_table(
                "complaints",
                [
                    {"complaint_id": 1, "product": "X", "date_received": d}
                    for d in dates
                ],
            )
        )
    counts_df = complaints.stream_distinct_complaints(
        spark, str(tmp_path), store_dir, ONE_FILE_PER_BATCH
    )
    assert collect_sorted_rows(counts_df) == [
        (date(2023, 12, 11) + timedelta(weeks=week), "X", 1) for week in range(6)
    ]
    assert (
        spark.read.format("statestore")
        .load(f"{store_dir}/checkpoints/distinct_complaints")
        .count()
        == 1
    )
