"""Tests for scratch directories, session settings and concurrent job submission."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.runtime.concurrency import once, run_concurrently
from riskloom.runtime.scratch import materialize, resolve_output_dir, get_scratch_dir
from riskloom.runtime.session import session_settings


def make_stub_session(master, warehouse_dir="file:/home/analyst/spark-warehouse"):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse_dir}
    )


def test_jobs_get_unique_output_dirs_in_shared_scratch_dir(spark):
    first = resolve_output_dir(spark)
    second = resolve_output_dir(spark)
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_checkpoints_to_shared_scratch_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )


def test_cluster_scratch_dir_requires_shared_storage():
    assert get_scratch_dir(make_stub_session("yarn", "hdfs://warehouse")).startswith(
        "hdfs://warehouse/"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_stub_session("yarn"))


def test_local_mode_falls_back_to_temp_dir():
    assert get_scratch_dir(make_stub_session("local[2]")) == get_scratch_dir(
        make_stub_session("local")
    )


def test_overlapping_settings_are_restored_when_last_context_exits(spark):
    first, second = (
        session_settings(spark, {"spark.riskloom.trial": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.riskloom.trial") == "on"
    assert spark.conf.get("spark.riskloom.trial", None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.1)))
    assert finished


def test_concurrent_callers_share_one_computation(spark):
    class SlowComputation:
        @once
        def value(self):
            time.sleep(0.1)
            return object()

    computation = SlowComputation()
    first, second = run_concurrently(spark, computation.value, computation.value)
    assert first is second and first is not SlowComputation().value()
