"""Scratch space on the cluster's shared storage, so results survive executor loss."""

import tempfile
import uuid
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import filesystem
from riskloom.runtime.session import CODEGEN_SETTINGS, session_settings

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_lock = Lock()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is kept until the process exits."""
    return tempfile.TemporaryDirectory(prefix="riskloom-", ignore_cleanup_errors=True)


def _get_default_scratch_dir(spark: SparkSession) -> str:
    """Return a temporary directory in local mode, or a directory in the shared SQL warehouse on a cluster."""
    if spark.sparkContext.master.startswith("local"):
        return _get_local_temp_dir().name
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"{warehouse_dir}/riskloom-scratch"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``, or a default where it names none."""
    with _lock:
        scratch_dir = (
            spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            or spark.sparkContext.getCheckpointDir()
            or _get_default_scratch_dir(spark)
        )
    return scratch_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, location: str | None = None) -> str:
    """Return ``location`` if given, otherwise a unique path under the shared scratch directory."""
    return (
        str(location).rstrip("/")
        if location
        else f"{get_scratch_dir(spark)}/job-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, so all downstream actions see the same rows."""
    spark = df.sparkSession
    checkpoint_dir = filesystem.qualify_path(spark, get_scratch_dir(spark))
    with _lock:
        if not (spark.sparkContext.getCheckpointDir() or "").startswith(checkpoint_dir):
            spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but use Parquet so large, wide DataFrames benefit from column pruning."""
    spark = df.sparkSession
    path = resolve_output_dir(spark)
    with session_settings(spark, CODEGEN_SETTINGS):
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
