"""Distribute this package to the executors for tasks that run Python code."""

import io
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

import riskloom
from riskloom.runtime import filesystem
from riskloom.runtime.scratch import get_scratch_dir


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later. Runs once per session."""
    package_dir = Path(riskloom.__file__).parent
    if package_dir.is_dir():
        zip_path = f"{get_scratch_dir(spark)}/libraries/riskloom-{uuid.uuid4().hex}.zip"
        filesystem.create_file(spark, zip_path, _zip_package(package_dir))
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, zip_path))


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    return buffer.getvalue()
