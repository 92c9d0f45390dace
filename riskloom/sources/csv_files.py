"""Read CSV files of any size in parallel, using each file's own header.

Quoted fields may contain newlines, which forces Spark's CSV reader to read each file in a single task.
This module reads only small files whole. Large files are split into blocks that yield the same records.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.csv_records import (
    Headers,
    explode_file_bodies,
    split_file_bodies,
    with_header,
    with_layout,
)
from riskloom.operators.joins import lookup_join
from riskloom.runtime.limits import MAX_WHOLE_FILE_BYTES
from riskloom.runtime.scratch import materialize
from riskloom.sources.file_order import FILE_PATH, numbered_files
from riskloom.sources.record_boundaries import RecordBoundaries, read_lines


class CsvFiles:
    """Reader for the CSV files at the given paths, each of which may be a file, directory or glob pattern.

    Args:
        identify: Function that lists a scan's files with their ``file_id``, ``file_name`` and ``file_path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        identify: Callable[[DataFrame], DataFrame] = numbered_files,
    ) -> None:
        self._spark = spark
        self._paths = list(paths)
        self._identify = identify
        self._whole_file_bytes = MAX_WHOLE_FILE_BYTES.of(spark)

    def records(self, headers: Headers) -> DataFrame:
        """Return all records with the schema described in :mod:`riskloom.operators.csv_records`."""
        small_files_df = explode_file_bodies(self._small_bodies, headers)
        if self._boundaries is None:
            return small_files_df
        layouts = with_layout(self._large_headers, headers)
        large_files_df = lookup_join(self._boundaries.records(), layouts, ["file_path"])
        large_files_df = large_files_df.unionByName(
            layouts.filter("has_records IS NOT TRUE"), allowMissingColumns=True
        )
        return small_files_df.unionByName(
            large_files_df.drop("file_path", "has_records")
        )

    def column_names(self) -> list[str]:
        """Return the distinct column names across all headers, in order of first appearance."""
        files = split_file_bodies(self._small_bodies).drop("records")
        if self._boundaries is not None:
            files = files.unionByName(
                self._large_headers.drop("file_path", "has_records")
            )
        names = (
            with_header(files)
            .selectExpr("file_id", "posexplode(header) AS (place, name)")
            .groupBy("name")
            .agg(F.expr("min(struct(file_id, place)) AS first_seen"))
        )
        return [
            row.name for row in sorted(names.collect(), key=lambda row: row.first_seen)
        ]

    def empty_files(self) -> DataFrame:
        """Return zero-byte files with an empty ``body``. Scans skip them, so they come from the file listing."""
        return self._files.filter("size = 0").withColumn("body", F.lit(""))

    @cached_property
    def _files(self) -> DataFrame:
        """All input files with their ``size`` in bytes."""
        scan = self._spark.read.format("binaryFile").load(self._paths)
        sizes = scan.selectExpr(FILE_PATH, "length AS size")
        return materialize(
            self._identify(scan).join(sizes, "file_path", "left").fillna(0, "size")
        )

    @cached_property
    def _small_bodies(self) -> DataFrame:
        file_contents = (
            self._spark.read.text(self._paths, wholetext=True)
            .filter(f"_metadata.file_size BETWEEN 1 AND {self._whole_file_bytes}")
            .selectExpr(FILE_PATH, "value AS body")
        )
        return lookup_join(file_contents, self._files, ["file_path"]).unionByName(
            self.empty_files()
        )

    @property
    def _large_files(self) -> DataFrame:
        return self._files.filter(f"size > {self._whole_file_bytes}").drop("size")

    @cached_property
    def _boundaries(self) -> RecordBoundaries | None:
        if self._large_files.isEmpty():
            return None
        return RecordBoundaries(
            read_lines(self._spark, self._paths, larger_than=self._whole_file_bytes)
        )

    @cached_property
    def _large_headers(self) -> DataFrame:
        return self._large_files.join(
            self._boundaries.headers(), "file_path", "left"
        ).fillna(False, "unclosed")
