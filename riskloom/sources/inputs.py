"""Locate and read raw inputs from Parquet files, CSV files or catalog tables."""

import hashlib
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.feeds import Feed
from riskloom.operators.conform import cast_columns, standardise
from riskloom.operators.csv_records import explode_and_repartition_bodies
from riskloom.operators.deliveries import get_feed_headers
from riskloom.operators.inference import infer_types
from riskloom.operators.joins import lookup_join
from riskloom.runtime import filesystem
from riskloom.runtime.concurrency import ensure_min_partitions
from riskloom.runtime.scratch import get_scratch_dir
from riskloom.sources.csv_files import CsvFiles
from riskloom.sources.csv_tables import read_csv_table
from riskloom.sources.file_order import (
    FILE_PATH,
    named_files,
    numbered_files,
    row_order,
)
from riskloom.sources.tables import CSV, detect_format, write_and_read_table

# A directory of inputs named after their feeds, or a mapping from feed name to path. Use "table:db"
# instead of a directory for a catalog database, and "table:db.name" instead of a path for a table.
type Source = str | Mapping[str, str]

_CATALOG_PREFIX = "table:"
CATALOG = "catalog"

# Column that preserves source file order for tables without a row_id.
FILE_ORDER = "_file_order"

# Audit columns that a loader may have added to any feed.
_AUDIT_COLUMN_TYPES = {"row_id": "bigint", "loaded_at": "timestamp_ntz"}


class InputLocation(NamedTuple):
    """The location of an input: a ``PARQUET`` or ``CSV`` path, or a ``CATALOG`` table name."""

    kind: str
    address: str

    def read_typed(self, spark: SparkSession) -> DataFrame:
        """Read an input that has its own schema (Parquet or a catalog table, not CSV)."""
        return (
            spark.table(self.address)
            if self.kind == CATALOG
            else spark.read.parquet(self.address)
        )


def locate_input(spark: SparkSession, source: Source, feed: Feed) -> InputLocation:
    """Resolve an input's location. Raises ``FileNotFoundError`` if it is missing from the source."""
    for candidate in _get_candidate_paths(source, feed):
        if candidate.startswith(_CATALOG_PREFIX):
            if spark.catalog.tableExists(
                table_name := candidate.removeprefix(_CATALOG_PREFIX)
            ):
                return InputLocation(CATALOG, table_name)
        elif filesystem.exists(spark, candidate):
            return InputLocation(detect_format(spark, candidate), candidate)
    raise FileNotFoundError(f"Input {feed.name} is not in {source}")


def read_input(
    spark: SparkSession, source: Source, feed: Feed, *, ordered: bool = False
) -> DataFrame:
    """Read and standardise an input.

    CSV is parsed once and cached as Parquet in the scratch directory until its files change, so this
    job and later ones benefit from column pruning. The input itself is never modified.

    Args:
        ordered: Add the column ``FILE_ORDER`` unless the input has a ``row_id``.
    """
    location = locate_input(spark, source, feed)
    if location.kind == CSV:
        df = _read_csv_via_parquet_cache(spark, location.address, feed)
        return df if ordered and "row_id" not in df.columns else df.drop(FILE_ORDER)
    df = location.read_typed(spark)
    return standardise(
        _with_file_order(df) if ordered and "row_id" not in df.columns else df, feed
    )


def read_delivered_records(
    spark: SparkSession, source: Source, files: Feed, content: Feed
) -> DataFrame:
    """Read the records of delivered CSV files from a directory or a table of file bodies."""
    location = locate_input(spark, source, files)
    if location.kind == CSV:
        return get_delivered_files(spark, location.address).records(
            get_feed_headers(content)
        )
    return explode_and_repartition_bodies(
        ensure_min_partitions(location.read_typed(spark)), get_feed_headers(content)
    )


def get_delivered_files(
    spark: SparkSession, folder: str, only: Sequence[str] = ()
) -> CsvFiles:
    """Return the files in a delivery directory, or just the paths in ``only``. File ids are the same either way."""
    return CsvFiles(spark, only or [folder], partial(named_files, location=folder))


def fingerprint(spark: SparkSession, source: Source, feeds: Iterable[Feed]) -> str:
    """Return a short hash that changes whenever an input file is added, removed or modified.

    Raises:
        ValueError: If an input is a catalog table with no backing files, so changes cannot be detected.
    """
    paths = []
    for kind, address in (locate_input(spark, source, feed) for feed in feeds):
        if not (
            input_paths := (
                spark.table(address).inputFiles() if kind == CATALOG else [address]
            )
        ):
            raise ValueError(f"{address} has no files by which to recognise its state")
        paths += input_paths
    return _fingerprint_files(spark, paths)


def _fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.selectExpr(
        "lower(hex(bit_xor(xxhash64(path, length, modificationTime))))"
    ).first()[0]


def _read_csv_via_parquet_cache(
    spark: SparkSession, path: str, feed: Feed
) -> DataFrame:
    """Read CSV files through a Parquet cache, inferring types for columns that the feed does not declare."""
    config_hash = hashlib.sha256(repr((path, feed)).encode()).hexdigest()[:12]
    cache_dir = f"{get_scratch_dir(spark)}/converted/{feed.name}-{config_hash}-{_fingerprint_files(spark, [path])}"
    manifest_path = f"{cache_dir}/ready.json"
    if not filesystem.exists(spark, manifest_path):
        table_name = f"copy-{uuid.uuid4().hex}"
        raw_df = read_csv_table(spark, path, FILE_ORDER)
        cached_df = write_and_read_table(
            cast_columns(standardise(raw_df, feed), _AUDIT_COLUMN_TYPES),
            cache_dir,
            table_name,
        )
        undeclared = [
            column
            for column, dtype in cached_df.dtypes
            if dtype == "string" and column not in feed.columns
        ]
        # If two jobs convert the same files concurrently, the first to write the manifest wins.
        with suppress(FileExistsError):
            inferred_types = infer_types(cached_df, undeclared) if undeclared else {}
            filesystem.create_json(
                spark, manifest_path, {"copy": table_name, "types": inferred_types}
            )
    manifest = filesystem.read_json(spark, manifest_path)
    return cast_columns(
        spark.read.parquet(f"{cache_dir}/{manifest['copy']}"), manifest["types"]
    )


def _get_candidate_paths(source: Source, feed: Feed) -> list[str]:
    if isinstance(source, Mapping):
        return [str(source[feed.name])] if feed.name in source else []
    folder = str(source).rstrip("/")
    if folder.startswith(_CATALOG_PREFIX):
        return [f"{folder}.{feed.name}"]
    names = (f"{feed.name}.parquet", f"{feed.name}.csv", feed.name, feed.download)
    return [f"{folder}/{name}" for name in names if name]


def _with_file_order(df: DataFrame) -> DataFrame:
    """Add ``FILE_ORDER`` to a Parquet scan. Views and other table types must provide their own ``row_id``."""
    indexed_df = df.selectExpr("*", FILE_PATH, "_metadata.row_index AS _position")
    joined_df = lookup_join(
        indexed_df, numbered_files(df).drop("file_name"), ["file_path"]
    )
    return joined_df.withColumn(FILE_ORDER, row_order("_position")).drop(
        "file_path", "file_id", "_position"
    )
