"""Write and read a job's output tables.

Each table is stored in its own directory, named after the table, under the given location.
Rewriting a table overwrites only that directory.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.conform import cast_columns, get_existing_columns
from riskloom.runtime import filesystem
from riskloom.runtime.concurrency import map_concurrently
from riskloom.runtime.limits import MAX_CSV_BYTES_PER_FILE, MAX_CSV_RECORDS_PER_FILE
from riskloom.runtime.session import CODEGEN_SETTINGS, session_settings
from riskloom.star_schema import TABLES, TableSpec

PARQUET = "parquet"
CSV = "csv"
GZIP_CSV = "csv.gz"

# Standard CSV: doubled quotes, line breaks inside quotes, whitespace preserved and null as an empty field.
_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    PARQUET: {},
    CSV: {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}
_WRITE_OPTIONS[GZIP_CSV] = _WRITE_OPTIONS[CSV] | {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}
# Use a Unicode noncharacter as the null marker so a quoted empty string stays distinct from an empty field.
_READ_OPTIONS = {
    PARQUET: {},
    CSV: _CSV_DIALECT | {"multiLine": "true", "nullValue": chr(0xFFFF)},
}

# Matches Spark's output in a table directory: part files, partition directories and metadata files.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*}"

_PARTITIONED_WRITE_CONF = {
    # Opening a file has a fixed cost regardless of row count, so keep even small shuffles spread across the cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    # A task with only a few output partitions uses concurrent writers instead of sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect whether a file, directory or glob is Parquet from its name or directory entries, defaulting to CSV."""
    is_parquet = path.rstrip("/").endswith(".parquet") or filesystem.exists(
        spark, f"{path}/{{*.parquet,*=*}}"
    )
    return PARQUET if is_parquet else CSV


def save_table(
    df: DataFrame,
    location: str,
    name: str,
    file_format: str = PARQUET,
    partition_by: str | None = None,
) -> None:
    """Write a table to its directory under ``location``, overwriting any earlier version.

    Spark can only limit files by record count. If a CSV file exceeds the size limit, record sizes are
    measured and the table is rewritten with fewer records per file. Otherwise that extra scan is skipped.

    Raises:
        FileExistsError: If the directory contains anything other than Spark output.
    """
    spark = df.sparkSession
    path = f"{location}/{name}"
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(f"file_format must be one of: {', '.join(_WRITE_OPTIONS)}")
    entry_count = filesystem.count(spark, f"{path}/*")
    if filesystem.is_file(spark, path) or entry_count > filesystem.count(
        spark, f"{path}/{_SPARK_OUTPUT_GLOB}"
    ):
        raise FileExistsError(
            f"{path} holds other files than an earlier version of the table"
        )
    writer = df.write.options(
        partitionOverwriteMode="static", **_WRITE_OPTIONS[file_format]
    )
    if file_format != PARQUET:
        writer = writer.option("maxRecordsPerFile", MAX_CSV_RECORDS_PER_FILE.of(spark))
    save = partial(
        writer.save,
        path,
        _get_uncompressed_format(file_format),
        mode="overwrite",
        partitionBy=partition_by,
    )
    part_glob = f"{path}/*/part-*" if partition_by else f"{path}/part-*"
    with session_settings(
        spark, CODEGEN_SETTINGS | (_PARTITIONED_WRITE_CONF if partition_by else {})
    ):
        save()
        if file_format != PARQUET and filesystem.get_max_file_size(
            spark, part_glob
        ) > MAX_CSV_BYTES_PER_FILE.of(spark):
            save(maxRecordsPerFile=_compute_max_records_per_file(df))


def write_and_read_table(
    df: DataFrame,
    location: str,
    name: str,
    file_format: str = PARQUET,
    partition_by: str | None = None,
) -> DataFrame:
    """Write a table and return a DataFrame that reads the written files."""
    save_table(df, location, name, file_format, partition_by)
    read_format = _get_uncompressed_format(file_format)
    return df.sparkSession.read.load(
        f"{location}/{name}", read_format, df.schema, **_READ_OPTIONS[read_format]
    )


def write_fact_by_month(
    fact_df: DataFrame, location: str, spec: TableSpec
) -> DataFrame:
    """Write a fact table optimised for selective queries, and read it back.

    Partitioning by month enables partition pruning. Sorting by the filter columns lets Parquet skip row
    groups and pages. Rebalancing spreads a skewed month over several tasks and files.
    """
    clustered_df = fact_df.hint("rebalance", spec.month_column).sortWithinPartitions(
        *get_existing_columns(fact_df, spec.sort_order)
    )
    return write_and_read_table(
        clustered_df, location, spec.name, partition_by=spec.month_column
    )


def read_table(
    spark: SparkSession, location: str, name: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet or CSV table written by :func:`write_and_read_table`, casting its columns by name."""
    path = f"{location}/{name}"
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(path)
    file_format = detect_format(spark, path)
    return cast_columns(
        spark.read.load(path, file_format, **_READ_OPTIONS[file_format]), column_types
    )


def read_analytics_layer(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read the seven tables of a stored analytics layer, keyed by name."""
    tables = map_concurrently(
        spark,
        lambda spec: read_table(spark, location, spec.name, spec.layer_types),
        TABLES,
    )
    return {spec.name: table for spec, table in zip(TABLES, tables)}


def _compute_max_records_per_file(df: DataFrame) -> int:
    """Return the largest power-of-two record count that keeps every CSV file within the record and byte limits.

    Each file's largest record is excluded, so a single outlier does not split the table into many small files.
    """
    max_records = MAX_CSV_RECORDS_PER_FILE.of(df.sparkSession)
    max_bytes = MAX_CSV_BYTES_PER_FILE.of(df.sparkSession)
    candidate_counts = [
        2**power for power in range(31) if max_records <= 0 or 2**power <= max_records
    ]
    record_bytes = F.octet_length(F.to_csv(F.struct("*"), _WRITE_OPTIONS[CSV])) + 1
    # Each task's row ids start at a multiple of every candidate count, so each group matches one output file.
    (min_oversized_count,) = (
        df.select(
            F.monotonically_increasing_id().alias("place"), record_bytes.alias("size")
        )
        .withColumn("length", F.explode(F.lit(candidate_counts)))
        .groupBy("length", F.expr("place div length"))
        .agg(F.expr("sum(size) - max(size) AS size"))
        .filter(F.col("size") > max_bytes)
        .agg(F.min("length"))
        .first()
    )
    return min_oversized_count // 2 if min_oversized_count else candidate_counts[-1]


def _get_uncompressed_format(file_format: str) -> str:
    return CSV if file_format == GZIP_CSV else file_format
