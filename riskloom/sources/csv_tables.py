"""Read CSV files into a single DataFrame of string columns.

Spark's native reader is the fastest, but it assumes one header for all files, cannot split a file with
multi-line records, and alters fields with stray quotes or carriage returns. A single scan detects these
cases and, if any apply, falls back to :class:`CsvFiles` regardless of file size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.csv import is_well_formed, split_fields
from riskloom.operators.csv_records import with_fields, with_header
from riskloom.operators.joins import lookup_join
from riskloom.runtime import filesystem
from riskloom.sources.csv_files import CsvFiles
from riskloom.sources.file_order import FILE_PATH, numbered_files, row_order
from riskloom.sources.record_boundaries import NON_EMPTY_LINE_SQL, read_lines

# The low 33 bits of a monotonically increasing id are the row index within a task. A block has fewer rows than bytes.
_POSITION_IN_FILE = f"_metadata.file_block_start + monotonically_increasing_id() % {1 << 33} AS position"

# Spark's parser allocates a fixed number of fields. This headroom lets it report records wider than the header.
_MAX_EXTRA_FIELDS = 20_000


def read_csv_table(spark: SparkSession, path: str, order_column: str) -> DataFrame:
    """Read the CSV files at a path as string columns, matched by header name, plus a row order column.

    Empty fields become null and short records are padded with nulls. To avoid silent data loss, the
    read fails on an unclosed quote or a record with more fields than its header.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(path)
    if column_names := _get_header_if_well_formed(spark, path):
        df = _read_well_formed_csv(spark, path, len(column_names))
    elif column_names := (files := CsvFiles(spark, [path])).column_names():
        df = _read_by_column_name(files, column_names)
    else:
        raise ValueError(f"{path} holds no header")
    return df.toDF(*(name or "unnamed" for name in column_names), order_column)


def _get_header_if_well_formed(spark: SparkSession, path: str) -> list[str] | None:
    """Return the column names if they are unique, all files share them and every line is well formed, else None."""
    header_sql = rf"min_by(trim(TRAILING '\r' FROM line), IF({NON_EMPTY_LINE_SQL} AND block = 0, sequence, NULL))"
    file_summary_df = (
        read_lines(spark, [path])
        .groupBy("file_path")
        .agg(
            F.expr(header_sql).alias("header"),
            F.bool_and(is_well_formed(F.col("line"))).alias("tidy"),
        )
    )
    all_valid_sql = (
        "bool_and(tidy AND header IS NOT NULL) AND min(header) = max(header)"
    )
    names = (
        with_header(
            file_summary_df.selectExpr(
                f"IF({all_valid_sql}, min(header), NULL) AS header_record"
            )
        )
        .first()
        .header
    )
    return names if names and len(set(names)) == len(names) else None


def _read_well_formed_csv(
    spark: SparkSession, path: str, num_columns: int
) -> DataFrame:
    fields = [f"field_{i}" for i in range(num_columns)]
    raw_df = spark.read.csv(
        path,
        schema=", ".join(f"{name} STRING" for name in (*fields, "misshapen")),
        header=True,
        escape='"',
        maxColumns=num_columns + _MAX_EXTRA_FIELDS,
        columnNameOfCorruptRecord="misshapen",
    )
    records_df = lookup_join(
        raw_df.selectExpr("*", FILE_PATH, _POSITION_IN_FILE),
        numbered_files(raw_df),
        ["file_path"],
    )
    return records_df.select(
        *fields,
        _validated_row_order(F.array_size(split_fields("misshapen")) > num_columns),
    )


def _read_by_column_name(files: CsvFiles, column_names: list[str]) -> DataFrame:
    headers = {f"field_{i}": [name] for i, name in enumerate(column_names)}
    records_df = with_fields(
        files.records(headers).filter("record IS NOT NULL OR layout.unclosed"), headers
    )
    fields = (F.expr(f"nullif({field}, '')") for field in headers)
    unclosed_quote_error = F.raise_error(
        F.expr("concat(file_name, ' has an unclosed quote')")
    )
    sort_key = _validated_row_order(F.expr("n_fields > layout.width"))
    return records_df.select(
        *fields,
        F.when(F.col("layout.unclosed"), unclosed_quote_error).otherwise(sort_key),
    )


def _validated_row_order(has_extra_fields: Column) -> Column:
    error = F.raise_error(
        F.expr("concat(file_name, ' has a record with more fields than its header')")
    )
    return F.when(has_extra_fields, error).otherwise(row_order("position"))
