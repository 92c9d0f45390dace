"""Parsing of CSV files into rows, using each file's own header.

The operators share a *records* schema: ``file_id``, ``file_name``, the file's ``layout``, a
``position`` that increases within the file, and the ``record`` text. A row with a null record
is a placeholder for its file, so that files without records are not lost.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.csv import (
    ends_in_quotes,
    split_fields,
    split_lines,
    split_records,
    unquote_sql,
)
from riskloom.functions.sqltext import ident, literal, literals
from riskloom.runtime.limits import MAX_WHOLE_FILE_BYTES

# Maps each expected column to its accepted header names, in priority order.
type Headers = Mapping[str, Sequence[str]]


def split_file_bodies(files: DataFrame) -> DataFrame:
    """Split each file's ``body`` into its ``header_record`` (null if missing) and its ``records``.

    A file that ends inside a quoted field is flagged as ``unclosed`` and split by line instead.
    """
    return (
        files.withColumn("cut", split_records("body"))
        .withColumn("unclosed", ends_in_quotes(F.try_element_at("cut", F.lit(-1))))
        .withColumn(
            "cut",
            F.when(F.col("unclosed"), split_lines("body")).otherwise(F.col("cut")),
        )
        .selectExpr(
            "file_id",
            "file_name",
            "unclosed",
            "get(cut, 0) AS header_record",
            "slice(cut, 2, size(cut)) AS records",
        )
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header``, the column names parsed from each file's ``header_record``."""
    names = F.expr(f"transform(header, name -> {unquote_sql('name')})")
    return files.withColumn("header", split_fields("header_record")).withColumn(
        "header", names
    )


def with_layout(files: DataFrame, headers: Headers) -> DataFrame:
    """Match each file's header to the expected columns, once per file.

    The ``layout`` struct holds the ``header``, its ``width`` (null for an empty file), the
    ``positions`` of the expected columns, the ``absent`` and ``unknown`` names, and the ``unclosed`` flag.
    """

    def column_position_sql(names: Sequence[str]) -> str:
        return f"coalesce({', '.join(f'nullif(array_position(header, {literal(n)}), 0)' for n in names)})"

    known_names = (name for names in headers.values() for name in names)
    layout_sql = f"""named_struct(
        'header', header,
        'width', array_size(header),
        'unclosed', unclosed,
        'positions', positions,
        'absent', filter(array({literals(headers)}), (name, i) -> positions[i] IS NULL),
        'unknown', filter(coalesce(header, array()), name -> name NOT IN ({literals(known_names)})))"""
    positions_sql = f"CAST(array({', '.join(map(column_position_sql, headers.values()))}) AS ARRAY<INT>)"
    with_positions = with_header(files).withColumn("positions", F.expr(positions_sql))
    return with_positions.withColumn("layout", F.expr(layout_sql)).drop(
        "header_record", "header", "positions", "unclosed"
    )


def explode_file_bodies(files: DataFrame, headers: Headers) -> DataFrame:
    """Explode each whole-file ``body`` into one row per record, without a shuffle."""
    records = with_layout(split_file_bodies(files), headers).selectExpr(
        "file_id",
        "file_name",
        "layout",
        "posexplode_outer(records) AS (position, record)",
    )
    return records.withColumn("position", F.col("position").cast("bigint"))


def explode_and_repartition_bodies(files: DataFrame, headers: Headers) -> DataFrame:
    """Like :func:`explode_file_bodies`, but repartition the records of large files across tasks.

    Parsing fields costs far more than scanning, so a second scan is cheaper than shuffling every record.
    """
    is_large = F.octet_length("body") > MAX_WHOLE_FILE_BYTES.of(files.sparkSession)
    large_file_records = explode_file_bodies(
        files.filter(is_large), headers
    ).repartition("file_id", "position")
    return explode_file_bodies(files.filter(~is_large), headers).unionByName(
        large_file_records
    )


def with_fields(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add each record's ``n_fields`` and the expected columns as strings. Missing fields are null."""
    names = [ident(name) for name in columns]
    passthrough_columns = [*records.columns, "n_fields"]
    return (
        records.withColumn("fields", split_fields("record"))
        .selectExpr(
            *records.columns,
            "array_size(fields) AS n_fields",
            *(
                f"get(fields, layout.positions[{i}] - 1) AS {name}"
                for i, name in enumerate(names)
            ),
        )
        .selectExpr(
            *passthrough_columns, *(f"{unquote_sql(name)} AS {name}" for name in names)
        )
    )
