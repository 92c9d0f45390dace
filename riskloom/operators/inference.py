"""CSV-style schema inference for string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.csv import split_fields, unquote_sql
from riskloom.functions.missing import text_or_null
from riskloom.functions.numbers import parse_number
from riskloom.functions.sqltext import ident
from riskloom.operators.conform import where_derived
from riskloom.operators.joins import lookup_join

# Use the first matching type. Columns with missing values are never inferred as bigint or boolean, and
# integer columns that overflow 64 bits remain strings to avoid losing precision.
_INFERRED_TYPE_SQL = """CASE WHEN n_values + n_missing = 0 OR (n_whole = n_values AND n_long < n_values) THEN 'string'
                WHEN n_missing = 0 AND n_whole = n_values THEN 'bigint'
                WHEN n_numbers = n_values THEN 'double'
                WHEN n_missing = 0 AND n_truths = n_values THEN 'boolean'
                ELSE 'string' END"""


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the types of the given string columns in one full scan, omitting columns with no non-null values."""
    cells = df.unpivot([], [ident(name) for name in columns], "column_name", "text")
    profile = _profile_cells(
        cells.withColumn("is_cell", F.lit(True)), "column_name"
    ).filter("n_values > 0")
    return dict(profile.select("column_name", "inferred_type").collect())


def profile_file_columns(records: DataFrame) -> DataFrame:
    """Profile the type, counts and range of each file's columns. Records with extra fields are skipped."""
    parsed_records = records.select(
        "file_id",
        "layout.header",
        "layout.unclosed",
        split_fields("record").alias("fields"),
    )
    cells = (
        parsed_records.withColumn(
            "is_cell",
            F.expr(
                "(array_size(fields) <= array_size(header) AND NOT unclosed) IS TRUE"
            ),
        )
        .withColumn("cells", F.expr("arrays_zip(header, IF(is_cell, fields, array()))"))
        .selectExpr("file_id", "is_cell", "inline_outer(cells) AS (column_name, field)")
        .withColumn("text", F.expr(unquote_sql("field")))
        .withColumn("text", text_or_null("text"))
    )
    return where_derived(
        _profile_cells(cells, "file_id", "column_name"), "column_name IS NOT NULL"
    )


def with_type_counts(column_profiles: DataFrame) -> DataFrame:
    """Add ``n_types``, the distinct type count per ``dataset`` and column, ignoring files where the column is empty."""
    keys = ["dataset", "column_name"]
    type_counts = column_profiles.groupBy(*keys).agg(
        F.expr("size(collect_set(IF(n_values > 0, inferred_type, NULL))) AS n_types")
    )
    return lookup_join(column_profiles, type_counts, keys)


def _profile_cells(cells: DataFrame, *group_keys: str) -> DataFrame:
    """Profile ``text`` per group, counting nulls as missing. Rows with ``is_cell`` false only preserve empty groups."""
    is_numeric = "inferred_type IN ('bigint', 'double')"
    return (
        cells.withColumn(
            "number", F.when(~F.col("text").rlike(r"[\t-\r]"), parse_number("text"))
        )
        .withColumn("whole", F.expr("number IS NOT NULL AND text NOT RLIKE '[.eE]'"))
        .groupBy(*group_keys)
        .agg(
            F.expr("count(text) AS n_values"),
            F.expr("count_if(is_cell AND text IS NULL) AS n_missing"),
            F.expr("count(number) AS n_numbers"),
            F.expr("count_if(whole) AS n_whole"),
            F.expr("count(IF(whole, try_cast(text AS BIGINT), NULL)) AS n_long"),
            F.expr(r"count_if(text RLIKE r'(?i)\A(true|false)\z') AS n_truths"),
            F.expr(
                "struct(min(number) AS min, avg(number) AS mean, max(number) AS max) AS range"
            ),
        )
        .withColumn("inferred_type", F.expr(_INFERRED_TYPE_SQL))
        .selectExpr(
            *group_keys,
            "inferred_type",
            "n_values",
            "n_missing",
            *(
                f"IF({is_numeric}, range.{stat}, NULL) AS {stat}_value"
                for stat in ("min", "mean", "max")
            ),
        )
    )
