"""Standardisation of column names, data types and nulls in raw tables."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.feeds import Feed
from riskloom.functions.dates import parse_date
from riskloom.functions.missing import (
    finite_or_null,
    coalesce_unknown_sql,
    text_or_null,
)
from riskloom.functions.numbers import parse_number
from riskloom.functions.sqltext import ident, literal

_FLOATING_TYPES = ("double", "float")


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that exist in the DataFrame, in the order given."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def require_columns(df: DataFrame, names: Iterable[str], dataset: str) -> None:
    """Raise ``ValueError`` if any of the named columns is missing."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"{dataset} lacks required columns: {', '.join(missing)}")


def resolve_column_aliases(
    df: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rename each column's first matching alias to its canonical name, unless that name already exists."""
    renames = {}
    for name, candidates in aliases.items():
        matches = get_existing_columns(df, (name, *candidates))
        if matches and matches[0] != name:
            renames[matches[0]] = name
    return df.toDF(*(renames.get(name, name) for name in df.columns)) if renames else df


def add_missing_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add each missing column as nulls of its declared type."""
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in types.items()
        if name not in df.columns
    }
    return _with_columns(df, missing)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their declared types. Values that cannot be cast become null."""
    casts = {
        name: _try_cast_column(name, dtype, types[name])
        for name, dtype in df.dtypes
        if types.get(name, dtype) != dtype
    }
    return _with_columns(df, casts)


def _try_cast_column(name: str, source_type: str, target_type: str) -> Column:
    if (source_type, target_type) == ("string", "double"):
        return parse_number(name)
    if source_type in _FLOATING_TYPES and target_type == "string":
        # Strip the trailing ".0" so that a loan term stored as 36.0 becomes "36".
        return F.expr(rf"regexp_replace(string({ident(name)}), r'\.0$', '')")
    if source_type.startswith("timestamp") and target_type == "string":
        # Drop the time part so that a date stored as a timestamp still parses as a date.
        return F.expr(f"string(date({ident(name)}))")
    return F.expr(f"try_cast({ident(name)} AS {target_type})")


def normalise_nulls(df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Replace null tokens, NaN and infinities with null in the named columns (all columns by default)."""
    selected = set(df.columns if names is None else names)
    cleaners = {"string": text_or_null} | dict.fromkeys(_FLOATING_TYPES, finite_or_null)
    cleaned = {
        name: cleaners[dtype](name)
        for name, dtype in df.dtypes
        if name in selected and dtype in cleaners
    }
    return _with_columns(df, cleaned)


def standardise(df: DataFrame, feed: Feed) -> DataFrame:
    """Apply the feed's column names and types to a raw table and normalise nulls. Extra columns are kept.

    Every other operator expects its raw inputs in this form.
    """
    return normalise_nulls(
        cast_columns(resolve_column_aliases(df, feed.spellings), feed.columns)
    )


def parse_dates(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse the named string columns, where present, as dates. Unparseable values become null."""
    return _with_columns(
        df, {name: parse_date(name) for name in get_existing_columns(df, names)}
    )


def where_derived(df: DataFrame, condition: str) -> DataFrame:
    """Filter on derived columns without predicate pushdown, so that they are computed only once.

    Spark pushes a plain filter towards the scan by inlining every expression that it depends on.
    Parsed values allow no file skipping, so this only repeats the work and can grow the generated
    code past the JVM's compilation limit. A filter on a generator's output is not pushed down.
    """
    return (
        df.selectExpr("*", f"explode(array({condition})) AS _keep")
        .filter("_keep")
        .drop("_keep")
    )


def drop_undated(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose parsed date is null."""
    return where_derived(df, f"{ident(column)} IS NOT NULL")


def filter_date_range(
    df: DataFrame, column: str, start_date: date, end_date: date
) -> DataFrame:
    """Keep rows whose parsed date is between ``start_date`` and ``end_date``, inclusive."""
    return where_derived(
        df, f"{ident(column)} BETWEEN {literal(start_date)} AND {literal(end_date)}"
    )


def fill_nulls_with_unknown(df: DataFrame, *names: str) -> DataFrame:
    """Fill nulls in the named columns with ``Unknown``, so that they group with existing ``Unknown`` values."""
    return _with_columns(
        df, {name: F.expr(coalesce_unknown_sql(name)) for name in names}
    )


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that charting tools expect."""
    return cast_columns(
        df, {name: "double" for name, dtype in df.dtypes if dtype.startswith("decimal")}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    combined, *remaining = dfs
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def _with_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.withColumns(columns) if columns else df
