"""Data profiling for standardised tables. Each profile scans its table once, regardless of column count."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import ALL_FORMATS, could_be_date, parse_date
from riskloom.functions.numbers import rounded_percentage
from riskloom.functions.sqltext import ident, literal, literals
from riskloom.operators.conform import union_all
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.ranking import with_rank

type Tables = Mapping[str, DataFrame]


def aggregate_per_column(
    df: DataFrame, agg_exprs: Iterable[str], output_columns: Sequence[str]
) -> DataFrame:
    """Evaluate comma-separated lists of SQL aggregates in one pass, returning one row per list."""
    structs_sql = ", ".join(f"struct({row_sql})" for row_sql in agg_exprs)
    return df.selectExpr(f"array({structs_sql}) AS profile").selectExpr(
        f"inline(profile) AS ({', '.join(output_columns)})"
    )


def union_profiles(profiles: Tables, column: str = "dataset") -> DataFrame:
    """Union per-table profiles, adding the table name as the first column."""
    return union_all(
        profile.selectExpr(f"{literal(name)} AS {column}", "*")
        for name, profile in profiles.items()
    )


def get_columns_of_type(df: DataFrame, data_type: str) -> list[str]:
    """Return the names of the columns with the given data type."""
    return [name for name, column_type in df.dtypes if column_type == data_type]


def shape(df: DataFrame) -> DataFrame:
    """Return one row with the table's ``n_rows`` and ``n_columns``."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, null count and null percentage."""
    agg_exprs = (
        f"{literals((name, position, data_type))}, count(*), count(*) - count({ident(name)})"
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    profile = aggregate_per_column(
        df,
        agg_exprs,
        ("column_name", "column_position", "data_type", "n_rows", "n_missing"),
    )
    return profile.selectExpr("*", "try_divide(100 * n_missing, n_rows) AS missing_pct")


def missing_percentages(
    df: DataFrame, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return each column's null percentage to two decimals, weighting rows by the ``weight`` expression."""
    agg_exprs = (
        f"{literal(name)}, zeroifnull(sum({weight})), zeroifnull(sum(IF({ident(name)} IS NULL, {weight}, 0)))"
        for name in columns
    )
    profile = aggregate_per_column(
        df, agg_exprs, ("column_name", "n_rows", "n_missing")
    )
    return profile.withColumn("missing_pct", rounded_percentage("n_missing", "n_rows"))


def top_missing_columns(df: DataFrame, top: int = 15) -> DataFrame:
    """Return the columns with the highest null percentage, breaking ties by ascending name."""
    profile = column_profile(df).select("column_name", "missing_pct")
    return profile.orderBy(F.desc_nulls_last("missing_pct"), "column_name").limit(top)


def count_values(
    df: DataFrame, column: str, *, keep_null: bool = True, top: int | None = None
) -> DataFrame:
    """Count rows per distinct value (``label``) of a column, optionally limited by :func:`get_top_labels`."""
    labels = df.selectExpr(f"{ident(column)} AS label")
    counts = (
        (labels if keep_null else labels.dropna())
        .groupBy("label")
        .agg(F.count("*").alias("n_rows"))
    )
    return get_top_labels(counts, top)


def get_top_labels(counts: DataFrame, top: int | None) -> DataFrame:
    """Return the ``top`` most frequent labels, or all if ``None``. Ties sort by label, nulls last."""
    return (
        counts
        if top is None
        else counts.orderBy(F.desc("n_rows"), F.asc_nulls_last("label")).limit(top)
    )


def label_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``label`` across several string columns, including nulls."""
    labels = df.unpivot([], [ident(name) for name in columns], "column_name", "label")
    return labels.groupBy("column_name", "label").agg(F.count("*").alias("n_rows"))


def with_label_rank(counts: DataFrame) -> DataFrame:
    """Rank labels by descending frequency within each dataset and column."""
    ranked = with_rank(
        counts, "n_rows", descending=True, within=("dataset", "column_name")
    )
    return ranked.selectExpr(*counts.columns, "int(rank) AS label_rank")


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    quartiles = exact_quantiles(df, columns)

    def build_stats_sql(name: str) -> str:
        value_sql = f"double({ident(name)})"
        quartiles_sql = ", ".join(
            f"double({literal(quartile)})" for quartile in quartiles[name]
        )
        moments_sql = f"count({value_sql}), avg({value_sql}), stddev_samp({value_sql})"
        return f"{literal(name)}, {moments_sql}, min({value_sql}), {quartiles_sql}, max({value_sql})"

    output_columns = (
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )
    return aggregate_per_column(df, map(build_stats_sql, columns), output_columns)


def date_range(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the ``first_date`` and ``last_date`` among a string column's parseable dates."""
    dates = df.select(parse_date(column).alias("day"))
    return dates.selectExpr("min(day) AS first_date", "max(day) AS last_date")


def date_column_candidates(df: DataFrame) -> DataFrame:
    """Report whether each string column's name contains "date" and how many of its values parse as dates."""
    columns = [ident(name) for name in get_columns_of_type(df, "string")]
    # An all-null row keeps an empty table's columns in the result without affecting the counts.
    padded = df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
    profile = (
        padded.unpivot([], columns, "column_name", "text")
        .withColumn(
            "day", F.when(could_be_date("text"), parse_date("text", ALL_FORMATS))
        )
        .groupBy("column_name")
        .agg(
            F.count("text").alias("n_present"),
            F.count("day").alias("n_parsed"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    return profile.selectExpr(
        "column_name",
        "column_name RLIKE '(?i)date' AS name_has_date",
        "n_present",
        "n_parsed",
        "try_divide(100 * n_parsed, n_present) AS parse_pct",
        "first_date",
        "last_date",
    )


def get_first_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first rows in file order: by ``row_id`` if present, otherwise in storage order.

    The cutoff id is computed from ``row_id`` alone, so the scan can skip most data in the other columns.
    """
    if "row_id" not in df.columns:
        return df.limit(num_rows)
    (last_id,) = (
        df.select("row_id")
        .orderBy("row_id")
        .limit(num_rows)
        .agg(F.max("row_id"))
        .first()
    )
    return df.filter(f"row_id <= {literal(last_id)}").orderBy("row_id").limit(num_rows)
