"""Monthly resampling of macroeconomic series with different frequencies.

The operators share a long-format *observations* schema: ``dataset``, ``observation_date`` and
``observed_value``. This allows all series to be resampled in a single aggregation without a join.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.feeds import MACRO_SERIES, UNEMPLOYMENT, MacroSeries
from riskloom.functions.dates import month_start, parse_date
from riskloom.functions.numbers import exact_mean, rounded_percentage
from riskloom.functions.sqltext import ident, literal, literals
from riskloom.operators.conform import (
    cast_columns,
    filter_date_range,
    drop_undated,
    normalise_nulls,
    require_columns,
    union_all,
)
from riskloom.operators.loans import MonthWindow


def observations(df: DataFrame, dataset: str, value_column: str) -> DataFrame:
    """Convert a series to long format, keeping rows with null dates or values."""
    require_columns(df, ["observation_date", value_column], dataset)
    if dict(df.dtypes)[value_column] != "double":
        df = normalise_nulls(cast_columns(df, {value_column: "double"}))
    return df.select(
        F.lit(dataset).alias("dataset"),
        parse_date("observation_date").alias("observation_date"),
        F.expr(f"{ident(value_column)} AS observed_value"),
    )


def with_observation_month(
    observations_df: DataFrame, window: MonthWindow | None = None
) -> DataFrame:
    """Add ``month_start``, drop rows with null dates and filter to ``window`` if provided."""
    monthly_df = observations_df.withColumn(
        "month_start", month_start("observation_date")
    )
    return (
        filter_date_range(monthly_df, "month_start", *window)
        if window
        else drop_undated(monthly_df, "month_start")
    )


def filter_months_in_range(monthly_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the ``month_start`` values within the inclusive month range of ``reference_df``."""
    min_month, max_month = (
        reference_df.agg(agg_func("month_start")).scalar()
        for agg_func in (F.min, F.max)
    )
    return monthly_df.select("month_start").filter(
        (F.col("month_start") >= min_month) & (F.col("month_start") <= max_month)
    )


def monthly_mean(
    observations_df: DataFrame, window: MonthWindow | None = None
) -> DataFrame:
    """Compute the monthly mean of each series. All-null months yield null; months with no rows are omitted."""
    grouped = with_observation_month(observations_df, window).groupBy(
        "dataset", "month_start"
    )
    return grouped.agg(exact_mean("observed_value").alias("mean_value"))


def monthly_last(
    observations_df: DataFrame, window: MonthWindow | None = None
) -> DataFrame:
    """Return the latest non-null value per series and month, breaking date ties by the largest value."""
    observation_sql = (
        "IF(observed_value IS NULL, NULL, struct(observation_date, observed_value))"
    )
    return (
        with_observation_month(observations_df, window)
        .groupBy("dataset", "month_start")
        .agg(F.expr(f"max({observation_sql}) AS closing"))
        .selectExpr(
            "dataset",
            "month_start",
            "closing.observation_date AS closing_date",
            "closing.observed_value AS closing_value",
        )
    )


def macro_monthly(
    observations_df: DataFrame,
    window: MonthWindow | None = None,
    series: Sequence[MacroSeries] = MACRO_SERIES,
) -> DataFrame:
    """Pivot observations into monthly means with one column per series.

    Only months present in the unemployment series are included. Missing values are not forward-filled.
    """
    measure_exprs = {
        s.measure: F.expr(f"IF(dataset = {literal(s.dataset)}, observed_value, NULL)")
        for s in series
    }
    return (
        with_observation_month(observations_df, window)
        .withColumns(measure_exprs)
        .groupBy("month_start")
        .agg(
            *(exact_mean(measure).alias(measure) for measure in measure_exprs),
            F.expr(
                f"bool_or(dataset = {literal(UNEMPLOYMENT.dataset)}) AS has_unemployment"
            ),
        )
        .filter("has_unemployment")
        .drop("has_unemployment")
    )


def window_coverage(
    observations_df: DataFrame,
    window: MonthWindow,
    series: Sequence[MacroSeries] = MACRO_SERIES,
) -> DataFrame:
    """Count rows, non-null values and months with a value within the window for each series, including empty ones."""
    in_window = (
        f"month_start BETWEEN {literal(window.first)} AND {literal(window.last)}"
    )
    has_value_in_window = f"{in_window} AND observed_value IS NOT NULL"
    # Placeholder rows with null dates keep empty series in the output without affecting the counts.
    placeholders = observations_df.sparkSession.sql(
        f"SELECT explode(array({literals(s.dataset for s in series)})) AS dataset"
    )
    return (
        union_all([observations_df, placeholders])
        .withColumn("month_start", month_start("observation_date"))
        .groupBy("dataset")
        .agg(
            F.expr(f"count_if({in_window}) AS n_rows"),
            F.expr(f"count_if({has_value_in_window}) AS n_values"),
            F.expr(
                f"count(DISTINCT IF({has_value_in_window}, month_start, NULL)) AS months_with_value"
            ),
            F.lit(window.months).alias("months_in_window"),
        )
    )


def find_value_column(df: DataFrame, dataset: str) -> str:
    """Return the name of the first column other than ``observation_date``."""
    require_columns(df, ["observation_date"], dataset)
    value_columns = [name for name in df.columns if name != "observation_date"]
    if not value_columns:
        raise ValueError(f"{dataset} has no value column")
    return value_columns[0]


def series_diagnostics(
    tables: Mapping[str, DataFrame], start_date: date, end_date: date
) -> DataFrame:
    """Report row count, date range, completeness and rows in the given period for each series, including empty ones."""

    def profile_series(dataset: str, df: DataFrame) -> DataFrame:
        value_column = find_value_column(df, dataset)
        return observations(df, dataset, value_column).selectExpr(
            f"{literal(dataset)} AS dataset",
            f"{literal(value_column)} AS value_column",
            "count(*) AS n_rows",
            "min(observation_date) AS first_date",
            "max(observation_date) AS last_date",
            "count(observed_value) AS n_values",
            f"count_if(observation_date BETWEEN {literal(start_date)} AND {literal(end_date)}) AS window_rows",
        )

    return union_all(
        profile_series(dataset, df) for dataset, df in tables.items()
    ).select(
        "dataset",
        "value_column",
        "n_rows",
        "first_date",
        "last_date",
        rounded_percentage("n_values", "n_rows").alias("non_null_pct"),
        "window_rows",
    )
