"""Jobs that inspect and resample the macroeconomic series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.feeds import MACRO_SERIES
from riskloom.operators import macro
from riskloom.operators.conform import filter_date_range, union_all
from riskloom.plans.datasets import Datasets
from riskloom.runtime.concurrency import run_concurrently
from riskloom.runtime.scratch import resolve_output_dir
from riskloom.sources.inputs import Source
from riskloom.sources.tables import PARQUET, write_and_read_table

# Default date range to inspect: Q1 2018.
FIRST_DAY = date(2018, 1, 1)
LAST_DAY = date(2018, 3, 31)


def macro_diagnostics(
    spark: SparkSession,
    source: Source,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    report: str | None = None,
    file_format: str = PARQUET,
) -> DataFrame:
    """Report each series' date range, completeness and coverage of the requested period.

    The observations in that period are saved alongside the report.
    """
    tables = _read_series_tables(spark, source)
    location = resolve_output_dir(spark, report)
    diagnostics = macro.series_diagnostics(tables, first, last)
    saved_df, _ = run_concurrently(
        spark,
        lambda: write_and_read_table(
            diagnostics, location, "macro_diagnostics", file_format
        ),
        lambda: write_and_read_table(
            _get_observations_in_range(tables, first, last),
            location,
            "macro_observations",
            file_format,
        ),
    )
    return saved_df


def macro_date_slice(
    spark: SparkSession, source: Source, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return observations from all three series within a date range."""
    return _get_observations_in_range(_read_series_tables(spark, source), first, last)


def macro_in_loan_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return observations from all three series between the first and last loan issue months, inclusive."""
    datasets = Datasets(spark, source)
    return macro.with_observation_month(
        *run_concurrently(spark, datasets.observations, datasets.loan_window)
    )


def macro_period_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the months in the loan date range for which each series has a value."""
    datasets = Datasets(spark, source)
    return macro.window_coverage(
        *run_concurrently(spark, datasets.observations, datasets.loan_window)
    )


def macro_monthly_mean(spark: SparkSession, source: Source) -> DataFrame:
    """Resample each series to its monthly mean over the loan date range."""
    datasets = Datasets(spark, source)
    return macro.monthly_mean(
        *run_concurrently(spark, datasets.observations, datasets.loan_window)
    )


def macro_monthly_last(spark: SparkSession, source: Source) -> DataFrame:
    """Resample each series to its last non-null value per month over the loan date range."""
    datasets = Datasets(spark, source)
    return macro.monthly_last(
        *run_concurrently(spark, datasets.observations, datasets.loan_window)
    )


def _read_series_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    return Datasets(spark, source).raw_tables([series.feed for series in MACRO_SERIES])


def _get_observations_in_range(
    tables: dict[str, DataFrame], first: date, last: date
) -> DataFrame:
    observation_dfs = (
        macro.observations(df, name, macro.find_value_column(df, name))
        for name, df in tables.items()
    )
    return filter_date_range(
        union_all(observation_dfs), "observation_date", first, last
    )
