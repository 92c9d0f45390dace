"""Jobs that build the ten extracts for the three dashboards, individually or in a full refresh."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom import star_schema as star
from riskloom.feeds import UNEMPLOYMENT
from riskloom.functions.sqltext import literal
from riskloom.operators import dashboards
from riskloom.operators.conform import (
    decimals_to_double,
    get_existing_columns,
    union_all,
)
from riskloom.operators.constraints import declared_columns
from riskloom.operators.measures import with_additive_measures, roll_up
from riskloom.operators.portfolio import risk_correlations
from riskloom.plans.datasets import Datasets
from riskloom.plans.publishing import loaded_warehouse
from riskloom.runtime.concurrency import run_concurrently
from riskloom.runtime.scratch import materialize, resolve_output_dir
from riskloom.sources.inputs import Source
from riskloom.sources.tables import PARQUET, read_table, write_and_read_table


class _Summaries(NamedTuple):
    """Aggregates shared by all extracts, keeping them consistent even if the inputs change mid-refresh."""

    tallies: DataFrame
    macro: DataFrame
    monthly: DataFrame
    by_product: DataFrame


class _Extract(NamedTuple):
    name: str
    dashboard: str
    rows: DataFrame


def refresh_dashboard_extracts(
    spark: SparkSession,
    source: Source,
    extracts: str | None = None,
    file_format: str = PARQUET,
    analytics: str | None = None,
) -> DataFrame:
    """Rebuild and write all ten dashboard extracts, and return the row count and total count of each.

    Loans and complaints are each aggregated once. If ``analytics`` is given, the fact tables in
    that layer are used instead of the source.
    """
    if analytics:
        summaries = _summarise_facts(
            lambda spec: read_table(spark, analytics, spec.name, spec.layer_types)
        )
    else:
        summaries = _summarise_inputs(Datasets(spark, source))

    def compute_totals(extract: _Extract) -> DataFrame:
        (count_column,) = get_existing_columns(
            extract.rows, ("loan_count", "complaints_count")
        )
        return extract.rows.selectExpr(
            f"{literal(extract.name)} AS extract_name",
            f"{literal(extract.dashboard)} AS dashboard",
            "count(*) AS row_count",
            f"coalesce(sum({count_column}), 0) AS total_count",
        )

    return union_all(
        map(
            compute_totals,
            _write_extracts(
                summaries, resolve_output_dir(spark, extracts), file_format
            ),
        )
    )


def executive_summary(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    report: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the dashboard extracts from the warehouse and write their key findings alongside them.

    The findings cover exposure, exposure concentration, complaints and correlations with high risk.
    The source is read only if the warehouse has never been loaded.
    """
    dwh = loaded_warehouse(spark, source, warehouse, database)
    output_dir = resolve_output_dir(spark, report)
    extracts = _write_extracts(
        _summarise_facts(lambda spec: dwh.table(spec.name)), output_dir, PARQUET
    )
    correlations = risk_correlations(dwh.table(star.FACT_LOANS.name))
    findings = dashboards.key_findings(
        {extract.name: extract.rows for extract in extracts}, correlations
    )
    return write_and_read_table(findings, output_dir, "executive_summary")


def executive_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return portfolio-level KPIs: loan count, exposure and high-risk share."""
    return dashboards.executive_kpis(Datasets(spark, source).tallies())


def behavioral_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate borrowers with adverse repayment history, and their exposure, by month and risk band."""
    return dashboards.behavioral_indicators(Datasets(spark, source).tallies())


def unemployment_overlay(spark: SparkSession, source: Source) -> DataFrame:
    """Join monthly high-risk share and behavioural risk to the unemployment rate."""
    datasets = Datasets(spark, source)
    loan_measures, macro = run_concurrently(
        spark, datasets.tallies, lambda: datasets.macro_context([UNEMPLOYMENT])
    )
    return dashboards.unemployment_overlay(loan_measures, macro)


def income_grade_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Return loan count, exposure and risk rates by income band and grade."""
    return dashboards.income_grade_heatmap(Datasets(spark, source).banded_tallies())


def product_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank loan purposes by exposure, with their shares of total and high-risk exposure."""
    return dashboards.product_concentration(Datasets(spark, source).tallies())


def rate_vs_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean interest rate and high-risk rate by purpose and term."""
    return dashboards.rate_vs_risk(Datasets(spark, source).tallies())


def complaints_latest_mom(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest month's complaint count and its month-over-month change."""
    return dashboards.complaints_latest_mom(
        Datasets(spark, source).fact_complaints_monthly()
    )


def complaint_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by complaint count, with each product's share of the total."""
    return dashboards.complaint_concentration(
        Datasets(spark, source).fact_complaints_by_product_month()
    )


def complaint_intensity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's count and share of complaints per month."""
    return dashboards.complaint_intensity(
        Datasets(spark, source).fact_complaints_by_product_month()
    )


def complaint_trend(spark: SparkSession, source: Source, months: int = 12) -> DataFrame:
    """Return monthly complaint volume with a trailing moving average."""
    return dashboards.complaint_trend(
        Datasets(spark, source).fact_complaints_monthly(), months
    )


def _summarise_inputs(datasets: Datasets) -> _Summaries:
    loan_measures, macro, complaints = run_concurrently(
        datasets.spark,
        lambda: _roll_up_to_dashboard_grain(datasets.banded_tallies()),
        lambda: datasets.macro_context([UNEMPLOYMENT]),
        datasets.complaint_facts,
    )
    return _Summaries(loan_measures, macro, *complaints)


def _summarise_facts(read_fact: Callable[[star.TableSpec], DataFrame]) -> _Summaries:
    complaint_specs = (
        star.FACT_COMPLAINTS_MONTHLY,
        star.FACT_COMPLAINTS_BY_PRODUCT_MONTH,
    )
    specs = (star.FACT_LOANS, star.FACT_MACRO_MONTHLY, *complaint_specs)
    loans, macro, *complaints = (
        declared_columns(read_fact(spec), spec) for spec in specs
    )
    return _Summaries(
        _roll_up_to_dashboard_grain(with_additive_measures(loans)),
        decimals_to_double(macro),
        *complaints,
    )


def _roll_up_to_dashboard_grain(loan_measures: DataFrame) -> DataFrame:
    return materialize(roll_up(loan_measures, *dashboards.LOAN_DASHBOARD_GRAIN))


def _write_extracts(
    summaries: _Summaries, location: str, file_format: str
) -> list[_Extract]:
    loan_measures, macro, monthly_complaints, complaints_by_product = summaries
    builders = {
        "executive": {
            "executive_kpis": lambda: dashboards.executive_kpis(loan_measures),
            "behavioral_indicators": lambda: dashboards.behavioral_indicators(
                loan_measures
            ),
            "unemployment_overlay": lambda: dashboards.unemployment_overlay(
                loan_measures, macro
            ),
        },
        "segmentation": {
            "income_grade_heatmap": lambda: dashboards.income_grade_heatmap(
                loan_measures
            ),
            "product_concentration": lambda: dashboards.product_concentration(
                loan_measures
            ),
            "rate_vs_risk": lambda: dashboards.rate_vs_risk(loan_measures),
        },
        "complaints": {
            "complaints_latest_mom": lambda: dashboards.complaints_latest_mom(
                monthly_complaints
            ),
            "complaint_concentration": lambda: dashboards.complaint_concentration(
                complaints_by_product
            ),
            "complaint_intensity": lambda: dashboards.complaint_intensity(
                complaints_by_product
            ),
            "complaint_trend": lambda: dashboards.complaint_trend(monthly_complaints),
        },
    }

    def write_extract(dashboard: str, name: str) -> _Extract:
        return _Extract(
            name,
            dashboard,
            write_and_read_table(
                builders[dashboard][name](), location, name, file_format
            ),
        )

    write_tasks = (
        partial(write_extract, dashboard, name)
        for dashboard in builders
        for name in builders[dashboard]
    )
    return run_concurrently(loan_measures.sparkSession, *write_tasks)
