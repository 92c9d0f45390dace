"""Ad hoc jobs: arbitrary SQL queries, custom loan aggregations and shareable extracts."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.feeds import MACRO_MEASURES
from riskloom.functions.numbers import rounded_ratio
from riskloom.operators import dimensions, measures
from riskloom.operators.complaints import PII_COLUMNS
from riskloom.operators.conform import (
    cast_columns,
    filter_date_range,
    decimals_to_double,
    drop_undated,
)
from riskloom.operators.constraints import declared_columns
from riskloom.operators.views import VIEWS
from riskloom.plans.datasets import Datasets
from riskloom.runtime.concurrency import map_concurrently
from riskloom.sources.inputs import Source
from riskloom.sources.tables import read_table
from riskloom.star_schema import (
    FACT_LOANS,
    FACT_MACRO_MONTHLY,
    TABLES,
    TableSpec,
    get_warehouse_type,
)

LENDING_VS_COMPLAINTS_QUERY = """
    SELECT month_start, loan_count, high_risk_exposure_pct, complaints_count, mom_growth_rate
    FROM vw_portfolio_monthly JOIN vw_complaints_monthly USING (month_start)
"""


def run_sql(
    spark: SparkSession,
    source: Source,
    query: str = LENDING_VS_COMPLAINTS_QUERY,
    analytics: str | None = None,
) -> DataFrame:
    """Run SQL over the seven analytics tables and five views without loading a warehouse.

    Tables and views referenced by the query are registered as temporary views. Tables are read from
    the ``analytics`` layer if one is given, and otherwise built from the source.
    """
    query_tokens = set(re.findall(r"\w+", query.lower()))
    views = [view for view in VIEWS if view.name in query_tokens]
    referenced_names = query_tokens | set(
        re.findall(r"\w+", " ".join(view.query for view in views))
    )
    builders = (datasets := Datasets(spark, source)).table_builders()
    if FACT_LOANS.name not in query_tokens and "income_band" not in referenced_names:
        builders[FACT_LOANS.name] = datasets.unbanded_fact_loans
    if FACT_MACRO_MONTHLY.name not in query_tokens:
        builders[FACT_MACRO_MONTHLY.name] = datasets.macro_context

    def register_temp_view(spec: TableSpec) -> None:
        table = (
            read_table(spark, analytics, spec.name, spec.layer_types)
            if analytics
            else builders[spec.name]()
        )
        declared_columns(table, spec).createOrReplaceTempView(spec.name)

    map_concurrently(
        spark,
        register_temp_view,
        [spec for spec in TABLES if spec.name in referenced_names],
    )
    for view in views:
        spark.sql(
            view.query.format(**{name: name for name in builders})
        ).createOrReplaceTempView(view.name)
    return spark.sql(query)


def risk_by(
    spark: SparkSession, source: Source, keys: Sequence[str] = ("loan_status",)
) -> DataFrame:
    """Compute the six standard risk measures over cleaned loans, grouped by ``keys``."""
    return decimals_to_double(
        measures.aggregate_risk_measures(
            measures.with_additive_measures(_load_clean_loans(spark, source, keys)),
            *keys,
        )
    )


def combinations(
    spark: SparkSession,
    source: Source,
    attributes: Sequence[str] = ("loan_purpose", "state"),
) -> DataFrame:
    """Return distinct combinations of loan attributes, to check a proposed dimension's cardinality."""
    return dimensions.distinct_attributes(
        _load_clean_loans(spark, source, attributes), attributes
    )


def custom_dimension(
    spark: SparkSession,
    source: Source,
    attributes: Sequence[str] = ("loan_status", "risk_band"),
) -> DataFrame:
    """Build a dimension from loan attributes, with a sequential ``member_id`` in order of first appearance."""
    return dimensions.with_surrogate_key(
        combinations(spark, source, attributes), "member_id"
    )


def outstanding_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loan's balance-to-amount ratio, exact to four decimals, or null if it has no amount."""
    decimal_types = {
        name: get_warehouse_type(name) for name in ("balance", "loan_amount")
    }
    loans = cast_columns(Datasets(spark, source).loans(), decimal_types)
    return loans.select(
        "row_id", rounded_ratio("balance", "loan_amount", 4).alias("outstanding_share")
    )


def loan_macro_context(spark: SparkSession, source: Source) -> DataFrame:
    """Return the macroeconomic measures for each loan's issue month."""
    return (
        Datasets(spark, source)
        .loans_with_macro()
        .select("row_id", "issue_month_start", *MACRO_MEASURES)
    )


def shareable_complaints(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned complaints without the PII columns (narrative and consumer details)."""
    return Datasets(spark, source).complaints().drop(*PII_COLUMNS)


def dated_complaints(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``complaint_id`` and ``date_received`` for complaints with a valid received date."""
    complaints = Datasets(spark, source).complaints()
    return drop_undated(
        complaints.select("complaint_id", "date_received"), "date_received"
    )


def complaints_received(
    spark: SparkSession,
    source: Source,
    first: date = date(2020, 1, 1),
    last: date = date.max,
) -> DataFrame:
    """Return the shareable complaints received between ``first`` and ``last``, inclusive."""
    return filter_date_range(
        shareable_complaints(spark, source), "date_received", first, last
    )


def _load_clean_loans(
    spark: SparkSession, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Load cleaned loans, skipping the income quartile scans unless ``income_band`` is requested."""
    datasets = Datasets(spark, source)
    return datasets.banded_loans() if "income_band" in columns else datasets.loans()
