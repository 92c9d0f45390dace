"""Datasets for the executive, segmentation and complaint dashboards.

Loan datasets take loan aggregates (see :mod:`riskloom.operators.measures`) at any grain that includes
their grouping columns. Complaint datasets take one of the two complaint fact tables.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import month_index
from riskloom.functions.numbers import ratio
from riskloom.operators.conform import (
    decimals_to_double,
    fill_nulls_with_unknown,
    union_all,
)
from riskloom.operators.joins import join_monthly
from riskloom.operators.measures import roll_up, rounded_rate_sql, unrounded_rate_sql
from riskloom.operators.ranking import share_of_total, with_rank
from riskloom.operators.views import COMPLAINTS_MONTHLY, round_to_warehouse_scale_sql
from riskloom.runtime.scratch import materialize

# The coarsest grain from which all six loan datasets can be rolled up.
LOAN_DASHBOARD_GRAIN = (
    "month_start",
    "risk_band",
    "grade",
    "income_band",
    "loan_purpose",
    "term_bucket",
)


def executive_kpis(aggregates: DataFrame) -> DataFrame:
    """Summarise the portfolio in one row: loan count, total exposure, and high-risk exposure with its share."""
    return roll_up(aggregates).selectExpr(
        "coalesce(loan_count, 0) AS loan_count",
        "double(exposure) AS total_exposure",
        "double(high_risk_exposure) AS high_risk_exposure",
        rounded_rate_sql("high_risk_exposure_pct"),
    )


def behavioral_indicators(aggregates: DataFrame) -> DataFrame:
    """Summarise loans and exposure to borrowers with prior repayment problems, by month and risk band."""
    keys = ("month_start", "risk_band")
    measures = (
        "loan_count",
        "flagged_loans",
        unrounded_rate_sql("behavioral_risk_rate"),
        "flagged_exposure",
    )
    return decimals_to_double(roll_up(aggregates, *keys).selectExpr(*keys, *measures))


def monthly_exposure(aggregates: DataFrame, macro_monthly: DataFrame) -> DataFrame:
    """Join monthly exposure and risk rates to the unemployment rate."""
    return join_monthly(roll_up(aggregates, "month_start"), macro_monthly).selectExpr(
        "month_start",
        "loan_count",
        "double(exposure) AS total_exposure",
        "double(high_risk_exposure) AS high_risk_exposure",
        rounded_rate_sql("high_risk_exposure_pct"),
        rounded_rate_sql("behavioral_risk_rate"),
        f"{round_to_warehouse_scale_sql('unemployment_rate')} AS unemployment_rate",
    )


def unemployment_overlay(aggregates: DataFrame, macro_monthly: DataFrame) -> DataFrame:
    """Return each month's high-risk share, behavioural risk rate and unemployment rate."""
    return monthly_exposure(aggregates, macro_monthly).drop(
        "total_exposure", "high_risk_exposure"
    )


def income_grade_heatmap(aggregates: DataFrame) -> DataFrame:
    """Compute loan count, exposure, and high-risk and behavioural risk rates by income band and grade."""
    keys = ("income_band", "grade")
    measures = (
        "loan_count",
        "exposure",
        unrounded_rate_sql("high_risk_rate"),
        unrounded_rate_sql("behavioral_risk_rate"),
    )
    return decimals_to_double(
        roll_up(fill_nulls_with_unknown(aggregates, *keys), *keys).selectExpr(
            *keys, *measures
        )
    )


def product_concentration(aggregates: DataFrame) -> DataFrame:
    """Rank loan purposes by exposure, with their shares of total and high-risk exposure."""
    purposes = roll_up(
        fill_nulls_with_unknown(aggregates, "loan_purpose"), "loan_purpose"
    )
    columns = ("loan_purpose", "loan_count", "exposure", "high_risk_exposure")
    ranked = with_rank(purposes.select(*columns), "exposure", descending=True)
    return decimals_to_double(
        ranked.select(
            *columns,
            share_of_total(ranked, "exposure").alias("exposure_share"),
            share_of_total(ranked, "high_risk_exposure").alias("high_risk_share"),
            F.expr("int(rank) AS exposure_rank"),
        )
    )


def rate_vs_risk(aggregates: DataFrame) -> DataFrame:
    """Compute mean interest rate, high-risk rate and exposure by loan purpose and term."""
    keys = ("loan_purpose", "term_bucket")
    measures = (
        "loan_count",
        unrounded_rate_sql("avg_interest_rate"),
        unrounded_rate_sql("high_risk_rate"),
        "exposure",
    )
    return decimals_to_double(
        roll_up(fill_nulls_with_unknown(aggregates, *keys), *keys).selectExpr(
            *keys, *measures
        )
    )


def complaints_latest_mom(monthly_counts: DataFrame) -> DataFrame:
    """Return the latest month's complaint count and its change from the previous observed month."""
    return (
        COMPLAINTS_MONTHLY.over(fact_complaints_monthly=monthly_counts)
        .orderBy(F.desc("month_start"))
        .limit(1)
    )


def complaint_concentration(product_counts: DataFrame) -> DataFrame:
    """Rank products by complaint count across all months, with their share of the total."""
    products = product_counts.groupBy("product").agg(
        F.sum("complaints_count").alias("complaints_count")
    )
    ranked = with_rank(products, "complaints_count", descending=True)
    return ranked.select(
        "product",
        "complaints_count",
        share_of_total(ranked, "complaints_count").alias("complaint_share"),
        F.expr("int(rank) AS product_rank"),
    )


def complaint_intensity(product_counts: DataFrame) -> DataFrame:
    """Compute each product's share of the monthly complaint total."""
    product_counts = materialize(product_counts)
    totals = product_counts.groupBy("month_start").agg(
        F.sum("complaints_count").alias("month_total")
    )
    with_totals = join_monthly(product_counts, totals)
    return with_totals.withColumn(
        "month_share", ratio("complaints_count", "month_total")
    )


def complaint_trend(monthly_counts: DataFrame, months: int = 12) -> DataFrame:
    """Add a trailing mean to monthly complaint counts. Missing months are skipped, not treated as 0."""
    trailing_window = Window.orderBy(month_index("month_start")).rangeBetween(
        1 - months, 0
    )
    return monthly_counts.withColumns(
        {
            "window_months": F.count("*").over(trailing_window).cast("int"),
            "trailing_mean": F.avg("complaints_count").over(trailing_window),
        }
    )


def key_findings(
    extracts: Mapping[str, DataFrame], correlations: DataFrame
) -> DataFrame:
    """Combine key metrics from the named dashboard datasets into rows of ``finding``, ``item`` and ``value``."""
    kpis = extracts["executive_kpis"]
    purposes = extracts["product_concentration"]
    findings = {
        "portfolio": kpis.unpivot([], kpis.columns, "item", "value"),
        "purpose_exposure": purposes.select("loan_purpose", "exposure_share"),
        "purpose_high_risk": purposes.select("loan_purpose", "high_risk_share"),
        "complaint_product": extracts["complaint_concentration"].select(
            "product", "complaint_share"
        ),
        "complaint_growth": extracts["complaints_latest_mom"].selectExpr(
            "string(month_start)", "mom_growth_rate"
        ),
        "risk_driver": correlations.drop("n_loans"),
    }
    return union_all(
        df.select(F.lit(name), "*").toDF("finding", "item", "value")
        for name, df in findings.items()
    )
