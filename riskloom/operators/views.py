"""The five reporting views.

Each is defined once, as a SQL template with a ``{placeholder}`` for every fact table it reads. The same
template is run against DataFrames and published in the catalog for SQL clients.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.missing import coalesce_unknown_sql
from riskloom.operators.measures import (
    RISK_MEASURES,
    ADDITIVE_MEASURE_EXPRS,
    SUM_EXPRS,
    FIXED_POINT_EXPRS,
    rounded_rate_sql,
)
from riskloom.operators.trends import month_on_month_sql
from riskloom.star_schema import DECIMAL_PRECISION_SCALE


@dataclass(frozen=True)
class View:
    """A reporting view definition and the columns used to reconcile its totals."""

    name: str
    query: str
    count_column: str
    exposure_column: str | None = None

    def over(self, **facts: DataFrame) -> DataFrame:
        """Run the view's query against the given fact DataFrames, passed by table name."""
        spark = next(iter(facts.values())).sparkSession
        return spark.sql(self.query, **facts)


def round_to_warehouse_scale_sql(measure: str) -> str:
    """Build SQL that rounds a macro measure half-up to its decimal scale in the warehouse."""
    _, scale = DECIMAL_PRECISION_SCALE[measure]
    return f"round({measure}, {scale})"


def _monthly_totals_sql(*dimensions: str) -> str:
    keys = [
        "issue_month_start AS month_start",
        *(f"{coalesce_unknown_sql(column)} AS {column}" for column in dimensions),
    ]
    measures_sql = f"SELECT *, {', '.join(ADDITIVE_MEASURE_EXPRS)} FROM (SELECT *, {', '.join(FIXED_POINT_EXPRS)} FROM {{fact_loans}})"
    return f"SELECT {', '.join([*keys, *SUM_EXPRS])} FROM ({measures_sql}) GROUP BY ALL"


def _monthly_risk_sql(*dimensions: str) -> str:
    return f"SELECT month_start, {', '.join(dimensions + RISK_MEASURES)} FROM ({_monthly_totals_sql(*dimensions)})"


# Loans are aggregated first, so both sides of the join have one row per month.
PORTFOLIO_MONTHLY = View(
    name="vw_portfolio_monthly",
    query=f"""
        SELECT /*+ BROADCAST(macro) */
               month_start,
               year(month_start) AS year,
               month(month_start) AS month,
               loan_count,
               exposure AS total_exposure,
               high_risk_exposure,
               {rounded_rate_sql("high_risk_exposure_pct")},
               {rounded_rate_sql("avg_interest_rate")},
               {rounded_rate_sql("behavioral_risk_rate")},
               {round_to_warehouse_scale_sql("unemployment_rate")} AS unemployment_rate,
               {round_to_warehouse_scale_sql("cpi_inflation_proxy")} AS cpi_proxy,
               {round_to_warehouse_scale_sql("fed_funds_rate_avg")} AS fed_funds_rate
        FROM ({_monthly_totals_sql()})
        LEFT JOIN {{fact_macro_monthly}} AS macro USING (month_start)
    """,
    count_column="loan_count",
    exposure_column="total_exposure",
)

RISK_BY_PRODUCT = View(
    name="vw_risk_by_product",
    query=_monthly_risk_sql("loan_purpose", "term_bucket", "grade"),
    count_column="loan_count",
    exposure_column="exposure",
)

RISK_BY_SEGMENT = View(
    name="vw_risk_by_segment",
    query=_monthly_risk_sql(
        "income_band", "emp_length_bucket", "homeownership", "verified_income", "grade"
    ),
    count_column="loan_count",
    exposure_column="exposure",
)

COMPLAINTS_MONTHLY = View(
    name="vw_complaints_monthly",
    query=f"""
        SELECT month_start, complaints_count, {", ".join(month_on_month_sql("complaints_count"))}
        FROM {{fact_complaints_monthly}}
    """,
    count_column="complaints_count",
)

COMPLAINTS_PRODUCT_MONTH = View(
    name="vw_complaints_product_month",
    query=f"""
        SELECT month_start, {coalesce_unknown_sql("product")} AS product, complaints_count
        FROM {{fact_complaints_by_product_month}}
    """,
    count_column="complaints_count",
)

VIEWS = (
    PORTFOLIO_MONTHLY,
    RISK_BY_PRODUCT,
    RISK_BY_SEGMENT,
    COMPLAINTS_MONTHLY,
    COMPLAINTS_PRODUCT_MONTH,
)
