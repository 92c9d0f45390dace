"""The five reporting views, computed directly from the raw inputs without a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import views
from riskloom.operators.conform import decimals_to_double
from riskloom.plans.datasets import Datasets
from riskloom.runtime.concurrency import run_concurrently
from riskloom.sources.inputs import Source


def portfolio_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return total exposure, high-risk share and macro indicators by issue month."""
    datasets = Datasets(spark, source)
    loans, macro = run_concurrently(spark, datasets.loans, datasets.macro_context)
    return decimals_to_double(
        views.PORTFOLIO_MONTHLY.over(fact_loans=loans, fact_macro_monthly=macro)
    )


def risk_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate exposure and risk by issue month, loan purpose, term and grade."""
    return decimals_to_double(
        views.RISK_BY_PRODUCT.over(fact_loans=Datasets(spark, source).loans())
    )


def risk_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate exposure and risk by issue month, borrower segment and grade."""
    return decimals_to_double(
        views.RISK_BY_SEGMENT.over(fact_loans=Datasets(spark, source).banded_loans())
    )


def complaints_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly complaint counts with the change and growth rate since the previous observed month."""
    fact = Datasets(spark, source).fact_complaints_monthly()
    return views.COMPLAINTS_MONTHLY.over(fact_complaints_monthly=fact)


def complaints_product_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return complaint counts by month and product, with missing product labels filled in."""
    fact = Datasets(spark, source).fact_complaints_by_product_month()
    return views.COMPLAINTS_PRODUCT_MONTH.over(fact_complaints_by_product_month=fact)
