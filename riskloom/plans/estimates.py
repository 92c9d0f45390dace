"""Approximate jobs that accept a stated error to bound memory use and shuffle size on very large inputs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.feeds import COMPLAINTS, LOANS
from riskloom.operators import sketches
from riskloom.operators.profiling import union_profiles
from riskloom.plans.datasets import Datasets
from riskloom.sources.inputs import Source


def approx_income_bands(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Estimate income quartiles within ``rank_error`` and return the exact loan count per band."""
    return sketches.approx_income_bands(Datasets(spark, source).loans(), rank_error)


def approx_rate_percentiles(
    spark: SparkSession, source: Source, rank_error: float = 0.005
) -> DataFrame:
    """Estimate interest rate percentiles by year and risk band, within ``rank_error``."""
    return sketches.approx_rate_percentiles(Datasets(spark, source).loans(), rank_error)


def approx_column_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of each loan and complaint column to distinguish keys from categorical columns."""
    tables = Datasets(spark, source).raw_tables([LOANS, COMPLAINTS])
    return union_profiles(
        {name: sketches.approx_cardinality(df) for name, df in tables.items()}
    )


def approx_frequent_complaint_sources(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find the company-product pairs that account for a large share of all complaints (heavy hitters)."""
    return sketches.frequent_company_product_pairs(
        Datasets(spark, source).raw(COMPLAINTS), min_share
    )
