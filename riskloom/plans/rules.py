"""Jobs that profile the effect of individual cleaning rules.

Each job lists a rule's distinct input values with their outputs and row counts. This helps catch
unexpected spellings and incorrect bucket boundaries before they reach a report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.feeds import COMPLAINTS, LOANS
from riskloom.functions.dates import parse_date
from riskloom.functions.risk import VALID_RANGES
from riskloom.operators.complaints import DATE_COLUMNS, with_month_received
from riskloom.operators.conform import fill_nulls_with_unknown, get_existing_columns
from riskloom.operators.dimensions import with_calendar_parts
from riskloom.operators.loans import nullify_out_of_range
from riskloom.operators.profiling import label_counts
from riskloom.plans.datasets import Datasets
from riskloom.sources.inputs import Source


def issue_month_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans by raw ``issue_month`` value and parsed month."""
    return _count_by_columns(
        Datasets(spark, source).loans(), "issue_month", "issue_month_start"
    )


def complaint_date_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and parsed date for each raw value in the two complaint date columns."""
    complaints = Datasets(spark, source).raw(COMPLAINTS)
    value_counts = label_counts(
        complaints, get_existing_columns(complaints, DATE_COLUMNS)
    )
    return value_counts.withColumn("parsed_date", parse_date("label"))


def months_received(spark: SparkSession, source: Source) -> DataFrame:
    """Count complaints by date received and derived month."""
    return _count_by_columns(
        with_month_received(Datasets(spark, source).complaints()),
        "date_received",
        "month_start",
    )


def issue_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans by issue month and add the calendar year, month and quarter."""
    monthly_counts = _count_by_columns(
        Datasets(spark, source).loans(), "issue_month_start"
    )
    return with_calendar_parts(monthly_counts, "issue_month_start")


def out_of_range_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count the out-of-range amounts, rates and incomes that cleaning sets to null."""
    loans = Datasets(spark, source).raw(LOANS)
    columns = get_existing_columns(loans, VALID_RANGES)
    cleaned_df = nullify_out_of_range(
        loans.selectExpr(*columns, *(f"{name} AS raw_{name}" for name in columns))
    )
    stack_args = ", ".join(
        f"'{name}', IF({name} IS NULL, raw_{name}, NULL)" for name in columns
    )
    invalid_df = cleaned_df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, raw_value)"
    ).dropna()
    return _count_by_columns(invalid_df, "column_name", "raw_value")


def grade_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans by raw and normalized grade."""
    return _count_by_columns(Datasets(spark, source).loans(), "grade", "grade_clean")


def grade_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans by normalized grade and grade score."""
    return _count_by_columns(
        Datasets(spark, source).loans(), "grade_clean", "grade_score"
    )


def risk_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans by raw grade and risk band."""
    return _count_by_columns(Datasets(spark, source).loans(), "grade", "risk_band")


def high_risk_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans by risk band and high-risk flag."""
    return _count_by_columns(
        Datasets(spark, source).loans(), "risk_band", "high_risk_flag"
    )


def behavioral_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans by credit history values and behavioural risk flag."""
    return _count_by_columns(
        Datasets(spark, source).loans(),
        "num_accounts_120d_past_due",
        "num_historical_failed_to_pay",
        "months_since_90d_late",
        "months_since_last_delinqu",
        "behavioral_risk_flag",
    )


def income_band_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum income, maximum income and row count for each income quartile band."""
    return (
        Datasets(spark, source)
        .banded_loans()
        .groupBy("income_band")
        .agg(
            F.min("annual_income").alias("lowest_income"),
            F.max("annual_income").alias("highest_income"),
            F.count("*").alias("n_rows"),
        )
    )


def employment_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans by employment length and its bucket."""
    return _count_by_columns(
        Datasets(spark, source).loans(), "emp_length", "emp_length_bucket"
    )


def term_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans by raw term and its bucket."""
    return _count_by_columns(Datasets(spark, source).loans(), "term", "term_bucket")


def purpose_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans by purpose and add the reporting label, showing which values map to ``Unknown``."""
    purpose_counts = _count_by_columns(Datasets(spark, source).loans(), "loan_purpose")
    return fill_nulls_with_unknown(
        purpose_counts.withColumn("reported_as", F.col("loan_purpose")), "reported_as"
    )


def _count_by_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("n_rows"))
