"""Jobs that profile the raw inputs and run data quality checks on cleaning and loading."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.feeds import COMPLAINTS, CORE_FEEDS, LOANS
from riskloom.operators import exploration, profiling, quality
from riskloom.operators.complaints import DATE_COLUMNS
from riskloom.operators.conform import get_existing_columns
from riskloom.operators.loans import issue_month_range, require_any_valid_issue_month
from riskloom.plans.datasets import Datasets
from riskloom.runtime.concurrency import run_concurrently
from riskloom.runtime.scratch import resolve_output_dir
from riskloom.sources.inputs import Source
from riskloom.sources.tables import PARQUET, write_and_read_table

# String columns that hold dates or free text, where value counts are not meaningful.
_NON_CATEGORICAL_COLUMNS = (LOANS.date_column, *DATE_COLUMNS, "complaint_narrative")

_PREVIEW_COLUMNS = (
    "row_id",
    "issue_month",
    "loan_amount",
    "interest_rate",
    "term",
    "grade",
    "loan_status",
    "loan_purpose",
    "annual_income",
)


def explore_raw_data(
    spark: SparkSession,
    source: Source,
    report: str | None = None,
    file_format: str = PARQUET,
) -> DataFrame:
    """Profile the five raw inputs and write a feasibility report for the risk measures.

    Each input's column types and first three rows are written alongside the report.
    """
    tables = Datasets(spark, source).raw_tables()
    output_dir = resolve_output_dir(spark, report)
    feasibility_report, _, _ = run_concurrently(
        spark,
        lambda: write_and_read_table(
            exploration.feasibility_report(tables),
            output_dir,
            "feasibility",
            file_format,
        ),
        lambda: write_and_read_table(
            exploration.column_types(tables), output_dir, "column_types", file_format
        ),
        lambda: write_and_read_table(
            exploration.sample_rows_as_json(tables),
            output_dir,
            "sample_rows",
            file_format,
        ),
    )
    return feasibility_report


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the data type and null statistics for every column of the five raw inputs."""
    tables = Datasets(spark, source).raw_tables()
    return profiling.union_profiles(
        {name: profiling.column_profile(df) for name, df in tables.items()}
    )


def value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count every value of the categorical loan and complaint columns to reveal inconsistent spellings and skew."""

    def count_categorical_values(df: DataFrame) -> DataFrame:
        columns = [
            name
            for name in profiling.get_columns_of_type(df, "string")
            if name not in _NON_CATEGORICAL_COLUMNS
        ]
        return profiling.label_counts(df, columns)

    tables = Datasets(spark, source).raw_tables([LOANS, COMPLAINTS])
    counts = profiling.union_profiles(
        {name: count_categorical_values(df) for name, df in tables.items()}
    )
    return profiling.with_label_rank(counts)


def numeric_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact descriptive statistics, including quartiles, for every numeric loan column."""
    loans = Datasets(spark, source).raw(LOANS)
    return profiling.numeric_summary(
        loans, profiling.get_columns_of_type(loans, "double")
    )


def sample_rows(spark: SparkSession, source: Source, rows: int = 10) -> DataFrame:
    """Preview the first loans in file order."""
    loans = Datasets(spark, source).numbered_loans()
    return profiling.get_first_rows(
        loans.selectExpr(*get_existing_columns(loans, _PREVIEW_COLUMNS)), rows
    )


def date_column_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find the string columns that hold dates, to check that the inputs can be aligned by date."""
    tables = Datasets(spark, source).raw_tables()
    return profiling.union_profiles(
        {name: profiling.date_column_candidates(df) for name, df in tables.items()}
    )


def cleaning_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the loan values missing in the raw input and those discarded by cleaning, per delivery month."""
    return quality.cleaning_impact(Datasets(spark, source).raw(LOANS))


def macro_join_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Measure missing macro values at month and loan level to detect a misaligned join."""
    datasets = Datasets(spark, source)
    return quality.macro_coverage(datasets.fact_macro_monthly(), datasets.loan_months())


def macro_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List the issue months with missing macro values to identify observations that need backfilling."""
    datasets = Datasets(spark, source)
    return quality.macro_gaps(
        *run_concurrently(spark, datasets.macro_context, datasets.loan_months)
    )


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile raw and warehouse row counts by month, accounting for every excluded row."""
    datasets = Datasets(spark, source)
    return quality.reconcile_layers(
        *run_concurrently(spark, datasets.loans_with_macro, datasets.complaints)
    )


def dataset_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row and column counts of the five raw inputs."""
    tables = Datasets(spark, source).raw_tables()
    return profiling.union_profiles(
        {name: profiling.shape(df) for name, df in tables.items()}
    )


def top_missing_columns(
    spark: SparkSession, source: Source, top: int = 15
) -> DataFrame:
    """Return the loan columns with the most missing values."""
    return profiling.top_missing_columns(Datasets(spark, source).raw(LOANS), top)


def top_values(
    spark: SparkSession, source: Source, column: str = "loan_status", top: int = 10
) -> DataFrame:
    """Return the most frequent values of a loan column, including null."""
    return profiling.count_values(Datasets(spark, source).raw(LOANS), column, top=top)


def date_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest and latest valid dates for complaints and for each macro series."""
    feeds = [feed for feed in CORE_FEEDS if feed is not LOANS]
    tables = Datasets(spark, source).raw_tables(feeds)
    return profiling.union_profiles(
        {f.name: profiling.date_range(tables[f.name], f.date_column) for f in feeds}
    )


def loan_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest and latest loan issue months. Raises if no issue month can be parsed."""
    loans = Datasets(spark, source).loans()
    require_any_valid_issue_month(loans)
    return issue_month_range(loans)


def months_in_use(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct months across the fact tables in chronological order to reveal gaps."""
    datasets = Datasets(spark, source)
    return (
        datasets.dim_time(datasets.fact_complaints_monthly())
        .select("month_start")
        .orderBy("month_start")
    )
