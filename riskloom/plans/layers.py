"""Jobs that build the processed and analytics layers, in full or one table at a time.

If no output location is given, a job writes to a new directory under the shared scratch directory.
Each job's result is read back from the files it wrote.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom import star_schema as star
from riskloom.feeds import COMPLAINTS, LOANS, MACRO_MEASURES
from riskloom.functions.sqltext import literal
from riskloom.operators.conform import (
    add_missing_columns,
    get_existing_columns,
    union_all,
)
from riskloom.operators.dimensions import with_dimension_key
from riskloom.operators.quality import macro_coverage, status_totals
from riskloom.plans.datasets import Datasets, StagedDatasets
from riskloom.runtime.concurrency import run_concurrently
from riskloom.runtime.scratch import resolve_output_dir
from riskloom.sources.inputs import Source
from riskloom.sources.tables import (
    CSV,
    PARQUET,
    save_table,
    write_fact_by_month,
    write_and_read_table,
)

logger = logging.getLogger(__name__)

# The date column used to compute each layer table's month range.
_MONTH_COLUMNS = {
    "loans_processed": "issue_month_start",
    "complaints_processed": "date_received",
    "macro_monthly_processed": "month_start",
} | {spec.name: spec.month_column for spec in star.TABLES}

# Processed loan columns exposed to analysts. The stored table also keeps the remaining raw columns.
_PROCESSED_LOAN_COLUMNS = (
    "row_id",
    "issue_month_start",
    *(name for name in LOANS.columns if name != LOANS.date_column),
    "grade_clean",
    "grade_score",
    "risk_band",
    "high_risk_flag",
    "behavioral_risk_flag",
    "income_band",
    "emp_length_bucket",
    "term_bucket",
    *MACRO_MEASURES,
)


def build_analytics_layers(
    spark: SparkSession,
    source: Source,
    processed: str | None = None,
    analytics: str | None = None,
    file_format: str = CSV,
    typed_copy: str | None = None,
    one_month_form: bool = False,
) -> DataFrame:
    """Build three processed and seven analytics tables from the five raw inputs.

    Nothing is written unless all inputs pass validation. A macro coverage report is saved under
    ``<analytics>/reports``. Returns each table's layer, row count, and first and last month.
    """
    datasets = StagedDatasets(spark, source, one_month_form)
    datasets.validate()
    builders = {
        "processed": {
            "loans_processed": datasets.loans_processed,
            "complaints_processed": datasets.complaints,
            "macro_monthly_processed": datasets.fact_macro_monthly,
        },
        "analytics": datasets.table_builders(),
    }
    locations = {
        "processed": resolve_output_dir(spark, processed),
        "analytics": resolve_output_dir(spark, analytics),
    }

    def build_table(layer: str, name: str) -> DataFrame:
        df = builders[layer][name]()
        if typed_copy and layer == "analytics":
            df = write_and_read_table(df, typed_copy, name)
        return _summarise_table(
            write_and_read_table(df, locations[layer], name, file_format), name, layer
        )

    *summaries, _ = run_concurrently(
        spark,
        *(
            partial(build_table, layer, name)
            for layer in builders
            for name in builders[layer]
        ),
        lambda: report_macro_coverage(
            datasets.fact_macro_monthly(),
            datasets.loan_months(),
            locations["analytics"],
        ),
    )
    return union_all(summaries)


def loans_processed(
    spark: SparkSession,
    source: Source,
    processed: str | None = None,
    file_format: str = PARQUET,
) -> DataFrame:
    """Clean loans and enrich them with issue month, risk bands, flags, borrower buckets and macro indicators."""
    loans = Datasets(spark, source).loans_processed()
    saved_df = write_and_read_table(
        loans, resolve_output_dir(spark, processed), "loans_processed", file_format
    )
    return saved_df.selectExpr(*get_existing_columns(saved_df, _PROCESSED_LOAN_COLUMNS))


def complaints_processed(
    spark: SparkSession,
    source: Source,
    processed: str | None = None,
    file_format: str = CSV,
) -> DataFrame:
    """Standardize complaint column names, parse dates and normalize nulls, preserving the narratives."""
    complaints = Datasets(spark, source).complaints()
    saved_df = write_and_read_table(
        complaints,
        resolve_output_dir(spark, processed),
        "complaints_processed",
        file_format,
    )
    return saved_df.selectExpr(*get_existing_columns(saved_df, COMPLAINTS.columns))


def fact_macro_monthly(
    spark: SparkSession,
    source: Source,
    processed: str | None = None,
    analytics: str | None = None,
    file_format: str = PARQUET,
) -> DataFrame:
    """Align unemployment, inflation and the policy rate by month over the loan date range."""
    macro_monthly = Datasets(spark, source).fact_macro_monthly()
    save_table(
        macro_monthly,
        resolve_output_dir(spark, processed),
        "macro_monthly_processed",
        file_format,
    )
    return _write_layer_table(
        macro_monthly, analytics, star.FACT_MACRO_MONTHLY, file_format
    )


def fact_loans(
    spark: SparkSession,
    source: Source,
    analytics: str | None = None,
    file_format: str = PARQUET,
) -> DataFrame:
    """Build the denormalized loan fact table used by all risk reports."""
    datasets = Datasets(spark, source)
    location = resolve_output_dir(spark, analytics)
    saved_df = _write_layer_table(
        datasets.fact_loans(), location, star.FACT_LOANS, file_format
    )
    report_macro_coverage(
        datasets.fact_macro_monthly(), datasets.loan_months(), location
    )
    return saved_df


def export_fact_loans(
    spark: SparkSession, source: Source, analytics: str | None = None
) -> DataFrame:
    """Write the loan fact table as CSV with a header, for tools that cannot read Parquet."""
    return fact_loans(spark, source, analytics, CSV)


def fact_complaints_monthly(
    spark: SparkSession,
    source: Source,
    analytics: str | None = None,
    file_format: str = PARQUET,
) -> DataFrame:
    """Count complaints by month received."""
    fact = Datasets(spark, source).fact_complaints_monthly()
    return _write_layer_table(
        fact, analytics, star.FACT_COMPLAINTS_MONTHLY, file_format
    )


def fact_complaints_by_product_month(
    spark: SparkSession,
    source: Source,
    analytics: str | None = None,
    file_format: str = PARQUET,
) -> DataFrame:
    """Count complaints by month received and product."""
    fact = Datasets(spark, source).fact_complaints_by_product_month()
    return _write_layer_table(
        fact, analytics, star.FACT_COMPLAINTS_BY_PRODUCT_MONTH, file_format
    )


def dim_time(
    spark: SparkSession,
    source: Source,
    analytics: str | None = None,
    file_format: str = PARQUET,
) -> DataFrame:
    """Build the time dimension from the distinct months in the fact tables."""
    datasets = Datasets(spark, source)
    return _write_layer_table(
        datasets.dim_time(datasets.fact_complaints_monthly()),
        analytics,
        star.DIM_TIME,
        file_format,
    )


def dim_borrower_segment(
    spark: SparkSession,
    source: Source,
    analytics: str | None = None,
    file_format: str = PARQUET,
) -> DataFrame:
    """Build the borrower segment dimension, with consecutive surrogate keys in order of first appearance."""
    dimension = Datasets(spark, source).dim_borrower_segment()
    return _write_layer_table(
        dimension, analytics, star.DIM_BORROWER_SEGMENT, file_format
    )


def dim_loan_product(
    spark: SparkSession,
    source: Source,
    analytics: str | None = None,
    file_format: str = PARQUET,
) -> DataFrame:
    """Build the loan product dimension, with consecutive surrogate keys in order of first appearance."""
    return _write_layer_table(
        Datasets(spark, source).dim_loan_product(),
        analytics,
        star.DIM_LOAN_PRODUCT,
        file_format,
    )


def fact_loans_keyed(
    spark: SparkSession,
    source: Source,
    analytics: str | None = None,
    file_format: str = PARQUET,
) -> DataFrame:
    """Write the borrower segment and product dimensions, and the loans with month, segment and product keys."""
    datasets = Datasets(spark, source)
    location = resolve_output_dir(spark, analytics)
    segments, products = run_concurrently(
        spark,
        lambda: _write_layer_table(
            datasets.dim_borrower_segment(),
            location,
            star.DIM_BORROWER_SEGMENT,
            file_format,
        ),
        lambda: _write_layer_table(
            datasets.dim_loan_product(), location, star.DIM_LOAN_PRODUCT, file_format
        ),
    )
    keyed_loans = (
        datasets.banded_loans()
        .transform(with_dimension_key, segments, star.DIM_BORROWER_SEGMENT)
        .transform(with_dimension_key, products, star.DIM_LOAN_PRODUCT)
        .selectExpr(
            "row_id",
            "issue_month_start AS month_start",
            "borrower_segment_id",
            "loan_product_id",
            "loan_amount",
        )
    )
    return write_and_read_table(keyed_loans, location, "fact_loans_keyed", file_format)


def partitioned_fact_sink(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the two large fact tables, optimized for filters on month, status, grade, purpose or product.

    Returns totals by month and status for the written loans.
    """
    datasets = Datasets(spark, source)
    location = resolve_output_dir(spark, output)
    complaints_spec = star.FACT_COMPLAINTS_BY_PRODUCT_MONTH
    loans, _ = run_concurrently(
        spark,
        lambda: write_fact_by_month(datasets.fact_loans(), location, star.FACT_LOANS),
        lambda: write_fact_by_month(
            datasets.fact_complaints_by_product_month(), location, complaints_spec
        ),
    )
    return status_totals(add_missing_columns(loans, star.FACT_LOANS.layer_types))


def report_macro_coverage(
    macro_monthly: DataFrame, loan_months: DataFrame, location: str
) -> None:
    """Log each macro column's missing percentage at month and loan grain, and save it under ``reports``.

    An entirely null column suggests a failed date alignment and is logged as a warning.
    """
    coverage = write_and_read_table(
        macro_coverage(macro_monthly, loan_months),
        f"{location}/reports",
        "macro_coverage",
    )
    for row in coverage.collect():
        level = logging.WARNING if row.n_missing == row.n_rows else logging.INFO
        logger.log(
            level,
            "%s.%s: %s%% missing",
            row.table_name,
            row.column_name,
            row.missing_pct,
        )


def _write_layer_table(
    df: DataFrame, location: str | None, spec: star.TableSpec, file_format: str
) -> DataFrame:
    return write_and_read_table(
        df, resolve_output_dir(df.sparkSession, location), spec.name, file_format
    )


def _summarise_table(df: DataFrame, name: str, layer: str) -> DataFrame:
    date_expr = _MONTH_COLUMNS[name] or "date(NULL)"
    return df.selectExpr(
        f"{literal(name)} AS table_name",
        f"{literal(layer)} AS layer",
        "count(*) AS row_count",
        f"trunc(min({date_expr}), 'month') AS first_month",
        f"trunc(max({date_expr}), 'month') AS last_month",
    )
