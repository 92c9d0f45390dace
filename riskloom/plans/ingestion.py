"""Jobs that validate and ingest delivered CSV files from a directory or a table of file contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.feeds import COMPLAINT_FILES, COMPLAINTS, LOAN_FILES, LOANS, Feed
from riskloom.operators import deliveries, inference
from riskloom.operators.loans import get_loan_month_window, with_income_band, with_macro
from riskloom.operators.macro import macro_monthly
from riskloom.operators.portfolio import band_summary
from riskloom.operators.profiling import union_profiles
from riskloom.plans.datasets import Datasets
from riskloom.plans.layers import report_macro_coverage
from riskloom.runtime.scratch import (
    materialize,
    materialize_as_table,
    resolve_output_dir,
)
from riskloom.sources.inputs import Source, read_delivered_records
from riskloom.sources.tables import save_table, write_and_read_table
from riskloom.star_schema import FACT_LOANS, FACT_MACRO_MONTHLY

_FEED_BY_DELIVERY = {LOAN_FILES: LOANS, COMPLAINT_FILES: COMPLAINTS}


def validate_raw_files(
    spark: SparkSession, source: Source, report: str | None = None
) -> DataFrame:
    """Validate each delivered file's header and record structure so that malformed data is reported.

    The saved report also lists each file's missing and unknown columns.
    """
    validation_results = {
        file_feed.name: deliveries.validate_files(
            read_delivered_records(spark, source, file_feed, feed), feed
        )
        for file_feed, feed in _FEED_BY_DELIVERY.items()
    }
    checks = write_and_read_table(
        union_profiles(validation_results),
        resolve_output_dir(spark, report),
        "file_checks",
    )
    return checks.drop("file_name", "absent_names", "unknown_names")


def infer_file_schemas(
    spark: SparkSession, source: Source, report: str | None = None
) -> DataFrame:
    """Infer the schema of each delivered file and report schema drift between deliveries.

    Includes undeclared columns, and reports the minimum, mean and maximum of numeric columns.
    """
    column_profiles = {
        file_feed.name: inference.profile_file_columns(
            read_delivered_records(spark, source, file_feed, feed)
        )
        for file_feed, feed in _FEED_BY_DELIVERY.items()
    }
    schema_report = inference.with_type_counts(
        materialize_as_table(union_profiles(column_profiles))
    )
    return write_and_read_table(
        schema_report, resolve_output_dir(spark, report), "file_schemas"
    )


def loan_book_from_files(
    spark: SparkSession,
    source: Source,
    analytics: str | None = None,
    macro: str | None = None,
) -> DataFrame:
    """Build the loan and macro fact tables for delivered loan files, and summarise the portfolio by band.

    Issue months are parsed with one format per file, while income quartiles span all files. Rejected
    records are written to ``loan_quarantine`` and missing macro percentages to ``reports``. Nothing
    is written if an input is missing or no issue month can be parsed.
    """
    observations = Datasets(spark, macro or source).observations()
    output_dir = resolve_output_dir(spark, analytics)
    records = materialize_as_table(
        deliveries.prepare_for_storage(
            _read_classified_records(spark, source, LOAN_FILES), LOANS
        )
    )
    loans = deliveries.clean_delivered_loans(
        records.filter(F.col("outcome") == deliveries.ACCEPTED)
    )
    loan_months = materialize(
        loans.groupBy("issue_month_start").agg(F.count("*").alias("loan_count"))
    )
    macro_fact = write_and_read_table(
        macro_monthly(observations, get_loan_month_window(loan_months)),
        output_dir,
        FACT_MACRO_MONTHLY.name,
    )
    loan_fact = with_macro(with_income_band(loans), macro_fact).select(
        *FACT_LOANS.columns
    )
    rejected_records = records.filter(F.col("outcome") == deliveries.REJECTED).drop(
        "outcome", *LOANS.columns
    )
    save_table(rejected_records, output_dir, "loan_quarantine")
    report_macro_coverage(macro_fact, loan_months, output_dir)
    return band_summary(write_and_read_table(loan_fact, output_dir, FACT_LOANS.name))


def ingest_loan_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest loan files with differing headers into one typed table.

    Accepted records are written to ``loan_records/outcome=accepted``. Rejected files and records are
    quarantined in the ``outcome=rejected`` partition, with the rejection reason and raw text.
    """
    return _ingest(spark, source, LOAN_FILES, output, "loan_records")


def ingest_complaint_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest complaint extracts with multi-line narratives into one typed table.

    Accepted records are written to ``complaint_records/outcome=accepted``. Rejected files and records are
    quarantined in the ``outcome=rejected`` partition, with the rejection reason and raw text.
    """
    return _ingest(spark, source, COMPLAINT_FILES, output, "complaint_records")


def issue_month_column_parse(spark: SparkSession, source: Source) -> DataFrame:
    """Parse issue months with one format per loan file and report each file's date range."""
    return deliveries.issue_months_by_file(
        deliveries.filter_accepted_records(
            _read_classified_records(spark, source, LOAN_FILES)
        )
    )


def complaint_facts_from_files(spark: SparkSession, source: Source) -> DataFrame:
    """Build both monthly complaint aggregates directly from extracts, even those without an ID or product."""
    return deliveries.complaint_facts(
        deliveries.filter_accepted_records(
            _read_classified_records(spark, source, COMPLAINT_FILES)
        )
    )


def _read_classified_records(
    spark: SparkSession, source: Source, files: Feed
) -> DataFrame:
    feed = _FEED_BY_DELIVERY[files]
    return deliveries.classify_records(
        read_delivered_records(spark, source, files, feed), feed
    )


def _ingest(
    spark: SparkSession, source: Source, files: Feed, output: str | None, name: str
) -> DataFrame:
    """Write accepted and rejected records in one pass by partitioning on outcome, and return the accepted ones."""
    records = deliveries.prepare_for_storage(
        _read_classified_records(spark, source, files), _FEED_BY_DELIVERY[files]
    )
    stored = write_and_read_table(
        records, resolve_output_dir(spark, output), name, partition_by="outcome"
    )
    return stored.filter(f"outcome = '{deliveries.ACCEPTED}'").selectExpr(
        "file_id", *_FEED_BY_DELIVERY[files].columns
    )
