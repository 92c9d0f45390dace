"""Validation and type casting of records from delivered loan and complaint files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.feeds import COMPLAINTS, Feed
from riskloom.functions.dates import (
    NAMED_MONTH,
    NUMERIC_MONTH_FORMATS,
    parse_issue_month,
)
from riskloom.functions.sqltext import literal
from riskloom.operators.complaints import (
    build_combined_facts,
    clean_complaints,
    count_by_month_and_product,
)
from riskloom.operators.conform import cast_columns, normalise_nulls, where_derived
from riskloom.operators.csv_records import Headers, with_fields
from riskloom.operators.joins import lookup_join
from riskloom.operators.loans import MAX_PARSE_FAILURE_RATE, clean_loans

# Record outcomes. A valid file without records produces a single NO_RECORDS placeholder row.
ACCEPTED = "accepted"
REJECTED = "rejected"
NO_RECORDS = "no_records"


def get_feed_headers(feed: Feed) -> Headers:
    """Map each of a feed's columns to its accepted header names."""
    return {column: feed.headers(column) for column in feed.columns}


def _is_column_missing_sql(column: str) -> str:
    return f"array_contains(layout.absent, {literal(column)})"


def _file_status_sql(feed: Feed) -> str:
    return f"""CASE WHEN layout.width IS NULL THEN 'empty'
                    WHEN layout.unclosed THEN 'unclosed_quote'
                    WHEN {_is_column_missing_sql(feed.date_column)} THEN 'missing_required'
                    ELSE 'ok' END"""


def classify_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns to each record, with its ``outcome`` and any rejection ``reason``.

    An entire file is rejected if it lacks a header or the feed's date column, or has an unclosed quote.
    A record with more fields than its header is rejected; a shorter one is padded with nulls.
    """
    reason_sql = f"coalesce(nullif({_file_status_sql(feed)}, 'ok'), IF(n_fields > layout.width, 'too_many_fields', NULL))"
    outcome_sql = f"""CASE WHEN reason IS NOT NULL THEN '{REJECTED}'
                       WHEN record IS NULL THEN '{NO_RECORDS}'
                       ELSE '{ACCEPTED}' END"""
    typed = normalise_nulls(
        cast_columns(with_fields(records, feed.columns), feed.columns), feed.columns
    )
    if feed is COMPLAINTS:
        typed = clean_complaints(typed)
    return typed.withColumn("reason", F.expr(reason_sql)).withColumn(
        "outcome", F.expr(outcome_sql)
    )


def prepare_for_storage(classified: DataFrame, feed: Feed) -> DataFrame:
    """Select the columns to store from classified records, keeping the raw text only for rejected records."""
    raw_record_sql = f"IF(outcome = '{REJECTED}', record, NULL) AS record"
    return classified.selectExpr(
        "file_id",
        "file_name",
        "position",
        *feed.columns,
        "reason",
        raw_record_sql,
        "outcome",
    )


def filter_accepted_records(classified: DataFrame) -> DataFrame:
    """Keep the accepted records from the output of :func:`classify_records`."""
    return where_derived(classified, f"outcome = '{ACCEPTED}'")


def validate_files(records: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file with its status, missing and unknown columns, and malformed record counts."""
    return (
        with_fields(records, ())
        .groupBy(
            "file_id",
            "file_name",
            F.expr(f"{_file_status_sql(feed)} AS status"),
            F.expr("layout.absent AS absent_names"),
            F.expr("layout.unknown AS unknown_names"),
        )
        .agg(
            F.expr("count(record) AS n_records"),
            F.expr("count_if(n_fields > layout.width) AS long_records"),
            F.expr("count_if(n_fields < layout.width) AS short_records"),
        )
        .selectExpr(
            "file_id",
            "file_name",
            "status",
            "size(absent_names) AS absent_columns",
            "size(unknown_names) AS unknown_columns",
            "n_records",
            "long_records",
            "short_records",
            "absent_names",
            "unknown_names",
        )
    )


def issue_months_by_file(
    loans: DataFrame, max_failure_rate: float = MAX_PARSE_FAILURE_RATE
) -> DataFrame:
    """Detect each file's issue month format and report the date range that the file covers.

    Numeric formats are tried first. If a file's parse failure rate exceeds ``max_failure_rate``,
    its whole column falls back to the ``Jan-2018`` format, even if that parses fewer values. Both
    results are aggregated in the same pass and the format is chosen afterwards.
    """

    def parse_stats_sql(name: str) -> str:
        return f"struct(count_if({name} IS NULL) AS n_unparsed, min({name}) AS min_month, max({name}) AS max_month)"

    return (
        loans.select(
            "file_id",
            parse_issue_month("issue_month", NUMERIC_MONTH_FORMATS).alias("numeric"),
            parse_issue_month("issue_month", (NAMED_MONTH,)).alias("named"),
        )
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_records"),
            *(F.expr(parse_stats_sql(n)).alias(n) for n in ("numeric", "named")),
        )
        .withColumn(
            "used_fallback",
            F.expr(f"numeric.n_unparsed > {max_failure_rate}BD * n_records"),
        )
        .withColumn("final", F.expr("IF(used_fallback, named, numeric)"))
        .select("file_id", "n_records", "used_fallback", "final.*")
    )


def clean_delivered_loans(loans: DataFrame) -> DataFrame:
    """Clean accepted loan records, using the month format that :func:`issue_months_by_file` detects per file."""
    fallback_files = (
        issue_months_by_file(loans)
        .filter("used_fallback")
        .select("file_id", "used_fallback")
    )
    cleaned = lookup_join(
        clean_loans(loans, NUMERIC_MONTH_FORMATS), fallback_files, ["file_id"]
    )
    fallback_month = F.when(
        F.col("used_fallback"), parse_issue_month("issue_month", (NAMED_MONTH,))
    )
    return cleaned.withColumn(
        "issue_month_start", fallback_month.otherwise(F.col("issue_month_start"))
    ).drop("used_fallback")


def complaint_facts(complaints: DataFrame) -> DataFrame:
    """Build both complaint facts from classified records. In a file without an id column, every record is counted."""
    counts_if = F.expr(
        f"complaint_id IS NOT NULL OR {_is_column_missing_sql('complaint_id')}"
    )
    return build_combined_facts(count_by_month_and_product(complaints, counts_if))


def complaint_file_summary(stored_records: DataFrame) -> DataFrame:
    """Return one row per complaint file with its acceptance status, row counts and date range."""
    accepted_date_sql = f"IF(outcome = '{ACCEPTED}', date_received, NULL)"
    return stored_records.groupBy("file_id").agg(
        F.expr("bool_and(reason IS NULL OR reason = 'too_many_fields') AS accepted"),
        F.expr(f"count_if(outcome = '{ACCEPTED}') AS rows_loaded"),
        F.expr("count(record) AS rows_rejected"),
        F.expr(f"min({accepted_date_sql}) AS first_received"),
        F.expr(f"max({accepted_date_sql}) AS last_received"),
    )
