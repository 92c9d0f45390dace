"""Complaint cleaning and monthly aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.feeds import COMPLAINTS
from riskloom.functions.dates import month_start
from riskloom.operators.conform import (
    add_missing_columns,
    drop_undated,
    parse_dates,
    require_columns,
    where_derived,
)

DATE_COLUMNS = ("date_received", "date_sent_to_company")

# Free text and consumer details, which stay in the processed layer.
PII_COLUMNS = ("complaint_narrative", "tags", "zip_code")


def clean_complaints(complaints: DataFrame) -> DataFrame:
    """Parse the date columns of standardised complaints. Rows are not filtered or deduplicated."""
    return parse_dates(complaints, DATE_COLUMNS)


def with_month_received(complaints: DataFrame) -> DataFrame:
    """Add ``month_start``, the first day of the month in which a cleaned complaint was received."""
    require_columns(complaints, [COMPLAINTS.date_column], COMPLAINTS.name)
    return complaints.withColumn("month_start", month_start("date_received"))


def counted_complaints(complaints: DataFrame, *required_columns: str) -> DataFrame:
    """Keep complaints whose id, date received and ``required_columns`` are all non-null."""
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in (*required_columns, "date_received")
    )
    return where_derived(complaints.filter("complaint_id IS NOT NULL"), not_null_sql)


def is_countable(complaints: DataFrame) -> Column:
    """Return the predicate for rows counted in the fact tables: those with an id, or all if there is no id column."""
    return F.expr(
        "complaint_id IS NOT NULL" if "complaint_id" in complaints.columns else "true"
    )


def count_by_month(
    complaints: DataFrame, *keys: str, counts_if: Column | None = None
) -> DataFrame:
    """Count dated complaints by month and ``keys``. Groups with no countable rows appear with a count of 0."""
    count_expr = F.count_if(
        is_countable(complaints) if counts_if is None else counts_if
    )
    grouped = with_month_received(complaints).groupBy("month_start", *keys)
    return drop_undated(
        grouped.agg(count_expr.alias("complaints_count")), "month_start"
    )


def count_by_month_and_product(
    complaints: DataFrame, counts_if: Column | None = None
) -> DataFrame:
    """Count complaints by month and product, including null products. Both fact tables roll up from this."""
    return count_by_month(
        add_missing_columns(complaints, {"product": "string"}),
        "product",
        counts_if=counts_if,
    )


def build_monthly_fact(counts: DataFrame) -> DataFrame:
    """Roll up the output of :func:`count_by_month_and_product` to complaints per month."""
    return counts.groupBy("month_start").agg(
        F.sum("complaints_count").alias("complaints_count")
    )


def build_product_month_fact(counts: DataFrame) -> DataFrame:
    """Filter the output of :func:`count_by_month_and_product` to non-null products."""
    return counts.filter("product IS NOT NULL")


def build_combined_facts(counts: DataFrame) -> DataFrame:
    """Build both complaint facts in one pass over the counts, as a single table with a ``grain`` column."""
    grain_sql = "IF(grouping(product) = 1, 'month', 'product_month') AS grain"
    return (
        counts.groupingSets(
            [["month_start"], ["month_start", "product"]], "month_start", "product"
        )
        .agg(F.expr(grain_sql), F.sum("complaints_count").alias("complaints_count"))
        .select("grain", "month_start", "product", "complaints_count")
        .filter("grain = 'month' OR product IS NOT NULL")
    )
