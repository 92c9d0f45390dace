"""Analyses of cleaned complaints by company, issue and delivery.

The data can be heavily skewed towards one company or product, so each analysis aggregates first
and applies its window functions and joins to the counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.feeds import COMPLAINTS
from riskloom.functions.dates import month_index
from riskloom.functions.numbers import ratio
from riskloom.operators.complaints import counted_complaints, with_month_received
from riskloom.operators.conform import get_existing_columns
from riskloom.operators.joins import bloom_filter
from riskloom.operators.quantiles import histogram_quantile, with_value_ranks
from riskloom.runtime.scratch import materialize


def top_companies(complaints: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top companies by complaint count per product and year, with their share of the total.

    Spark applies the top-N limit within each task before shuffling rows for the ranking.
    """
    keys = ["product", "year"]
    counts = materialize(
        counted_complaints(complaints, "product", "company")
        .groupBy("product", F.year("date_received").alias("year"), "company")
        .agg(F.count("*").alias("complaints_count"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("complaints_count").alias("total"))
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("complaints_count"), "company")
    )
    top_ranked = counts.withColumn("company_rank", rank).filter(
        f"company_rank <= {top_n}"
    )
    share = ratio("complaints_count", "total").alias("complaint_share")
    return top_ranked.join(totals, keys).select(
        *keys, "company_rank", "company", "complaints_count", share
    )


def detect_company_surges(
    complaints: DataFrame,
    prior_weeks: int = 12,
    factor: int = 3,
    min_week_count: int = 5,
) -> DataFrame:
    """Flag days when a company's trailing 7-day count exceeds ``factor`` times its prior weekly average."""
    company_window = Window.partitionBy("company").orderBy(F.unix_date("date_received"))
    is_surge = f"""week_count >= {min_week_count} AND prior_count > 0
                   AND week_count * {prior_weeks} > {factor} * prior_count"""
    return (
        counted_complaints(complaints, "company")
        .groupBy("company", "date_received")
        .agg(F.count("*").alias("day_count"))
        .withColumns(
            {
                "week_count": F.sum("day_count").over(
                    company_window.rangeBetween(-6, 0)
                ),
                "prior_count": F.zeroifnull(
                    F.sum("day_count").over(
                        company_window.rangeBetween(-6 - 7 * prior_weeks, -7)
                    )
                ),
            }
        )
        .withColumn("is_surge", F.expr(is_surge))
    )


def response_timeliness(complaints: DataFrame) -> DataFrame:
    """Compute each company's timely response rate, dispute rate, and median and p90 forwarding delay in days."""
    flag_columns = {"timely": "timely_response", "dispute": "consumer_disputed"}
    delay_sql = "IF(date_sent_to_company >= date_received, datediff(date_sent_to_company, date_received), NULL)"
    histogram = (
        counted_complaints(complaints, "company")
        .groupBy("company", F.expr(f"{delay_sql} AS delay"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.expr(f"count_if({column} = 'Yes') AS {name}_yes")
                for name, column in flag_columns.items()
            ),
            *(
                F.expr(f"count_if({column} IN ('Yes', 'No')) AS {name}_known")
                for name, column in flag_columns.items()
            ),
        )
    )
    return (
        with_value_ranks(histogram, ["company"], "delay", "n_rows")
        .groupBy("company")
        .agg(
            F.sum("n_rows").alias("complaints_count"),
            *(
                F.expr(f"try_divide(sum({name}_yes), sum({name}_known)) AS {name}_rate")
                for name in flag_columns
            ),
            histogram_quantile("delay", 0.5).alias("median_days"),
            histogram_quantile("delay", 0.9).alias("p90_days"),
        )
    )


def emerging_issues(
    complaints: DataFrame, recent_months: int = 3, earlier_months: int = 12
) -> DataFrame:
    """Compare each issue's recent share of its product's complaints with its share in the preceding period.

    The latest month is excluded because it may be incomplete.
    """
    monthly = materialize(
        counted_complaints(complaints, "product", "issue")
        .groupBy("product", "issue", month_index("date_received").alias("month"))
        .agg(F.count("*").alias("n_rows"))
    )
    issues = (
        monthly.withColumn("age", monthly.agg(F.max("month")).scalar() - F.col("month"))
        .filter(f"age BETWEEN 1 AND {recent_months + earlier_months}")
        .groupBy("product", "issue")
        .agg(
            F.expr(f"sum(IF(age <= {recent_months}, n_rows, 0)) AS recent_count"),
            F.expr(f"sum(IF(age > {recent_months}, n_rows, 0)) AS earlier_count"),
        )
    )
    totals = issues.groupBy("product").agg(
        F.sum("recent_count").alias("recent_total"),
        F.sum("earlier_count").alias("earlier_total"),
    )
    return (
        issues.join(totals, "product")
        .selectExpr(
            *issues.columns,
            "try_divide(recent_count, recent_total) AS recent_share",
            "try_divide(earlier_count, earlier_total) AS earlier_share",
        )
        .withColumn("lift", ratio("recent_share", "earlier_share"))
    )


def find_duplicate_ids(complaints: DataFrame) -> DataFrame:
    """Return duplicated complaint ids, with the number of distinct versions of each.

    Duplicates are first found from the id column alone. A Bloom filter then drops almost all other rows
    in one scan, and only the remaining narratives are hashed with SHA-256, to avoid shuffling long text.
    """
    complaints_with_id = complaints.filter("complaint_id IS NOT NULL")
    duplicate_ids = (
        complaints_with_id.groupBy("complaint_id").count().filter("count > 1")
    )
    candidates = bloom_filter(complaints_with_id, duplicate_ids, "complaint_id")
    if "complaint_narrative" in complaints.columns:
        candidates = candidates.withColumn(
            "complaint_narrative", F.sha2("complaint_narrative", 256)
        )
    versions = candidates.groupBy(
        *get_existing_columns(complaints, COMPLAINTS.columns)
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("loaded_at").alias("earliest"),
        F.max("loaded_at").alias("latest"),
    )
    id_summary = versions.groupBy("complaint_id").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_versions"),
        F.expr("date(min(earliest)) AS first_loaded"),
        F.expr("date(max(latest)) AS last_loaded"),
    )
    return id_summary.filter("n_rows > 1")


def late_arrivals(complaints: DataFrame) -> DataFrame:
    """Count each month's complaints that were loaded by month end, and by 7 and 30 days later."""
    cutoff_days = {"known_at_close": 0, "known_after_7": 7, "known_after_30": 30}
    return (
        with_month_received(counted_complaints(complaints))
        .withColumn(
            "days_late", F.expr("datediff(date(loaded_at), last_day(date_received))")
        )
        .groupBy("month_start")
        .agg(
            F.count("*").alias("complaints_count"),
            *(
                F.expr(f"count_if(days_late <= {days}) AS {name}")
                for name, days in cutoff_days.items()
            ),
        )
        .withColumn(
            "late_share",
            F.expr("(complaints_count - known_at_close) / complaints_count"),
        )
    )


def rolling_windows(week_starts: Column, weeks: int = 4) -> Column:
    """Return the distinct start dates of the windows covering any week in an array. A window starts every Monday."""
    window_starts = F.transform(
        week_starts,
        lambda start: F.array(*(F.date_sub(start, 7 * i) for i in range(weeks))),
    )
    return F.array_distinct(F.flatten(window_starts))


def current_status(updates: DataFrame) -> DataFrame:
    """Return each updated complaint's first and latest response by extraction time. Supports streaming input."""
    version = F.struct("extracted_at", "update_id", "product", "company_response")
    return (
        updates.filter("complaint_id IS NOT NULL")
        .groupBy("complaint_id")
        .agg(
            F.min(version).alias("oldest"),
            F.max(version).alias("newest"),
            F.count("*").alias("n_updates"),
        )
        .selectExpr(
            "complaint_id",
            "newest.update_id",
            "newest.product",
            "newest.company_response",
            "oldest.company_response AS first_response",
            "oldest.company_response IS DISTINCT FROM newest.company_response AS response_changed",
            "n_updates",
        )
    )
