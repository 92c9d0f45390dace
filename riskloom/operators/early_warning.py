"""Comparisons of complaints with lending risk, to evaluate them as a leading indicator of credit stress."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import month_index
from riskloom.functions.numbers import correlation
from riskloom.operators.complaints import (
    count_by_month_and_product,
    counted_complaints,
    build_product_month_fact,
    with_month_received,
)
from riskloom.operators.conform import drop_undated, fill_nulls_with_unknown
from riskloom.operators.joins import lookup_join
from riskloom.operators.measures import roll_up, unrounded_rate_sql
from riskloom.operators.ranking import with_rank

SPIKE_FACTOR = 1.5
BASELINE_MONTHS = 6
SPIKE_ATTRIBUTES = ("company", "issue", "sub_product", "state")


def with_spikes(
    product_counts: DataFrame,
    factor: float = SPIKE_FACTOR,
    months: int = BASELINE_MONTHS,
) -> DataFrame:
    """Add each product's ``baseline`` (its mean count over the preceding months) and an ``is_spike`` flag.

    Missing months are skipped, not treated as 0. The comparison uses exact decimal arithmetic.
    """
    return _with_rolling_baseline(product_counts, factor, months).drop(
        "earlier", "n_earlier"
    )


def spike_drivers(complaints: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Break down each spike's excess over its baseline by the values of each column in ``SPIKE_ATTRIBUTES``."""
    spikes = _with_rolling_baseline(
        build_product_month_fact(count_by_month_and_product(complaints)),
        factor,
        BASELINE_MONTHS,
    ).filter("is_spike")
    spike_sql = "struct(month_start AS month, n_earlier, complaints_count * n_earlier - earlier AS excess) AS spike"
    spike_lookup = (
        spikes.selectExpr(
            "product", spike_sql, f"explode(sequence(0, {BASELINE_MONTHS})) AS age"
        )
        .groupBy("product", F.expr("add_months(spike.month, -age) AS month_start"))
        .agg(F.collect_list("spike").alias("spikes"))
    )
    reportable = fill_nulls_with_unknown(
        with_month_received(counted_complaints(complaints, "product")),
        *SPIKE_ATTRIBUTES,
    )
    unpivoted = reportable.unpivot(
        ["month_start", "product"], list(SPIKE_ATTRIBUTES), "attribute_name", "label"
    )
    label_counts = (
        lookup_join(
            unpivoted.groupBy(*unpivoted.columns).count(),
            spike_lookup,
            ["product", "month_start"],
            "inner",
        )
        .withColumn("spike", F.explode("spikes"))
        .groupBy("spike", "product", "attribute_name", "label")
        .agg(
            F.expr("sum(IF(month_start = spike.month, count, 0)) AS complaints_count"),
            F.expr("sum(IF(month_start = spike.month, 0, count)) AS earlier"),
        )
        .selectExpr(
            "*",
            "spike.month AS month_start",
            "complaints_count * spike.n_earlier - earlier AS excess",
        )
    )
    keys = ("month_start", "product", "attribute_name")
    return with_rank(label_counts, "excess", descending=True, within=keys).selectExpr(
        *keys,
        "label",
        "complaints_count",
        "earlier / spike.n_earlier AS baseline",
        "excess / spike.excess AS excess_share",
        "int(rank) AS driver_rank",
    )


def _with_rolling_baseline(
    product_counts: DataFrame, factor: float, months: int
) -> DataFrame:
    window = (
        Window.partitionBy("product")
        .orderBy(month_index("month_start"))
        .rangeBetween(-months, -1)
    )
    baseline_columns = {
        "earlier": F.sum("complaints_count").over(window),
        "n_earlier": F.count("*").over(window),
    }
    return product_counts.withColumns(baseline_columns).selectExpr(
        "*",
        "try_divide(earlier, n_earlier) AS baseline",
        f"(complaints_count * n_earlier > {factor}BD * earlier) IS TRUE AS is_spike",
    )


def spike_alerts(product_counts: DataFrame) -> DataFrame:
    """Return the months and products with a complaint spike, and their ``excess`` over the baseline."""
    spikes = with_spikes(product_counts).filter("is_spike").drop("is_spike")
    return spikes.withColumn("excess", F.expr("complaints_count - baseline"))


def clean_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Deduplicate the mappings between complaint products and loan purposes, dropping rows with nulls."""
    return crosswalk.select("product", "loan_purpose").dropna().distinct()


def aggregate_loans_by_product(
    aggregates: DataFrame, crosswalk: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate the loans mapped to each complaint product. Loans are pre-aggregated before the join."""
    mapped = roll_up(aggregates, "loan_purpose", *keys).join(
        clean_crosswalk(crosswalk), "loan_purpose"
    )
    return roll_up(mapped, "product", *keys)


def spikes_vs_risk(
    product_counts: DataFrame,
    aggregates: DataFrame,
    crosswalk: DataFrame,
    factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Join each product's monthly spike flags to the overall high-risk rate of its mapped loans."""
    spikes = with_spikes(product_counts, factor)
    return spikes.join(
        aggregate_loans_by_product(aggregates, crosswalk), "product", "left"
    ).selectExpr(
        *spikes.columns,
        "coalesce(loan_count, 0) AS mapped_loans",
        unrounded_rate_sql("high_risk_rate"),
    )


def lead_lag_correlations(
    product_counts: DataFrame,
    aggregates: DataFrame,
    crosswalk: DataFrame,
    max_lag: int = 6,
) -> DataFrame:
    """Correlate a product's monthly complaints with the high-risk rate of mapped loans issued later."""
    rates = aggregate_loans_by_product(aggregates, crosswalk, "month_start").selectExpr(
        "product", "month_start", unrounded_rate_sql("high_risk_rate")
    )
    return (
        product_counts.withColumn(
            "lag_months", F.expr(f"explode(sequence(0, {max_lag}))")
        )
        .withColumn("month_start", F.expr("add_months(month_start, lag_months)"))
        .join(rates, ["product", "month_start"], "left")
        .groupBy("product", "lag_months")
        .agg(
            F.count("high_risk_rate").alias("n_months"),
            correlation("complaints_count", "high_risk_rate").alias("correlation"),
        )
    )


def state_scorecard(aggregates: DataFrame, complaints: DataFrame) -> DataFrame:
    """Summarise lending risk and complaint volume by state and year."""
    dated_aggregates = fill_nulls_with_unknown(
        drop_undated(aggregates, "month_start"), "state"
    )
    loan_totals = roll_up(
        dated_aggregates, "state", F.year("month_start").alias("year")
    )
    complaint_totals = (
        fill_nulls_with_unknown(counted_complaints(complaints), "state")
        .groupBy("state", F.year("date_received").alias("year"))
        .agg(F.count("*").alias("n_complaints"))
    )
    return loan_totals.join(complaint_totals, ["state", "year"], "full").selectExpr(
        "state",
        "year",
        "coalesce(loan_count, 0) AS loan_count",
        "double(exposure) AS exposure",
        unrounded_rate_sql("high_risk_rate"),
        "coalesce(n_complaints, 0) AS complaints_count",
        "1000 * coalesce(n_complaints, 0) / loan_count AS complaints_per_1000_loans",
    )
