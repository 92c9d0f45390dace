"""Loan portfolio analytics: concentration, performance, pricing, drift and macro sensitivity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.feeds import MACRO_MEASURES
from riskloom.functions.dates import quarter_label
from riskloom.functions.numbers import correlation, ratio
from riskloom.functions.risk import is_distressed
from riskloom.functions.sqltext import literal
from riskloom.operators.conform import (
    decimals_to_double,
    drop_undated,
    fill_nulls_with_unknown,
    where_derived,
)
from riskloom.operators.joins import join_monthly
from riskloom.operators.measures import (
    SUM_EXPRS,
    FIXED_POINT_EXPRS,
    roll_up,
    unrounded_rate_sql,
)
from riskloom.operators.quantiles import histogram_quantile, with_value_ranks
from riskloom.operators.ranking import with_rank
from riskloom.runtime.scratch import materialize
from riskloom.star_schema import DIM_BORROWER_SEGMENT

# Categorical attributes whose distributions describe the underwriting mix.
MIX_ATTRIBUTES = (
    "sub_grade",
    "loan_purpose",
    "homeownership",
    "verified_income",
    "state",
)


def risk_cube(measures_df: DataFrame) -> DataFrame:
    """Build a cube of exposure and risk measures over year, purpose, term and state.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1, respectively). Loans are
    pre-aggregated to the finest grain, so the cube expands groups rather than individual loans.
    """
    dimensions = ("issue_year", "loan_purpose", "term_bucket", "state")
    filled_df = fill_nulls_with_unknown(
        measures_df.withColumn("issue_year", F.year("month_start")), *dimensions[1:]
    )
    cube = (
        roll_up(filled_df, *dimensions)
        .cube(*dimensions)
        .agg(F.expr("int(grouping_id()) AS rolled_up"), *map(F.expr, SUM_EXPRS))
    )
    measure_exprs = (
        "loan_count",
        "exposure",
        "high_risk_exposure",
        unrounded_rate_sql("high_risk_rate"),
    )
    return decimals_to_double(cube.selectExpr("rolled_up", *dimensions, *measure_exprs))


def high_risk_segment_pareto(measures_df: DataFrame) -> DataFrame:
    """Rank borrower segments by descending high-risk exposure and compute their cumulative share."""
    keys = DIM_BORROWER_SEGMENT.attributes
    segments = (
        roll_up(
            fill_nulls_with_unknown(
                where_derived(measures_df, "high_risk_loans > 0"), *keys
            ),
            *keys,
        )
        .filter("high_risk_exposure > 0")
        .select(*keys, "high_risk_loans", "high_risk_exposure")
    )
    ranked = with_rank(segments, "high_risk_exposure", descending=True, cumulate=True)
    total_exposure = ranked.agg(F.sum("high_risk_exposure")).scalar()
    return decimals_to_double(
        ranked.select(
            *segments.columns,
            F.expr("int(rank) AS segment_rank"),
            ratio("running_total", total_exposure).alias("cumulative_share"),
        )
    )


def vintage_trouble_rates(loans: DataFrame) -> DataFrame:
    """Compute distressed loan counts, rates and balances by issue year, risk band and behavioural flag."""
    return (
        loans.withColumn("troubled", is_distressed())
        .groupBy(
            F.year("issue_month_start").alias("issue_year"),
            "risk_band",
            "behavioral_risk_flag",
        )
        .agg(
            F.expr("count(*) AS loan_count"),
            F.expr("count(troubled) AS known_loans"),
            F.expr("count_if(troubled) AS troubled_loans"),
            F.expr("try_divide(count_if(troubled), count(troubled)) AS trouble_rate"),
            F.expr("coalesce(sum(IF(troubled, balance, NULL)), 0) AS troubled_balance"),
        )
    )


def underpriced_loans(loans: DataFrame, min_shortfall: float = 2) -> DataFrame:
    """Return loans priced more than ``min_shortfall`` percentage points below the median for their grade and quarter.

    Rates have three decimal places and range from 0 to 100, so a peer group has at most 100,001 distinct
    rates. There are seven groups per calendar quarter, which bounds the broadcast size.
    """
    peer_keys = ["quarter_start", "grade_clean"]
    has_required_fields = "issue_month_start IS NOT NULL AND grade_score IS NOT NULL AND interest_rate IS NOT NULL"
    eligible_loans = where_derived(loans, has_required_fields).selectExpr(
        "row_id",
        "trunc(issue_month_start, 'quarter') AS quarter_start",
        "grade_clean",
        *FIXED_POINT_EXPRS,
    )
    histogram = eligible_loans.groupBy(*peer_keys, "rate_thousandths").agg(
        F.count("*").alias("n_loans")
    )
    peer_stats = (
        with_value_ranks(histogram, peer_keys, "rate_thousandths", "n_loans")
        .groupBy(*peer_keys)
        .agg(
            F.sum("n_loans").alias("peer_count"),
            histogram_quantile("rate_thousandths", 0.5).alias("median_thousandths"),
        )
    )
    return (
        eligible_loans.join(F.broadcast(peer_stats), peer_keys, "left")
        .select(
            "row_id",
            quarter_label("quarter_start").alias("issue_quarter"),
            "grade_clean",
            F.expr("rate_thousandths / 1000 AS interest_rate"),
            "peer_count",
            F.expr("median_thousandths / 1000 AS peer_median"),
            F.expr("(median_thousandths - rate_thousandths) / 1000 AS shortfall"),
        )
        .transform(where_derived, f"shortfall > {literal(float(min_shortfall))}")
    )


def mix_drift(
    loans: DataFrame,
    attributes: Sequence[str] = MIX_ATTRIBUTES,
    min_share: float = 1e-4,
) -> DataFrame:
    """Compute each attribute's population stability index (PSI) against the previous quarter with loans.

    The two broadcast tables have one row per attribute and calendar quarter.

    Args:
        min_share: Lower bound on a category's share. Keeps the PSI finite when a category is absent from a quarter.
    """
    counts = materialize(
        fill_nulls_with_unknown(loans, *attributes)
        .selectExpr("trunc(issue_month_start, 'quarter') AS quarter_start", *attributes)
        .unpivot("quarter_start", list(attributes), "attribute_name", "label")
        .groupBy("quarter_start", "attribute_name", "label")
        .agg(F.count("*").alias("n_loans"))
    ).filter("quarter_start IS NOT NULL")
    quarter_window = Window.partitionBy("attribute_name").orderBy("quarter_start")
    keys = ["attribute_name", "quarter_start"]
    quarterly_totals = counts.groupBy(*keys).agg(
        F.sum("n_loans").alias("loan_count"),
        F.lag("quarter_start").over(quarter_window).alias("previous"),
        F.lead("quarter_start").over(quarter_window).alias("following"),
    )
    # Emit each share twice: as the current value for its own quarter and as the baseline for the next.
    share_rows_sql = """inline(array(struct(quarter_start, share AS now, 0D AS before),
                            struct(following AS quarter_start, 0D AS now, share AS before)))"""
    psi_df = (
        counts.join(F.broadcast(quarterly_totals), keys)
        .withColumn("share", ratio("n_loans", "loan_count"))
        .selectExpr("attribute_name", "label", share_rows_sql)
        .groupBy(*keys, "label")
        .agg(
            *(
                F.greatest(F.sum(period), F.lit(min_share)).alias(period)
                for period in ("now", "before")
            )
        )
        .groupBy(*keys)
        .agg(F.expr("sum((now - before) * ln(now / before)) AS drift"))
    )
    return quarterly_totals.join(F.broadcast(psi_df), keys).select(
        "attribute_name",
        quarter_label("quarter_start").alias("issue_quarter"),
        "loan_count",
        quarter_label("previous").alias("previous_quarter"),
        F.expr("IF(previous IS NULL, NULL, drift) AS stability_index"),
    )


def band_summary(fact_loans: DataFrame) -> DataFrame:
    """Aggregate loan facts by issue month, risk band and income band, with unrounded measures and monthly macro values."""
    return fact_loans.groupBy("issue_month_start", "risk_band", "income_band").agg(
        F.count("*").alias("loan_count"),
        F.sum("behavioral_risk_flag").alias("flagged_loans"),
        F.sum("loan_amount").alias("exposure"),
        F.avg("interest_rate").alias("avg_interest_rate"),
        *(F.max(measure).alias(measure) for measure in MACRO_MEASURES),
    )


def risk_correlations(loans: DataFrame) -> DataFrame:
    """Compute the loan-level correlation of the high-risk flag with the behavioural flag and each macro measure."""
    correlation_structs = [
        F.struct(
            F.lit(driver).alias("driver"),
            F.count(driver).alias("n_loans"),
            correlation(driver, "high_risk_flag").alias("correlation"),
        )
        for driver in ("behavioral_risk_flag", *MACRO_MEASURES)
    ]
    return loans.agg(F.array(*correlation_structs).alias("correlations")).select(
        F.inline("correlations")
    )


def macro_sensitivity(measures_df: DataFrame, macro_monthly: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each loan purpose's monthly high-risk rate on each macro series."""
    monthly_totals = roll_up(
        fill_nulls_with_unknown(measures_df, "loan_purpose"),
        "loan_purpose",
        "month_start",
    )
    regression_inputs = (
        join_monthly(drop_undated(monthly_totals, "month_start"), macro_monthly)
        .selectExpr(
            "loan_purpose", "high_risk_loans / loan_count AS y", *MACRO_MEASURES
        )
        .unpivot(["loan_purpose", "y"], list(MACRO_MEASURES), "driver", "x")
    )
    return regression_inputs.groupBy("loan_purpose", "driver").agg(
        F.count("x").alias("n_months"),
        F.expr("IF(min(x) < max(x), regr_slope(y, x), NULL) AS slope"),
        F.expr("IF(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept"),
        correlation("x", "y").alias("correlation"),
    )
