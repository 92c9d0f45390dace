"""Jobs that analyse the loan portfolio and complaints, separately and together."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.feeds import PRODUCT_CROSSWALK
from riskloom.functions.risk import FIXED_INCOME_BANDS
from riskloom.operators import (
    complaint_analysis,
    early_warning,
    pockets,
    portfolio,
    runoff,
)
from riskloom.operators.conform import drop_undated
from riskloom.operators.loans import with_income_band
from riskloom.operators.measures import roll_up
from riskloom.operators.trends import with_month_on_month
from riskloom.plans.datasets import Datasets
from riskloom.runtime.concurrency import run_concurrently
from riskloom.sources.inputs import Source


def income_band_fixed(spark: SparkSession, source: Source) -> DataFrame:
    """Assign income bands using fixed thresholds, so bands stay comparable between loads."""
    banded = with_income_band(Datasets(spark, source).loans(), FIXED_INCOME_BANDS)
    return banded.select("row_id", "annual_income", "income_band")


def risk_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate exposure and risk for every dashboard filter combination of year, purpose, term and state."""
    return portfolio.risk_cube(Datasets(spark, source).tallies())


def high_risk_segment_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank borrower segments by high-risk exposure and compute their cumulative share."""
    return portfolio.high_risk_segment_pareto(Datasets(spark, source).banded_tallies())


def high_risk_pockets(
    spark: SparkSession, source: Source, min_lift: float = 1.5
) -> DataFrame:
    """Find frequent attribute combinations with elevated high-risk rates, as candidate underwriting rules."""
    return pockets.high_risk_pockets(Datasets(spark, source).banded_loans(), min_lift)


def scheduled_exposure_runoff(spark: SparkSession, source: Source) -> DataFrame:
    """Project the outstanding balance for past and future months, assuming all loans repay on schedule."""
    return runoff.exposure_runoff(Datasets(spark, source).loans())


def vintage_trouble_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how well risk bands and the behavioural flag predict delinquency and default, by issue year."""
    return portfolio.vintage_trouble_rates(Datasets(spark, source).loans())


def underpriced_loans(
    spark: SparkSession, source: Source, min_shortfall: float = 2.0
) -> DataFrame:
    """Find loans priced well below others of the same grade and quarter, for a pricing review."""
    return portfolio.underpriced_loans(Datasets(spark, source).loans(), min_shortfall)


def portfolio_mix_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure quarter-on-quarter drift in the mix of new loans, which can indicate underwriting changes."""
    return portfolio.mix_drift(Datasets(spark, source).loans())


def lending_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the month-on-month change in new loan counts per risk band."""
    monthly_totals = roll_up(
        Datasets(spark, source).tallies(), "month_start", "risk_band"
    )
    dated_counts = drop_undated(
        monthly_totals.select("month_start", "risk_band", "loan_count"), "month_start"
    )
    return with_month_on_month(dated_counts, "loan_count", ["risk_band"])


def complaint_spike_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each spike's excess complaints to companies, issues, sub-products and states."""
    return early_warning.spike_drivers(Datasets(spark, source).complaints())


def product_complaint_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the month-on-month change in complaints per product, to explain increases in the total."""
    by_product = Datasets(spark, source).fact_complaints_by_product_month()
    return with_month_on_month(by_product, "complaints_count", ["product"])


def risk_driver_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate high-risk status with borrower behaviour and with each macro series."""
    return portfolio.risk_correlations(Datasets(spark, source).loans_with_macro())


def macro_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the sensitivity of each loan purpose's monthly high-risk rate to each macro series."""
    datasets = Datasets(spark, source)
    return portfolio.macro_sensitivity(
        *run_concurrently(spark, datasets.tallies, datasets.macro_context)
    )


def complaint_spikes_vs_risk(
    spark: SparkSession, source: Source, factor: float = early_warning.SPIKE_FACTOR
) -> DataFrame:
    """Compare complaint spikes per product with the high-risk rate of the matching loans."""
    return early_warning.spikes_vs_risk(*_load_crosswalk_inputs(spark, source), factor)


def complaint_lead_lag(
    spark: SparkSession, source: Source, max_lag: int = 6
) -> DataFrame:
    """Correlate each product's complaints with the risk of matching loans in subsequent months."""
    return early_warning.lead_lag_correlations(
        *_load_crosswalk_inputs(spark, source), max_lag
    )


def state_stress_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compare lending risk and complaint metrics for each state and year."""
    datasets = Datasets(spark, source)
    return early_warning.state_scorecard(
        *run_concurrently(spark, datasets.tallies, datasets.complaints)
    )


def top_companies_by_product(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the companies with the most complaints for each product and year, with their share."""
    return complaint_analysis.top_companies(Datasets(spark, source).complaints(), top)


def company_complaint_surges(spark: SparkSession, source: Source) -> DataFrame:
    """Detect company-level complaint surges before they appear in monthly totals."""
    return complaint_analysis.detect_company_surges(
        Datasets(spark, source).complaints()
    )


def company_response_timeliness(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise timely responses, disputes and complaint forwarding delay in days for each company."""
    return complaint_analysis.response_timeliness(Datasets(spark, source).complaints())


def emerging_complaint_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Find issues that account for a growing share of each product's complaints."""
    return complaint_analysis.emerging_issues(Datasets(spark, source).complaints())


def repeated_complaint_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate complaint ids, which inflate the monthly counts."""
    return complaint_analysis.find_duplicate_ids(Datasets(spark, source).complaints())


def late_complaint_arrivals(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the late-arriving complaints missing from each month's initially reported count."""
    return complaint_analysis.late_arrivals(Datasets(spark, source).complaints())


def _load_crosswalk_inputs(spark: SparkSession, source: Source) -> list[DataFrame]:
    """Load complaints by product and month, additive loan measures, and the crosswalk that links them."""
    datasets = Datasets(spark, source)
    return run_concurrently(
        spark,
        datasets.fact_complaints_by_product_month,
        datasets.tallies,
        lambda: datasets.raw(PRODUCT_CROSSWALK),
    )
