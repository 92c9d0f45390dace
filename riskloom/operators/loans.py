"""Loan cleaning and risk feature engineering."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.feeds import LOANS
from riskloom.functions import risk
from riskloom.functions.dates import (
    ISSUE_MONTH_FORMATS,
    NAMED_MONTH,
    NUMERIC_MONTH_FORMATS,
    DateFormat,
    parse_issue_month,
)
from riskloom.operators.conform import (
    add_missing_columns,
    drop_undated,
    get_existing_columns,
    require_columns,
)
from riskloom.operators.joins import join_monthly
from riskloom.operators.quantiles import QUARTILES, exact_quantiles

# Populated only for joint applications and excluded from every layer.
JOINT_COLUMNS = (
    "annual_income_joint",
    "verification_income_joint",
    "debt_to_income_joint",
)

# Credit history at application. Always present in the processed table, as nulls if missing from the input.
CREDIT_HISTORY_COLUMNS = (
    "months_since_last_delinqu",
    "months_since_90d_late",
    "num_accounts_120d_past_due",
    "num_historical_failed_to_pay",
    "account_never_delinqu_percent",
)

# Derived features, keyed by the raw source column they require.
_FEATURES_BY_SOURCE = {
    "grade": ("grade_clean", "grade_score"),
    "annual_income": ("income_band",),
    "emp_length": ("emp_length_bucket",),
    "term": ("term_bucket",),
}

# Fall back to the month-name format if more than this fraction of issue months fail numeric parsing.
MAX_PARSE_FAILURE_RATE = 0.25

_NO_VALID_ISSUE_MONTH_MESSAGE = "No loan has a readable issue_month"


class MonthWindow(NamedTuple):
    """An inclusive range of months. Each bound is the first day of its month."""

    first: date
    last: date

    @property
    def months(self) -> int:
        return (
            12 * (self.last.year - self.first.year)
            + self.last.month
            - self.first.month
            + 1
        )


def clean_loans(
    loans: DataFrame, month_formats: Sequence[DateFormat] = ISSUE_MONTH_FORMATS
) -> DataFrame:
    """Clean standardised loans and add all row-level features.

    No rows are dropped. Missing loan columns are added as nulls, so downstream steps need no special cases.
    The transformation is a simple projection, so it also supports streaming DataFrames.
    """
    require_columns(loans, [LOANS.date_column], LOANS.name)
    conformed_loans = add_missing_columns(loans, LOANS.columns).drop(*JOINT_COLUMNS)
    return with_grade_risk(nullify_out_of_range(conformed_loans)).withColumns(
        {
            "issue_month_start": parse_issue_month("issue_month", month_formats),
            "behavioral_risk_flag": risk.behavioral_risk_flag(),
            "emp_length_bucket": risk.EMPLOYMENT_BANDS.of("emp_length"),
            "term_bucket": risk.term_bucket(),
        }
    )


def detect_month_formats(
    loans: DataFrame, max_failure_rate: float = MAX_PARSE_FAILURE_RATE
) -> Sequence[DateFormat]:
    """Detect the month formats for :func:`clean_loans`, assuming the source formats its months consistently.

    Use the numeric formats unless their parse failure rate, including nulls, exceeds ``max_failure_rate``.
    """
    parse_failed = parse_issue_month("issue_month", NUMERIC_MONTH_FORMATS).isNull()
    failure_count, total_count = loans.agg(
        F.count_if(parse_failed), F.count("*")
    ).first()
    return (
        (NAMED_MONTH,)
        if failure_count > max_failure_rate * total_count
        else NUMERIC_MONTH_FORMATS
    )


def get_unavailable_columns(loans: DataFrame) -> list[str]:
    """Return the columns and features to omit from the layers because the input cannot populate them."""
    missing_columns = [
        name
        for name in LOANS.columns
        if name not in (*loans.columns, *CREDIT_HISTORY_COLUMNS)
    ]
    return missing_columns + [
        feature
        for name in missing_columns
        for feature in _FEATURES_BY_SOURCE.get(name, ())
    ]


def nullify_out_of_range(loans: DataFrame) -> DataFrame:
    """Set non-positive amounts and incomes, and rates outside 0 to 100, to null. No rows are dropped."""
    columns_to_validate = get_existing_columns(loans, risk.VALID_RANGES)
    return loans.withColumns(
        {name: risk.valid_or_null(name) for name in columns_to_validate}
    )


def with_grade_risk(loans: DataFrame) -> DataFrame:
    """Add the normalised grade with its score, risk band and high-risk flag. The raw grade is unchanged."""
    return (
        loans.withColumn("grade_clean", risk.normalize_grade())
        .withColumn("grade_score", risk.grade_score())
        .withColumns(
            {"risk_band": risk.risk_band(), "high_risk_flag": risk.high_risk_flag()}
        )
    )


def compute_income_bands(loans: DataFrame) -> risk.Bands:
    """Compute bands from the exact quartiles of cleaned incomes, using fixed thresholds if bin edges are duplicated."""
    five_number_summary = exact_quantiles(loans, ["annual_income"], (0, *QUARTILES, 1))
    return risk.quartile_bands(five_number_summary["annual_income"])


def with_income_band(loans: DataFrame, bands: risk.Bands | None = None) -> DataFrame:
    """Add ``income_band`` using the given bands, defaulting to the income quartiles of ``loans``."""
    return loans.withColumn(
        "income_band", (bands or compute_income_bands(loans)).of("annual_income")
    )


def with_macro(loans: DataFrame, macro_monthly: DataFrame) -> DataFrame:
    """Join macro values to loans by issue month, replacing any existing columns with the same names."""
    return join_monthly(
        loans.drop(*macro_monthly.columns), macro_monthly, "issue_month_start"
    )


def issue_month_range(loans: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest issue months as ``min_month`` and ``max_month``."""
    return loans.selectExpr(
        "min(issue_month_start) AS min_month", "max(issue_month_start) AS max_month"
    )


def get_loan_month_window(loans: DataFrame) -> MonthWindow:
    """Return the range of loan issue months. Raise ``ValueError`` if no issue month is valid."""
    window = MonthWindow(*issue_month_range(loans).first())
    if window.first is None:
        raise ValueError(_NO_VALID_ISSUE_MONTH_MESSAGE)
    return window


def require_any_valid_issue_month(loans: DataFrame) -> None:
    """Raise ``ValueError`` if no issue month is valid. The scan stops at the first valid value."""
    if drop_undated(loans, "issue_month_start").isEmpty():
        raise ValueError(_NO_VALID_ISSUE_MONTH_MESSAGE)
