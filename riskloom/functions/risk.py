"""Credit policy expressions: valid ranges, grades, risk flags and borrower bands."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.missing import UNKNOWN
from riskloom.functions.sqltext import ident, literal, literals


@dataclass(frozen=True)
class Bands:
    """Labelled numeric ranges in ascending order. Upper bounds are inclusive."""

    labels: tuple[str, ...]
    edges: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1 or list(self.edges) != sorted(
            self.edges
        ):
            raise ValueError("Bands need ascending edges and one more label than edges")

    def of(self, column: str) -> Column:
        """Map each value to its band label, preserving nulls."""
        value = ident(column)
        branches = " ".join(
            f"WHEN {value} <= {literal(edge)} THEN {literal(label)}"
            for edge, label in zip(self.edges, self.labels)
        )
        return F.expr(
            f"CASE {branches} WHEN {value} IS NOT NULL THEN {literal(self.labels[-1])} END"
        )


# Grades from best to worst, and the risk bands for their scores (1 to 7).
GRADES = ("A", "B", "C", "D", "E", "F", "G")
RISK_BANDS = Bands(("Low", "Medium", "High"), (2, 3))

# Bands for annual income in dollars and employment length in years.
INCOME_LABELS = ("Low", "Lower-Mid", "Upper-Mid", "High")
FIXED_INCOME_BANDS = Bands(INCOME_LABELS, (40_000, 80_000, 120_000))
EMPLOYMENT_BANDS = Bands(("0 or less", "1-2", "3-5", "6-10", "10+"), (0, 2, 5, 10))

# SQL predicate that valid values must satisfy, by column.
VALID_RANGES = {
    "loan_amount": "> 0",
    "interest_rate": "BETWEEN 0 AND 100",
    "annual_income": "> 0",
}

# Lookback window for recent delinquencies, in months.
RECENT_MONTHS = 24

# Loan statuses indicating that the borrower is behind on payments.
DISTRESSED_STATUSES = ("Late", "Default", "Charged Off")

_TRIM_PATTERN = r"\A\p{IsWhite_Space}++|\p{IsWhite_Space}++\z"


def quartile_bands(five_number_summary: Sequence[float | None]) -> Bands:
    """Build income bands from the minimum, quartiles and maximum, using the fixed bands if any two are equal."""
    if len(set(five_number_summary)) < len(five_number_summary):
        return FIXED_INCOME_BANDS
    return Bands(INCOME_LABELS, tuple(five_number_summary[1:-1]))


def valid_or_null(column: str) -> Column:
    """Replace an out-of-range amount, rate or income with null."""
    value = ident(column)
    return F.expr(f"IF({value} {VALID_RANGES[column]}, {value}, NULL)")


def normalize_grade(column: str = "grade") -> Column:
    """Trim Unicode whitespace and uppercase the grade. Grades that are already valid skip the regex."""
    grade = ident(column)
    normalized = f"upper(regexp_replace({grade}, r'{_TRIM_PATTERN}', ''))"
    return F.expr(f"IF({grade} IN ({literals(GRADES)}), {grade}, {normalized})")


def grade_score(column: str = "grade_clean") -> Column:
    """Map grades A-G to scores 1-7, and anything else to null."""
    return F.expr(
        f"nullif(find_in_set({ident(column)}, {literal(','.join(GRADES))}), 0)"
    )


def risk_band(score_column: str = "grade_score") -> Column:
    """Map a grade score to ``Low``, ``Medium`` or ``High``, and null to ``Unknown``."""
    return F.coalesce(RISK_BANDS.of(score_column), F.lit(UNKNOWN))


def high_risk_flag(score_column: str = "grade_score") -> Column:
    """Return 1 for the highest risk band, otherwise 0. An unknown grade is not high-risk."""
    return F.expr(f"IF({ident(score_column)} > {RISK_BANDS.edges[-1]}, 1Y, 0Y)")


def behavioral_risk_flag(recent_months: int = RECENT_MONTHS) -> Column:
    """Return 1 for arrears, a failure to pay or a recent delinquency, otherwise 0. Nulls never set the flag."""
    return F.expr(
        f"""IF(num_accounts_120d_past_due > 0
               OR num_historical_failed_to_pay > 0
               OR least(months_since_90d_late, months_since_last_delinqu) < {recent_months}, 1Y, 0Y)"""
    )


def term_bucket(column: str = "term") -> Column:
    """Remove the unit from the term so that ``36`` and ``36 months`` match. Whitespace is not trimmed."""
    return F.expr(f"replace({ident(column)}, ' months', '')")


def is_distressed(column: str = "loan_status") -> Column:
    """Check whether a loan is late, in default or charged off. Returns null for a null status."""
    return F.expr(f"{ident(column)} IN ({literals(DISTRESSED_STATUSES)})")
