"""Risk measures shared by all loan reports.

Every measure derives from *additive measures*, which can be re-aggregated at any coarser grain.
Reports can therefore roll up from one another without averaging rounded rates.

Measures are defined as SQL strings so that DataFrame operators and catalog views share the same definitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import fixed_point_sql, rounded_ratio_sql
from riskloom.star_schema import DECIMAL_PRECISION_SCALE

# Represent amounts and rates as fixed-point integers at warehouse precision. Integer sums are
# exact and several times faster than decimal sums.
FIXED_POINT_EXPRS = (
    f"{fixed_point_sql('loan_amount', *DECIMAL_PRECISION_SCALE['loan_amount'])} AS amount_cents",
    f"{fixed_point_sql('interest_rate', *DECIMAL_PRECISION_SCALE['interest_rate'])} AS rate_thousandths",
)

# Per-loan contribution to each exposure measure, in cents. The sum is null if all inputs are null.
_EXPOSURE_MEASURES = {
    "exposure": "amount_cents",
    "high_risk_exposure": "IF(high_risk_flag = 1, amount_cents, 0)",
    "flagged_exposure": "IF(behavioral_risk_flag = 1, amount_cents, 0)",
}

# Sum millions of cents and the remainder separately to avoid 64-bit overflow, even with trillions of loans.
_MILLION = 1_000_000

# Per-loan contribution to each additive measure.
_ADDITIVE_MEASURES = {
    "loan_count": "1",
    "high_risk_loans": "high_risk_flag",
    "flagged_loans": "behavioral_risk_flag",
    "rated_loans": "IF(rate_thousandths IS NULL, 0, 1)",
    "rate_units": "rate_thousandths",
    **{
        f"{name}_millions": f"{cents_sql} DIV {_MILLION}"
        for name, cents_sql in _EXPOSURE_MEASURES.items()
    },
    **{
        f"{name}_rest": f"{cents_sql} % {_MILLION}"
        for name, cents_sql in _EXPOSURE_MEASURES.items()
    },
}
ADDITIVE_MEASURE_EXPRS = tuple(
    f"{expr} AS {name}" for name, expr in _ADDITIVE_MEASURES.items()
)

# Per-group sums of the additive measures, plus decimal exposure and rate totals. Spark prunes unused aggregates.
SUM_EXPRS = (
    *(f"sum({name}) AS {name}" for name in _ADDITIVE_MEASURES),
    *(
        f"(sum({name}_millions) * {_MILLION}BD + sum({name}_rest)) * 0.01 AS {name}"
        for name in _EXPOSURE_MEASURES
    ),
    "sum(rate_units) * 0.001 AS rate_sum",
)

# Rates rounded to the precision used in the reporting views. Shares are fractions from 0 to 1.
ROUNDED_RATES = {
    "avg_interest_rate": rounded_ratio_sql("rate_sum", "rated_loans", 3),
    "high_risk_rate": rounded_ratio_sql("high_risk_loans", "loan_count", 4),
    "behavioral_risk_rate": rounded_ratio_sql("flagged_loans", "loan_count", 4),
    "high_risk_exposure_pct": rounded_ratio_sql("high_risk_exposure", "exposure", 4),
}

UNROUNDED_RATES = {
    "avg_interest_rate": "try_divide(double(rate_sum), rated_loans)",
    "high_risk_rate": "try_divide(high_risk_loans, loan_count)",
    "behavioral_risk_rate": "try_divide(flagged_loans, loan_count)",
}


def with_additive_measures(loans: DataFrame) -> DataFrame:
    """Add the additive measure columns and ``month_start`` (the issue month) to cleaned loans."""
    return loans.selectExpr("*", *FIXED_POINT_EXPRS).selectExpr(
        "*", "issue_month_start AS month_start", *ADDITIVE_MEASURE_EXPRS
    )


def roll_up(measures_df: DataFrame, *group_keys: str | Column) -> DataFrame:
    """Sum the additive measures by the given grouping keys."""
    return measures_df.groupBy(*group_keys).agg(*map(F.expr, SUM_EXPRS))


def rounded_rate_sql(name: str) -> str:
    """Return the SQL select expression for a rate with exact half-up rounding."""
    return f"{ROUNDED_RATES[name]} AS {name}"


def unrounded_rate_sql(name: str) -> str:
    """Return the SQL select expression for a rate at full precision."""
    return f"{UNROUNDED_RATES[name]} AS {name}"


RISK_MEASURES = (
    "loan_count",
    "exposure",
    rounded_rate_sql("avg_interest_rate"),
    rounded_rate_sql("high_risk_rate"),
    rounded_rate_sql("behavioral_risk_rate"),
    "high_risk_exposure",
)


def aggregate_risk_measures(measures_df: DataFrame, *group_keys: str) -> DataFrame:
    """Compute the six standard risk measures by the given grouping keys."""
    return roll_up(measures_df, *group_keys).selectExpr(*group_keys, *RISK_MEASURES)
