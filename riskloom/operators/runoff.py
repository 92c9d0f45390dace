"""Scheduled run-off of a portfolio of amortising loans with equal monthly payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.conform import where_derived

_TERM_PATTERN = (
    r"(?i)\A\p{IsWhite_Space}*+([0-9]{1,3})(?: months)?\p{IsWhite_Space}*+\z"
)


def exposure_runoff(loans: DataFrame) -> DataFrame:
    """Project originations, payments due and balances by month and risk band, assuming on-time repayment.

    Expects cleaned loans and excludes those missing an issue month, amount, rate or term in months.
    Amortisation is linear in the amount, so loans with the same terms are aggregated into one schedule.
    """
    loans_with_term = loans.withColumn(
        "payments",
        F.expr(f"try_cast(regexp_extract(term, r'{_TERM_PATTERN}', 1) AS INT)"),
    )
    has_required_fields = " AND ".join(
        f"{name} IS NOT NULL"
        for name in ("issue_month_start", "loan_amount", "interest_rate")
    )
    return (
        where_derived(loans_with_term, f"payments > 0 AND {has_required_fields}")
        .groupBy(
            "issue_month_start",
            "risk_band",
            "payments",
            F.expr("interest_rate / 1200 AS monthly_rate"),
        )
        .agg(F.count("*").alias("n_loans"), F.sum("loan_amount").alias("amount"))
        .selectExpr("*", "explode(sequence(0, payments)) AS paid")
        .selectExpr(
            "*",
            f"{_remaining_principal_sql('paid - 1')} AS before",
            f"{_remaining_principal_sql('paid')} AS after",
        )
        .groupBy(
            F.expr("add_months(issue_month_start, paid) AS month_start"), "risk_band"
        )
        .agg(
            F.expr("sum(IF(paid < payments, n_loans, 0)) AS open_loans"),
            F.expr("sum(IF(paid = 0, amount, 0)) AS originated"),
            F.expr("sum(IF(paid = 0, 0, before - after)) AS principal_due"),
            F.expr("sum(IF(paid = 0, 0, before * monthly_rate)) AS interest_due"),
            F.expr("sum(after) AS outstanding"),
        )
    )


def _remaining_principal_sql(payments_made: str) -> str:
    """Build SQL for the balance as the present value of remaining payments, numerically stable at low rates."""
    remaining_payments = f"(payments - ({payments_made}))"
    log_discount = "-log1p(monthly_rate)"
    balance_factor = f"expm1({remaining_payments} * {log_discount}) / expm1(payments * {log_discount})"
    return f"amount * IF(monthly_rate = 0, {remaining_payments} / payments, {balance_factor})"
