"""Comparison of borrower behaviour and macro indicators as predictors of high risk."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from riskloom.feeds import MACRO_MEASURES
from riskloom.functions.sqltext import literal
from riskloom.operators.joins import join_monthly
from riskloom.operators.measures import roll_up, unrounded_rate_sql
from riskloom.operators.profiling import aggregate_per_column
from riskloom.runtime.scratch import materialize

FACTORS = ("behavioral_risk_flag", *MACRO_MEASURES)


def risk_factor_coefficients(
    loan_aggregates: DataFrame, macro_monthly: DataFrame
) -> DataFrame:
    """Return unregularised logistic regression coefficients for high risk, using loans with complete macro data.

    Loans with the same month and flag have identical features, so fitting each group's high-risk rate,
    weighted by loan count, gives the same optimum as a loan-level fit and needs only one scan.
    ``scaled_coefficient`` is the effect of one standard deviation, which makes factors comparable.
    """
    train_df = materialize(
        join_monthly(
            roll_up(loan_aggregates, "month_start", "behavioral_risk_flag"),
            macro_monthly,
        )
        .selectExpr(*FACTORS, "loan_count", unrounded_rate_sql("high_risk_rate"))
        .dropna()
    )
    n_loans, *means = train_df.selectExpr(
        "coalesce(sum(loan_count), 0)",
        *(f"sum(loan_count * {name}) / sum(loan_count)" for name in FACTORS),
    ).first()
    intercept, *coefficients = (
        _fit(train_df) if n_loans else [None] * (len(FACTORS) + 1)
    )

    def build_row_sql(name: str, coefficient: float | None, stddev_sql: str) -> str:
        value = f"double({literal(coefficient)})"
        return f"{literal(name)}, {n_loans}L, {value}, {value} * {stddev_sql}"

    row_exprs = [build_row_sql("intercept", intercept, "NULL")] + [
        build_row_sql(
            name,
            value,
            f"sqrt(try_divide(sum(loan_count * pow({name} - {literal(mean)}, 2)), {n_loans - 1}))",
        )
        for name, value, mean in zip(FACTORS, coefficients, means)
    ]
    return aggregate_per_column(
        train_df, row_exprs, ("driver", "n_loans", "coefficient", "scaled_coefficient")
    )


def _fit(train_df: DataFrame) -> list[float]:
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="high_risk_rate",
        weightCol="loan_count",
        maxIter=50,
        tol=1e-8,
    )
    model = regression.fit(
        VectorAssembler(inputCols=list(FACTORS), outputCol="features").transform(
            train_df
        )
    )
    return [model.intercept, *map(float, model.coefficients)]
