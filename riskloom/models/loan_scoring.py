"""Loan-level scoring models that use only information available at origination.

Inputs are cleaned loans joined with macro values. A fitted model includes its feature expressions,
so a saved model can score new loans without further preprocessing.
"""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.feeds import MACRO_MEASURES
from riskloom.functions.sqltext import ident, literal
from riskloom.models.features import clamp, fit_model

# Encode sub-grades A1 to G5 as 1 to 35. If missing or invalid, fall back to the grade's midpoint.
_GRADE_STEP = """IF(sub_grade RLIKE '^[A-G][1-5]$',
                    5 * (ascii(sub_grade) - ascii('A')) + int(substring(sub_grade, 2, 1)),
                    5 * grade_score - 2)"""

# To avoid leakage, exclude post-origination and pricing fields: balance, status, rate and installment.
APPLICATION_FEATURES = {
    "grade_step": _GRADE_STEP,
    "grade_step_squared": f"pow({_GRADE_STEP}, 2)",
    "term_months": "try_cast(regexp_substr(term, '[0-9]{1,3}') AS INT)",
    "debt_to_income": "IF(debt_to_income BETWEEN 0 AND 100, debt_to_income, NULL)",
    "log_income": f"ln({clamp('annual_income', 10_000, 1_000_000)})",
    "log_amount": f"ln({clamp('loan_amount', 500, 500_000)})",
    "years_employed": clamp("emp_length", 0, 10),
    "rents": "int(homeownership IN ('RENT', 'rent'))",
    "behavioral_risk": "behavioral_risk_flag",
} | {measure: measure for measure in MACRO_MEASURES}

# Fallbacks for an empty training set: distress probability rises from 3% at A1 to 37% at G5, and
# the interest rate from 5.7% to 29.5%. Loans without a grade are treated as D3.
_DISTRESS_PRIOR = f"0.02 + 0.01 * coalesce({_GRADE_STEP}, 18)"
_RATE_PRIOR = f"5 + 0.7 * coalesce({_GRADE_STEP}, 18)"

# The rate model is refitted until no parameter changes by more than the tolerance. Absolute residuals
# below the floor, in percentage points, get equal weight.
_MAX_IRLS_ITERATIONS = 20
_TOLERANCE = 0.02
_ERROR_FLOOR = 0.1

_SCORE_DECIMALS = 5


def fit_distress_model(train_df: DataFrame) -> PipelineModel:
    """Fit a lightly regularised logistic regression on the binary label ``troubled``."""
    regression = GeneralizedLinearRegression(
        family="binomial", labelCol="troubled", regParam=1e-3, tol=1e-3
    )
    return fit_model(
        train_df, APPLICATION_FEATURES, ["troubled"], regression.fit, _DISTRESS_PRIOR
    )


def score_distress(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """Add each loan's ``trouble_probability``."""
    return model.transform(loans).selectExpr(
        *map(ident, loans.columns), "prediction AS trouble_probability"
    )


def compute_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and a grade-only baseline, counting ties as half.

    Scores are rounded to five decimals, so at most 100,001 distinct values are sorted per method.
    """
    scores_sql = f"""stack(2, 'model', round(trouble_probability, {_SCORE_DECIMALS}),
                          'grade_alone', double(coalesce(grade_score, 4))) AS (method, score)"""
    return (
        scored_df.selectExpr("troubled", scores_sql)
        .groupBy("method", "score")
        .agg(
            F.expr("count_if(troubled = 1) AS bad"),
            F.expr("count_if(troubled = 0) AS good"),
        )
        .selectExpr(
            "*",
            "sum(good) OVER (PARTITION BY method ORDER BY score) - good / 2 AS good_below",
        )
        .groupBy("method")
        .agg(
            F.expr("sum(bad + good) AS labelled_loans"),
            F.expr("sum(bad) AS troubled_loans"),
            F.expr(
                "try_divide(sum(bad * good_below), double(sum(bad)) * sum(good)) AS roc_area"
            ),
        )
    )


def fit_rate_model(train_df: DataFrame) -> PipelineModel:
    """Fit a least absolute deviations regression of ``interest_rate`` by iteratively reweighted least squares.

    Unlike ordinary least squares, this is robust to mistyped rates and to a block of loans at one fixed rate.
    """
    regression = GeneralizedLinearRegression(
        labelCol="interest_rate", weightCol="weight", regParam=1e-6
    )
    weight = F.expr(
        f"1 / greatest(abs(interest_rate - prediction), {literal(_ERROR_FLOOR)})"
    )

    def fit_irls(features_df: DataFrame) -> GeneralizedLinearRegressionModel:
        model = regression.fit(features_df.withColumn("weight", F.lit(1.0)))
        for _ in range(_MAX_IRLS_ITERATIONS):
            previous_params = np.append(model.coefficients, model.intercept)
            model = regression.fit(
                model.transform(features_df)
                .withColumn("weight", weight)
                .drop("prediction")
            )
            if (
                abs(
                    np.append(model.coefficients, model.intercept) - previous_params
                ).max()
                <= _TOLERANCE
            ):
                break
        return model

    return fit_model(
        train_df, APPLICATION_FEATURES, ["interest_rate"], fit_irls, _RATE_PRIOR
    )


def score_rate(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """Add each loan's ``predicted_rate`` and ``residual`` (actual minus predicted)."""
    rate_sql = clamp("prediction", 0, 100)
    scored_df = model.transform(loans).selectExpr(
        *map(ident, loans.columns), f"{rate_sql} AS predicted_rate"
    )
    return scored_df.withColumn("residual", F.expr("interest_rate - predicted_rate"))
