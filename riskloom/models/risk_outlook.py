"""Monthly high-risk rate predictions per loan purpose, using only data from prior months."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import month_index
from riskloom.functions.sqltext import literal
from riskloom.models.features import clamp, fit_model
from riskloom.operators.early_warning import clean_crosswalk
from riskloom.operators.joins import join_monthly
from riskloom.operators.measures import roll_up, unrounded_rate_sql
from riskloom.operators.profiling import aggregate_per_column
from riskloom.runtime.concurrency import run_concurrently
from riskloom.runtime.scratch import materialize

# Pseudo-count of loans at the portfolio rate, used to smooth rates that have little history.
_PRIOR_LOANS = 50

_BASE_FEATURES = {
    "book_momentum": "book_momentum",
    "unemployment": "unemployment",
    "unemployment_rise": clamp("unemployment_rise", -3, 3),
}
_COMPLAINT_FEATURES = {"complaint_momentum": clamp("complaint_momentum", -1, 1)}

_PREDICTIONS = {
    "with_complaints": "predicted_rate",
    "without_complaints": "rate_without_complaints",
    "history_only": "usual_rate",
}


def predict_high_risk_rates(
    loan_aggregates: DataFrame,
    complaints_by_product: DataFrame,
    crosswalk: DataFrame,
    macro_monthly: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on months before the cutoff and predict the rest, with and without complaint features.

    The model is a logistic regression with the log-odds of the purpose's historical rate as its offset.
    If there are no training months, predictions fall back to that historical rate.
    """
    features_df = materialize(
        build_monthly_features(
            loan_aggregates, complaints_by_product, crosswalk, macro_monthly
        )
    )
    train_df = features_df.filter(f"month_start < {literal(cutoff)}")
    scored_df = features_df.filter(f"month_start >= {literal(cutoff)}")
    if train_df.isEmpty():
        return scored_df.withColumns(
            {column: F.col("usual_rate") for column in _PREDICTIONS.values()}
        )
    models = run_concurrently(
        features_df.sparkSession,
        lambda: _fit(
            train_df,
            _BASE_FEATURES | _COMPLAINT_FEATURES,
            _PREDICTIONS["with_complaints"],
        ),
        lambda: _fit(train_df, _BASE_FEATURES, _PREDICTIONS["without_complaints"]),
    )
    for model in models:
        scored_df = model.transform(scored_df).select(
            *scored_df.columns, model.stages[-1].getPredictionCol()
        )
    return scored_df


def compute_prediction_errors(scored_df: DataFrame) -> DataFrame:
    """Compute each method's mean absolute error, weighted by loan count."""
    error_exprs = (
        f"{literal(method)}, sum(loan_count * abs({column} - high_risk_rate)) / sum(loan_count)"
        for method, column in _PREDICTIONS.items()
    )
    return aggregate_per_column(
        scored_df, error_exprs, ("method", "weighted_absolute_error")
    )


def build_monthly_features(
    loan_aggregates: DataFrame,
    complaints_by_product: DataFrame,
    crosswalk: DataFrame,
    macro_monthly: DataFrame,
) -> DataFrame:
    """Return the high-risk rate per purpose and month with loans, with features from prior months only."""
    monthly_loans = materialize(
        roll_up(loan_aggregates, "loan_purpose", "month_start").select(
            "loan_purpose", "month_start", "loan_count", "high_risk_loans"
        )
    ).filter("month_start IS NOT NULL")
    monthly_complaints = (
        complaints_by_product.join(clean_crosswalk(crosswalk), "product")
        .groupBy("loan_purpose", "month_start")
        .agg(F.sum("complaints_count").alias("complaints"))
    )
    lookback = _LookbackWindow("PARTITION BY loan_purpose")
    purpose_features = (
        monthly_loans.filter("loan_purpose IS NOT NULL")
        .join(monthly_complaints, ["loan_purpose", "month_start"], "full")
        .withColumn("month", month_index("month_start"))
        .selectExpr(
            "loan_purpose",
            "month_start",
            "loan_count",
            unrounded_rate_sql("high_risk_rate"),
            f"{lookback.total('high_risk_loans')} AS earlier_high_risk",
            f"{lookback.total('loan_count')} AS earlier_loans",
            f"ln(1 + {lookback.mean('complaints', 3)}) - ln(1 + {lookback.mean('complaints', 12)}) AS complaint_momentum",
        )
        .filter("loan_count > 0")
    )
    smoothed_rate_sql = f"(earlier_high_risk + {_PRIOR_LOANS} * book_rate) / (earlier_loans + {_PRIOR_LOANS})"
    return (
        join_monthly(
            purpose_features, _build_market_features(monthly_loans, macro_monthly)
        )
        .withColumn("usual_rate", F.expr(smoothed_rate_sql))
        .withColumn("usual_log_odds", F.expr("ln(usual_rate / (1 - usual_rate))"))
    )


class _LookbackWindow:
    """Builds SQL window aggregates over the calendar months strictly before a row's ``month``."""

    def __init__(self, partition_clause: str = "") -> None:
        self._partition = partition_clause

    def over(self, months: int | None = None) -> str:
        frame = f"RANGE BETWEEN {months or 'UNBOUNDED'} PRECEDING AND 1 PRECEDING"
        return f"OVER ({self._partition} ORDER BY month {frame})"

    def total(self, column: str, months: int | None = None) -> str:
        return f"coalesce(sum({column}) {self.over(months)}, 0)"

    def mean(self, column: str, months: int) -> str:
        return f"avg({column}) {self.over(months)}"


def _build_market_features(
    monthly_loans: DataFrame, macro_monthly: DataFrame
) -> DataFrame:
    """Build lagged monthly features for the portfolio high-risk rate, its momentum, and unemployment."""
    lookback = _LookbackWindow()
    portfolio = monthly_loans.groupBy("month_start").agg(
        *(F.sum(n).alias(n) for n in ("loan_count", "high_risk_loans"))
    )
    return (
        portfolio.join(macro_monthly, "month_start", "full")
        .withColumn("month", month_index("month_start"))
        .selectExpr(
            "month_start",
            f"({lookback.total('high_risk_loans')} + 1) / ({lookback.total('loan_count')} + 2) AS book_rate",
            f"{lookback.total('high_risk_loans', 3)} AS recent_high_risk",
            f"{lookback.total('loan_count', 3)} AS recent_loans",
            f"last(unemployment_rate, true) {lookback.over()} AS unemployment",
            f"{lookback.mean('unemployment_rate', 6)} AS recent_unemployment",
        )
        .selectExpr(
            "month_start",
            "book_rate",
            f"ln((recent_high_risk / book_rate + {_PRIOR_LOANS}) / (recent_loans + {_PRIOR_LOANS})) AS book_momentum",
            "unemployment",
            "unemployment - recent_unemployment AS unemployment_rise",
        )
    )


def _fit(
    train_df: DataFrame, features: Mapping[str, str], prediction_column: str
) -> PipelineModel:
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="high_risk_rate",
        weightCol="loan_count",
        offsetCol="usual_log_odds",
        predictionCol=prediction_column,
        regParam=0.005,
        tol=1e-4,
    )
    return fit_model(
        train_df,
        features,
        ["high_risk_rate", "loan_count", "usual_log_odds"],
        regression.fit,
    )
