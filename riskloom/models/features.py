"""Helpers for fitting Spark ML estimators on features defined as SQL expressions."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from riskloom.functions.sqltext import literal
from riskloom.runtime.session import CODEGEN_SETTINGS, session_settings

logger = logging.getLogger(__name__)


def fit_model(
    train_df: DataFrame,
    features: Mapping[str, str],
    passthrough_columns: Sequence[str],
    fit_fn: Callable[[DataFrame], Model],
    prior_sql: str = "NULL",
) -> PipelineModel:
    """Fit a pipeline that includes its feature expressions and imputes nulls with training means.

    Features that are constant in training are set to 0. They carry no signal, and rounding noise
    would give them unstable coefficients that distort predictions for rows with any other value.

    Args:
        features: Mapping of feature name to SQL expression.
        passthrough_columns: Columns the estimator needs besides ``features``, such as its label.
        fit_fn: Fits the estimator. The training data is cached for the duration of the call.
        prior_sql: SQL for the fallback ``prediction`` when there are no training rows.
    """
    expressions = {
        f"feature_{name}": f"double({sql})" for name, sql in features.items()
    }
    assembler = VectorAssembler(inputCols=list(expressions), outputCol="features")
    with session_settings(train_df.sparkSession, CODEGEN_SETTINGS):
        features_df = train_df.selectExpr(
            *passthrough_columns,
            *(f"{sql} AS {name}" for name, sql in expressions.items()),
        ).persist()
        try:
            if (
                means := _non_constant_feature_means(features_df, list(expressions))
            ) is None:
                logger.warning(
                    "There are no rows to train on, so the model predicts a fixed prior"
                )
                statement = f"SELECT *, double({prior_sql}) AS prediction FROM __THIS__"
                return PipelineModel([SQLTransformer(statement=statement)])
            imputed_df = features_df.selectExpr(
                *passthrough_columns,
                *(_impute_sql(name, name, means) for name in expressions),
            )
            model = fit_fn(assembler.transform(imputed_df))
        finally:
            features_df.unpersist()
    select_list = ", ".join(
        _impute_sql(name, sql, means) for name, sql in expressions.items()
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            assembler,
            model,
        ]
    )


def _non_constant_feature_means(
    features_df: DataFrame, names: Sequence[str]
) -> dict[str, float] | None:
    aggregates = (f"IF(min({name}) < max({name}), avg({name}), NULL)" for name in names)
    n_rows, *means = features_df.selectExpr("count(*)", *aggregates).first()
    return (
        {name: mean for name, mean in zip(names, means) if mean is not None}
        if n_rows
        else None
    )


def _impute_sql(name: str, sql: str, means: Mapping[str, float]) -> str:
    return (
        f"coalesce({sql}, {literal(means[name])}) AS {name}"
        if name in means
        else f"0D AS {name}"
    )


def clamp(sql: str, low: float, high: float) -> str:
    """Return SQL that clamps a value to a range, so outliers cannot dominate a linear model. Nulls are preserved."""
    return f"CASE WHEN {sql} < {low} THEN {low} WHEN {sql} > {high} THEN {high} ELSE {sql} END"
