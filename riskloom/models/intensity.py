"""Expected complaint counts per state, product and month, using iterative proportional fitting.

The expected count is a series factor (one per state and product) times a month factor.
Given the month factors, the optimal series factors have a closed form, so only the month factors
are iterated. They form a short vector, while the potentially many series stay distributed.
"""

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import month_index
from riskloom.operators.complaints import counted_complaints, with_month_received
from riskloom.runtime.scratch import materialize

_SERIES_KEYS = ("state", "product")
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 2_000
_HISTORY_SIZE = 100

# Maximum change to a log factor per extrapolation, which keeps every factor finite.
_MAX_EXTRAPOLATION_STEP = 5.0


def excess_intensity(complaints: DataFrame) -> DataFrame:
    """Return the complaint count, ``expected_count`` and their ratio, ``intensity``, per state, product and month.

    Expected counts sum to the actual counts in every series and month. Unobserved cells are excluded from the fit.
    """
    counts_df = materialize(
        with_month_received(counted_complaints(complaints, *_SERIES_KEYS))
        .groupBy(*_SERIES_KEYS, "month_start")
        .agg(F.count("*").alias("complaints_count"))
        .withColumn("month", month_index("month_start"))
    )
    monthly_totals = dict(
        counts_df.groupBy("month").agg(F.sum("complaints_count")).collect()
    )
    month_factor_sql = (
        _MonthFactorSolver(counts_df, monthly_totals).fit() if monthly_totals else "1D"
    )
    series_window = Window.partitionBy(*_SERIES_KEYS)
    series_factor = F.sum("complaints_count").over(series_window) / F.sum(
        "month_factor"
    ).over(series_window)
    return (
        counts_df.withColumn("month_factor", F.expr(month_factor_sql))
        .withColumn("expected_count", series_factor * F.col("month_factor"))
        .withColumn("intensity", F.expr("complaints_count / expected_count"))
        .drop("month", "month_factor")
    )


class _MonthFactorSolver:
    """Solves for the month factors. Series covering the same months are merged, which leaves the fit unchanged."""

    def __init__(self, counts_df: DataFrame, monthly_totals: dict[int, int]) -> None:
        self._months = np.array(sorted(monthly_totals))
        self._actual = np.array(
            [monthly_totals[month] for month in self._months], dtype=float
        )
        self._series = materialize(
            counts_df.groupBy(*_SERIES_KEYS)
            .agg(
                F.expr("sort_array(collect_list(month)) AS months"),
                F.expr("sum(complaints_count) AS total"),
            )
            .groupBy("months")
            .agg(F.sum("total").alias("total"))
        )

    def fit(self) -> str:
        """Fit the month factors and return SQL that looks them up by the ``month`` column.

        Proportional updates converge slowly when series barely overlap in time, so each update is
        extrapolated from earlier ones (Anderson acceleration). If that increases the loss, the solver
        falls back to the plain update, which never increases it.
        """
        log_factors = np.log(self._actual)
        step, loss = self._evaluate(log_factors)
        history = []
        for _ in range(_MAX_ITERATIONS):
            if np.abs(step).max() < _TOLERANCE:
                return self._factor_sql(log_factors + step, "month")
            history = [*history[-_HISTORY_SIZE:], (log_factors + step, step)]
            log_factors = _extrapolate(history)
            step, new_loss = self._evaluate(log_factors)
            if not new_loss <= loss + _TOLERANCE * self._actual.sum():
                log_factors = history[-1][0]
                history = history[-1:]
                step, new_loss = self._evaluate(log_factors)
            loss = new_loss
        raise RuntimeError(
            f"The month factors did not converge in {_MAX_ITERATIONS} passes"
        )

    def _factor_sql(self, log_factors: np.ndarray, month_sql: str) -> str:
        first_month = self._months[0]
        factors = np.zeros(self._months[-1] - first_month + 1)
        factors[self._months - first_month] = np.exp(log_factors)
        return f"from_json('{json.dumps(factors.tolist())}', 'array<double>')[{month_sql} - {first_month}]"

    def _evaluate(self, log_factors: np.ndarray) -> tuple[np.ndarray, float]:
        """Compute each month's log factor update and the negative log-likelihood in one pass."""
        weight_sql = f"aggregate(months, 0D, (so_far, month) -> so_far + {self._factor_sql(log_factors, 'month')})"
        by_month = (
            self._series.withColumn("weight", F.expr(weight_sql))
            .selectExpr(
                "explode(months) AS month",
                "total / weight AS factor",
                "total * ln(weight) / size(months) AS loss",
            )
            .groupBy("month")
            .agg(F.sum("factor"), F.sum("loss"))
        )
        _, series_factors, losses = np.array(sorted(by_month.collect())).T
        return (
            np.log(self._actual / series_factors) - log_factors,
            losses.sum() - self._actual @ log_factors,
        )


def _extrapolate(history: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Return the clipped Anderson update: the combination of past iterates that minimises the residual."""
    iterates, steps = (np.array(column) for column in zip(*history))
    weights, *_ = np.linalg.lstsq(np.diff(steps, axis=0).T, steps[-1], rcond=None)
    return iterates[-1] - np.clip(
        weights @ np.diff(iterates, axis=0),
        -_MAX_EXTRAPOLATION_STEP,
        _MAX_EXTRAPOLATION_STEP,
    )
