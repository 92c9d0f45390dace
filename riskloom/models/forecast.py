"""Monthly complaint forecasts by product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.early_warning import SPIKE_FACTOR
from riskloom.runtime.scratch import materialize


def forecast_complaints(
    complaints_by_product: DataFrame,
    horizon: int = 3,
    held_out: int = 3,
    history_months: int = 12,
    half_life: float = 12.0,
) -> DataFrame:
    """Forecast ``horizon`` months from the preceding months, with actual counts where available.

    A product's forecast is its exponentially weighted daily complaint rate times the days in the target
    month. Rates are capped at ``SPIKE_FACTOR`` times the product's median, so one-off events do not carry over.

    Args:
        held_out: Number of complete months to hold out from training and forecast instead. With 0 the
            forecast starts at the latest month, which is always treated as incomplete.
        half_life: Half-life of the exponential weights, in months.
    """
    complaints_by_product = materialize(complaints_by_product)
    first_target = F.add_months(
        complaints_by_product.agg(F.max("month_start")).scalar(), -held_out
    )
    daily_levels = (
        complaints_by_product.withColumn("first_target", first_target)
        .withColumn("age", F.expr("months_between(first_target, month_start)"))
        .filter(f"age BETWEEN 1 AND {history_months}")
        .selectExpr(
            "product",
            "first_target",
            f"pow(0.5, age / {half_life}) AS weight",
            "complaints_count / day(last_day(month_start)) AS daily",
        )
        .withColumn("usual", F.median("daily").over(Window.partitionBy("product")))
        .groupBy("product", "first_target")
        .agg(
            F.expr(
                f"sum(weight * least(daily, {SPIKE_FACTOR} * usual)) / sum(weight) AS daily_level"
            )
        )
    )
    target_months = daily_levels.selectExpr(
        "*", f"explode(sequence(0, {horizon - 1})) AS ahead"
    ).withColumn("month_start", F.expr("add_months(first_target, ahead)"))
    return target_months.join(
        complaints_by_product, ["product", "month_start"], "left"
    ).selectExpr(
        "product",
        "month_start",
        "complaints_count AS actual_count",
        "daily_level * day(last_day(month_start)) AS forecast_count",
    )
