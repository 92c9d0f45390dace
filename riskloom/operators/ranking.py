"""Scalable ranking, running totals and share-of-total calculations."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import ratio
from riskloom.operators.joins import lookup_join, null_safe_join
from riskloom.runtime.limits import MAX_RANKED_ROWS_PER_TASK
from riskloom.runtime.scratch import materialize


def with_rank(
    df: DataFrame,
    order_by: str,
    *,
    descending: bool = False,
    within: Sequence[str] = (),
    cumulate: bool = False,
) -> DataFrame:
    """Add a one-based ``rank`` on the ``order_by`` column, nulls last. Ties share a rank and leave gaps.

    The table is counted first. Small tables are ranked with a single window; large tables are
    range-partitioned and ranked in parallel.

    Args:
        within: Columns to partition the ranking by.
        cumulate: Also add ``running_total``, the sum of ``order_by`` through the current rank, including ties.
    """
    df = materialize(df)
    sort_order = (
        F.desc_nulls_last(order_by) if descending else F.asc_nulls_last(order_by)
    )
    amount = F.col(order_by) if cumulate else F.lit(0)
    num_partitions = math.ceil(
        df.count() / MAX_RANKED_ROWS_PER_TASK.of(df.sparkSession)
    )
    if num_partitions <= 1:
        window = Window.partitionBy(*within).orderBy(sort_order)
        ranked = df.withColumns(
            {
                "rank": F.rank().over(window).cast("bigint"),
                "running_total": F.sum(amount).over(window),
            }
        )
    else:
        value_counts = df.groupBy(*within, order_by).agg(
            F.count("*").alias("_rows"), F.sum(amount).alias("_amount")
        )
        ranked_values = _rank_distinct_values(
            value_counts, within, sort_order, num_partitions
        )
        join_keys = [*within, order_by]
        ranked = lookup_join(
            df, ranked_values.select(*join_keys, "rank", "running_total"), join_keys
        )
    return ranked if cumulate else ranked.drop("running_total")


def _rank_distinct_values(
    value_counts: DataFrame,
    within: Sequence[str],
    sort_order: Column,
    num_partitions: int,
) -> DataFrame:
    """Rank distinct values within each range partition, then add offsets from the preceding partitions.

    The checkpoint fixes the sampled range boundaries, so both steps see the same partitions.
    """
    value_counts = materialize(
        value_counts.repartitionByRange(num_partitions, *within, sort_order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*within, "_range"]
    offset_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = value_counts.groupBy(*keys).agg(
        F.zeroifnull(F.sum(F.sum("_rows")).over(offset_window)).alias("_rows_before"),
        F.zeroifnull(F.sum(F.sum("_amount")).over(offset_window)).alias(
            "_amount_before"
        ),
    )
    running_window = Window.partitionBy(*keys).orderBy(sort_order)
    return null_safe_join(value_counts, offsets, keys, "inner").withColumns(
        {
            "rank": F.col("_rows_before")
            + F.sum("_rows").over(running_window)
            - F.col("_rows")
            + 1,
            "running_total": F.col("_amount_before")
            + F.zeroifnull(F.sum("_amount").over(running_window)),
        }
    )


def share_of_total(df: DataFrame, column: str) -> Column:
    """Divide each value by the column's sum in ``df``, returning null if the sum is 0."""
    return ratio(column, df.agg(F.sum(column)).scalar())
