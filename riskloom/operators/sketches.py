"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.risk import INCOME_LABELS
from riskloom.functions.sqltext import ident, literal
from riskloom.operators.conform import where_derived
from riskloom.operators.profiling import aggregate_per_column
from riskloom.operators.quantiles import QUARTILES

RATE_PERCENTILES = (10, 50, 90, 99)

# The requested error tolerance is divided by this factor when building a sketch.
_SAFETY_FACTOR = 5

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def approx_income_bands(loans: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute income quartile bands with edges accurate to ``rank_error`` and exact loan counts."""
    incomes = loans.select("annual_income").dropna()
    quartiles = incomes.approxQuantile(
        "annual_income", list(QUARTILES), rank_error / _SAFETY_FACTOR
    )
    edges = [literal(edge) for edge in quartiles or [math.inf] * len(QUARTILES)]
    cumulative_counts = [
        "0",
        *(f"count_if(annual_income <= {edge})" for edge in edges),
        "count(*)",
    ]
    agg_exprs = (
        f"{literal(label)}, {edge}, {cumulative_counts[i + 1]} - {cumulative_counts[i]}, count(*)"
        for i, (label, edge) in enumerate(
            zip(INCOME_LABELS, [*edges, "max(annual_income)"])
        )
    )
    output_columns = ("income_band", "upper_edge", "loan_count", "n_incomes")
    return aggregate_per_column(incomes, agg_exprs, output_columns).filter(
        "n_incomes > 0"
    )


def approx_rate_percentiles(loans: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Estimate interest rate percentiles by issue year and risk band, accurate to ``rank_error``."""
    probabilities = [percent / 100 for percent in RATE_PERCENTILES]
    estimates = F.percentile_approx(
        "interest_rate", probabilities, math.ceil(_SAFETY_FACTOR / rank_error)
    )
    return (
        where_derived(
            loans, "interest_rate IS NOT NULL AND issue_month_start IS NOT NULL"
        )
        .groupBy(F.year("issue_month_start").alias("issue_year"), "risk_band")
        .agg(F.count("*").alias("n_rates"), estimates.alias("estimates"))
        .selectExpr(
            "*",
            *(
                f"estimates[{i}] AS p{percent}"
                for i, percent in enumerate(RATE_PERCENTILES)
            ),
        )
        .drop("estimates")
    )


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""
    hash_columns = [f"hash_{i}" for i in range(len(df.columns))]
    hash_exprs = (
        f"IF({c} IS NULL, NULL, xxhash64({c})) AS {name}"
        for c, name in zip(map(ident, df.columns), hash_columns)
    )
    partial_sketches = (
        df.selectExpr(*hash_exprs)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            *(F.expr(f"count({name}) AS {name}_count") for name in hash_columns),
            *(
                F.expr(f"hll_sketch_agg({name}, {_HLL_PRECISION}) AS {name}_sketch")
                for name in hash_columns
            ),
        )
    )
    agg_exprs = (
        f"{literal(column)}, zeroifnull(sum({name}_count)), hll_sketch_estimate(hll_union_agg({name}_sketch))"
        for column, name in zip(df.columns, hash_columns)
    )
    profile = aggregate_per_column(
        partial_sketches, agg_exprs, ("column_name", "n_present", "estimate")
    )
    return profile.selectExpr(
        "column_name", "n_present", "least(estimate, n_present) AS distinct_estimate"
    )


def frequent_company_product_pairs(
    complaints: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the company and product pairs that account for at least ``min_share`` of complaints.

    A frequent-items sketch yields a bounded candidate set with no false negatives. Only candidates
    are counted individually, so the shuffle stays small regardless of the number of distinct pairs.
    """
    keys = ["company", "product"]
    pairs = complaints.dropna(subset=["complaint_id", *keys]).select(*keys)
    sketch = pairs.select(F.struct(*keys).alias("pair")).freqItems(
        ["pair"], min_share / 2
    )
    candidates = sketch.select(
        F.inline("pair_freqItems"), F.lit(True).alias("is_candidate")
    )
    counts = (
        pairs.join(F.broadcast(candidates), keys, "left")
        .groupBy(*(F.expr(f"IF(is_candidate, {key}, NULL) AS {key}") for key in keys))
        .agg(F.count("*").alias("count_estimate"))
    )
    return counts.selectExpr(
        "*", "sum(count_estimate) OVER () AS total_complaints"
    ).filter(
        f"company IS NOT NULL AND count_estimate >= {min_share}BD * total_complaints"
    )
