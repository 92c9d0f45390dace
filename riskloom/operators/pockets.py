"""Subgroup discovery across all combinations of loan attributes to find pockets of high-risk loans.

A pocket is a segment defined by fixed values for a subset of attributes. The other attributes are null in its row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.runtime.scratch import materialize

POCKET_ATTRIBUTES = (
    "homeownership",
    "verified_income",
    "income_band",
    "emp_length_bucket",
    "state",
    "loan_purpose",
    "term_bucket",
    "application_type",
    "disbursement_method",
    "behavioral_risk_flag",
)

# Minimum support: a pocket must contain at least _MIN_LOANS loans and at least 1 / _ONE_IN of all loans.
_MIN_LOANS, _ONE_IN = 30, 1_000

_MEASURE_COLUMNS = ("loan_count", "high_risk_loans", "high_risk_exposure")


def high_risk_pockets(
    loans: DataFrame, min_lift: float, attributes: Sequence[str] = POCKET_ATTRIBUTES
) -> DataFrame:
    """Return pockets that meet the minimum support and lift and are riskier than every pocket that contains them.

    Rates are compared using exact arithmetic.
    """
    base_cuboid = materialize(
        loans.groupBy(*attributes).agg(
            F.expr("count(*) AS loan_count"),
            F.expr("sum(high_risk_flag) AS high_risk_loans"),
            F.expr(
                "sum(IF(high_risk_flag = 1, loan_amount, NULL)) AS high_risk_exposure"
            ),
        )
    )
    total_count, high_risk_count = (
        value or 0
        for value in base_cuboid.agg(
            F.sum("loan_count"), F.sum("high_risk_loans")
        ).first()
    )
    frequent_pockets = _build_iceberg_cube(
        base_cuboid, attributes, max(_MIN_LOANS, -(-total_count // _ONE_IN))
    )
    meets_min_lift = f"high_risk_loans * {total_count}BD >= {min_lift}BD * {high_risk_count} * loan_count"
    high_lift_pockets = frequent_pockets.filter(
        f"high_risk_loans > 0 AND {meets_min_lift}"
    )
    return _drop_dominated_pockets(high_lift_pockets, attributes).selectExpr(
        *attributes,
        "loan_count",
        "high_risk_loans",
        "high_risk_loans / loan_count AS high_risk_rate",
        f"high_risk_loans / loan_count * try_divide({total_count}, {high_risk_count}) AS lift",
        "high_risk_exposure",
    )


def _build_iceberg_cube(
    cells: DataFrame, attributes: Sequence[str], min_support: int
) -> DataFrame:
    """Build an iceberg cube by expanding one attribute at a time and pruning after each step.

    Attribute prefixes with fewer than ``min_support`` loans are dropped. At most ``_ONE_IN`` remain for
    each set of fixed attributes, which bounds the number of broadcast hashes.
    """
    for prefix_length, name in enumerate(attributes, start=1):
        expanded_cells = cells.withColumn(
            name, F.expr(f"explode(array_distinct(array({name}, NULL)))")
        )
        cells = materialize(
            expanded_cells.groupBy(*attributes).agg(
                *(F.sum(measure).alias(measure) for measure in _MEASURE_COLUMNS)
            )
        )
        prefix_hash = F.xxhash64(
            *(
                part
                for attribute in attributes[:prefix_length]
                for part in (F.isnull(attribute), attribute)
            )
        )
        prefix_counts = cells.groupBy(prefix_hash.alias("choice")).agg(
            F.sum("loan_count").alias("size")
        )
        cells = cells.join(
            F.broadcast(prefix_counts.filter(F.col("size") >= min_support)),
            prefix_hash == F.col("choice"),
            "semi",
        )
    return cells.filter(F.col("loan_count") >= min_support)


def _drop_dominated_pockets(pockets: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Keep pockets that are riskier than all their ancestors (pockets defined by a proper subset of their values)."""
    pockets = materialize(pockets)
    attribute_mask_sql = " + ".join(
        f"IF({name} IS NULL, 0, {1 << bit_index})"
        for bit_index, name in enumerate(attributes)
    )
    ancestor_exprs = (
        f"IF(getbit(kept, {bit_index}) = 1, pocket.{name}, NULL) AS {name}"
        for bit_index, name in enumerate(attributes)
    )
    ancestors = (
        pockets.selectExpr("struct(*) AS pocket", f"{attribute_mask_sql} AS fixed")
        .selectExpr("*", "explode(sequence(1, fixed)) AS kept")
        .filter("kept & fixed = kept")
        .selectExpr("pocket", *ancestor_exprs)
    )
    is_at_least_as_risky = "high_risk_loans * 1BD * pocket.loan_count >= pocket.high_risk_loans * 1BD * loan_count"
    # Every pocket matches itself, so a non-dominated pocket has exactly one match.
    match_counts = (
        lookup_join(ancestors, pockets, attributes, "inner")
        .filter(is_at_least_as_risky)
        .groupBy("pocket")
        .count()
    )
    return match_counts.filter("count = 1").select("pocket.*")
