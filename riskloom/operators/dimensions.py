"""Star schema dimension builders and surrogate key lookups for loans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import quarter_label
from riskloom.operators.conform import drop_undated, get_existing_columns, union_all
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import with_rank
from riskloom.runtime.scratch import materialize
from riskloom.star_schema import TableSpec


def union_distinct_months(*month_dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null months across single-column DataFrames. Gaps are not filled."""
    return drop_undated(
        union_all(df.toDF("month_start") for df in month_dfs).distinct(), "month_start"
    )


def with_calendar_parts(df: DataFrame, column: str = "month_start") -> DataFrame:
    """Add the ``year``, ``month`` and ``quarter`` of a date column."""
    return df.withColumns(
        {
            "year": F.year(column),
            "month": F.month(column),
            "quarter": quarter_label(column),
        }
    )


def distinct_attributes(loans: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return each distinct combination of the available attributes, with its ``loan_count`` and ``first_row_id``."""
    grouped = loans.groupBy(*get_existing_columns(loans, attributes))
    return grouped.agg(
        F.count("*").alias("loan_count"), F.min("row_id").alias("first_row_id")
    )


def with_surrogate_key(members: DataFrame, key: str, after: int = 0) -> DataFrame:
    """Assign surrogate keys to :func:`distinct_attributes` rows by first appearance, starting at ``after`` + 1."""
    ranked = with_rank(members, "first_row_id")
    return ranked.withColumn(key, F.expr(f"int(rank + {after})")).drop(
        "rank", "first_row_id"
    )


def distinct_attribute_sets(
    loans: DataFrame, *attribute_sets: Sequence[str]
) -> list[DataFrame]:
    """Compute :func:`distinct_attributes` for several attribute sets in a single scan."""
    column_sets = [
        get_existing_columns(loans, attributes) for attributes in attribute_sets
    ]
    columns = list(dict.fromkeys(name for names in column_sets for name in names))
    structs_sql = ", ".join(
        f"struct({i} AS attribute_set, {', '.join(f'IF({c in names}, {c}, NULL) AS {c}' for c in columns)})"
        for i, names in enumerate(column_sets)
    )
    members = distinct_attributes(
        loans.selectExpr("row_id", f"inline(array({structs_sql}))"),
        ["attribute_set", *columns],
    )
    members = materialize(members)
    return [
        members.filter(f"attribute_set = {i}").select(*names, *members.columns[-2:])
        for i, names in enumerate(column_sets)
    ]


def build_dimension(loans: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a dimension of the loans' attribute combinations, with consecutive keys in order of first appearance."""
    return build_dimension_from_members(
        distinct_attributes(loans, spec.attributes), spec
    )


def build_dimension_from_members(members: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a dimension from the output of :func:`distinct_attributes`."""
    (key,) = spec.key
    keyed = with_surrogate_key(members, key)
    return keyed.select(*get_existing_columns(keyed, spec.columns))


def with_dimension_key(
    loans: DataFrame, dimension: DataFrame, spec: TableSpec
) -> DataFrame:
    """Look up each loan's surrogate key in a dimension, without join fan-out."""
    return lookup_join(
        loans, dimension, get_existing_columns(dimension, spec.attributes)
    )


def merge_dimension(
    dimension: DataFrame, loans: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add the loans' new attribute combinations to a dimension, preserving existing keys.

    Adds each member's ``status`` (``kept``, ``unused`` or ``new``) and current ``loan_count``.
    """
    (key,) = spec.key
    attributes = get_existing_columns(dimension, spec.attributes)
    members = materialize(
        union_all(
            [dimension.select(key, *attributes), loans.select("row_id", *attributes)]
        )
        .groupBy(*attributes)
        .agg(
            F.max(key).alias(key),
            F.count("row_id").alias("loan_count"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    max_key = dimension.agg(F.max(key)).first()[0] or 0
    existing_members = members.filter(f"{key} IS NOT NULL").drop("first_row_id")
    new_members = with_surrogate_key(
        members.filter(f"{key} IS NULL"), key, after=max_key
    )
    status_sql = f"CASE WHEN {key} > {max_key} THEN 'new' WHEN loan_count = 0 THEN 'unused' ELSE 'kept' END"
    return existing_members.unionByName(new_members).selectExpr(
        key, *attributes, f"{status_sql} AS status", "loan_count"
    )
