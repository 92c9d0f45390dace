"""Compute incremental changes to tables partitioned by month."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.feeds import MACRO_MEASURES, MACRO_SERIES
from riskloom.functions.dates import month_start, parse_date
from riskloom.functions.sqltext import Scalar, ident, literal, literals
from riskloom.operators.complaints import with_month_received
from riskloom.operators.conform import (
    add_missing_columns,
    decimals_to_double,
    union_all,
)
from riskloom.operators.joins import join_monthly, lookup_join
from riskloom.operators.loans import compute_income_bands, with_income_band, with_macro
from riskloom.operators.measures import SUM_EXPRS, with_additive_measures
from riskloom.runtime.scratch import materialize, materialize_as_table


class ChangeSet(NamedTuple):
    """Rows to write to a target table and the month partitions to overwrite."""

    rows: DataFrame
    months: list[date | None]


def filter_by_values(
    df: DataFrame, column: str, values: Collection[Scalar]
) -> DataFrame:
    """Apply a null-safe ``IN`` filter. On a partition column this enables partition pruning."""
    non_null_values = [value for value in values if value is not None]
    conditions = [
        (
            f"{ident(column)} IN ({literals(non_null_values)})"
            if non_null_values
            else "false"
        )
    ]
    if None in values:
        conditions.append(f"{ident(column)} IS NULL")
    return df.filter(" OR ".join(conditions))


def collect_distinct_months(*month_dfs: DataFrame) -> list[date | None]:
    """Collect distinct months from single-column DataFrames. Low cardinality makes this safe for the driver."""
    return [
        month
        for (month,) in union_all(df.toDF("month") for df in month_dfs)
        .distinct()
        .collect()
    ]


def get_latest_records(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return the latest record per key. Spark drops each task's older rows before the shuffle."""
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def with_initial_version(complaints: DataFrame) -> DataFrame:
    """Add the month and initial version metadata that :func:`merge_complaints` expects to cleaned complaints."""
    return with_month_received(complaints).selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP_NTZ) AS extracted_at",
        "bigint(NULL) AS update_id",
        "'kept' AS merge_action",
    )


def merge_complaints(target: DataFrame, updates: DataFrame) -> ChangeSet | None:
    """Upsert the latest update per complaint id, replacing all its rows. Return ``None`` if nothing changes.

    Target rows store their version and are replaced only by a newer one, so the merge is idempotent
    and handles out-of-order updates. Updates with a null id are ignored. The updates to apply are
    selected from the key and version columns, which avoids shuffling superseded narratives.
    """
    keys = ["complaint_id"]
    version_columns = ["extracted_at", "update_id"]
    updates = add_missing_columns(
        with_month_received(updates), dict(target.dtypes)
    ).drop("merge_action")
    latest_versions = materialize(
        get_latest_records(
            updates.filter("complaint_id IS NOT NULL").select(
                *keys, *version_columns, "month_start"
            ),
            keys,
            version_columns,
        )
    )
    target_versions = (
        lookup_join(
            target.select(*keys, *version_columns, "month_start", "merge_action"),
            latest_versions.select(*keys),
            keys,
            "semi",
        )
        .groupBy(*keys)
        .agg(
            F.max(F.struct(*version_columns)).alias("stored_version"),
            F.expr("bool_or(merge_action != 'inserted') AS was_delivered"),
            F.expr("collect_set(struct(month_start)) AS stored_months"),
        )
    )
    upsert_keys = materialize(
        latest_versions.join(target_versions, keys, "left")
        .filter(
            "stored_version.update_id IS NULL OR struct(extracted_at, update_id) > stored_version"
        )
        .withColumn("merge_action", F.expr("IF(was_delivered, 'updated', 'inserted')"))
    )
    affected_months = collect_distinct_months(
        upsert_keys.select("month_start"), upsert_keys.select(F.inline("stored_months"))
    )
    if not affected_months:
        return None
    unchanged = lookup_join(
        filter_by_values(target, "month_start", affected_months),
        upsert_keys.select(*keys),
        keys,
        "anti",
    )
    upserts = lookup_join(
        updates,
        upsert_keys.select(*keys, *version_columns, "merge_action"),
        [*keys, *version_columns],
        "inner",
    )
    deduplicated = get_latest_records(upserts, keys, version_columns).selectExpr(
        *map(ident, target.columns)
    )
    return ChangeSet(unchanged.unionByName(deduplicated), affected_months)


def append_loans(target: DataFrame, incoming: DataFrame) -> ChangeSet | None:
    """Append cleaned loans that are not yet in the target. Return ``None`` if there are none.

    Income bands are recomputed over all loans. A month partition is rewritten only if one of its
    existing loans changes band; other partitions are only appended to.
    """
    keys = ["row_id"]
    existing_keys = lookup_join(
        target.select(*keys), incoming.select(*keys).distinct(), keys, "semi"
    )
    new_loans = get_latest_records(
        lookup_join(incoming, existing_keys, keys, "anti"), keys, ["loaded_at"]
    )
    conformed = add_missing_columns(new_loans, dict(target.dtypes))
    inserts = materialize_as_table(conformed.selectExpr(*map(ident, target.columns)))
    if inserts.isEmpty():
        return None
    bands = compute_income_bands(
        target.select("annual_income").union(inserts.select("annual_income"))
    )
    rebanded = target.filter(
        ~F.col("income_band").eqNullSafe(bands.of("annual_income"))
    )
    affected_months = collect_distinct_months(rebanded.select("issue_month_start"))
    rows_to_rewrite = filter_by_values(target, "issue_month_start", affected_months)
    return ChangeSet(
        with_income_band(rows_to_rewrite.unionByName(inserts), bands), affected_months
    )


def delivery_summary(stored_loans: DataFrame) -> DataFrame:
    """Summarise loans by month and income band, counting those added or rebanded since the initial load."""
    totals = (
        with_additive_measures(stored_loans)
        .groupBy("month_start", "income_band")
        .agg(
            F.expr("count_if(NOT in_initial_load) AS added_loans"),
            F.expr("count_if(initial_band != income_band) AS rebanded_loans"),
            *map(F.expr, SUM_EXPRS),
        )
    )
    return decimals_to_double(
        totals.select(
            "month_start",
            "income_band",
            "loan_count",
            "added_loans",
            "rebanded_loans",
            "exposure",
        )
    )


def classify_macro_revisions(revisions: DataFrame) -> DataFrame:
    """Add each revision's ``dataset`` and ``revised_date``, and a ``reason`` if it is invalid."""
    when_clauses = " ".join(
        f"WHEN {literal(s.name)} THEN {literal(s.dataset)}" for s in MACRO_SERIES
    )
    reason_sql = "CASE WHEN dataset IS NULL THEN 'unknown_series' WHEN revised_date IS NULL THEN 'undated' END"
    return revisions.withColumns(
        {
            "dataset": F.expr(f"CASE series_name {when_clauses} END"),
            "revised_date": parse_date("observation_date"),
        }
    ).withColumn("reason", F.expr(reason_sql))


def get_latest_macro_revisions(classified: DataFrame) -> DataFrame:
    """Return the most recently released valid revision for each series and date."""
    valid = classified.filter("reason IS NULL")
    return get_latest_records(
        valid, ["dataset", "revised_date"], ["released_at", "revision_id"]
    )


def apply_macro_revisions(
    observations: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    """Upsert revised values, including nulls, replacing all observations for the same series and date."""
    revised = latest_revisions.selectExpr(
        "dataset", "revised_date AS observation_date", "revised_value AS observed_value"
    )
    return observations.join(
        revised, ["dataset", "observation_date"], "anti"
    ).unionByName(revised)


def restate_loans(
    stored_loans: DataFrame, stored_macro: DataFrame, revised_macro: DataFrame
) -> ChangeSet | None:
    """Refresh the loans' denormalised macro columns for changed months. Return ``None`` if none changed."""
    old, new = (
        macro.select("month_start", *MACRO_MEASURES)
        for macro in (stored_macro, revised_macro)
    )
    unmatched = old.union(new).groupBy(*old.columns).count().filter("count = 1")
    affected_months = collect_distinct_months(unmatched.select("month_start"))
    if not affected_months:
        return None
    return ChangeSet(
        with_macro(
            filter_by_values(stored_loans, "issue_month_start", affected_months), new
        ),
        affected_months,
    )


def restatement_summary(
    macro_monthly: DataFrame, latest_revisions: DataFrame, stored_loans: DataFrame
) -> DataFrame:
    """Add monthly ``revisions_applied`` and ``loans_restated`` counts to the macro fact table."""
    revision_counts = latest_revisions.groupBy(
        month_start("revised_date").alias("month_start")
    ).agg(F.count("*").alias("revisions_applied"))
    restated_counts = (
        filter_by_values(
            stored_loans,
            "issue_month_start",
            collect_distinct_months(revision_counts.select("month_start")),
        )
        .groupBy(F.col("issue_month_start").alias("month_start"))
        .agg(F.count("*").alias("loans_restated"))
    )
    summary = join_monthly(
        join_monthly(macro_monthly, revision_counts), restated_counts
    )
    return summary.fillna(0, ["revisions_applied", "loans_restated"])
