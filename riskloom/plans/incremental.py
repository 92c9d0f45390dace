"""Incremental jobs that apply new deliveries and revisions to stored tables.

Each job creates its tables under ``store`` on the first run and updates them incrementally afterwards.
Each table update is atomic, and a job can be safely rerun after being interrupted at any point.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import star_schema as star
from riskloom.feeds import (
    COMPLAINT_UPDATES,
    COMPLAINTS,
    MACRO_MEASURES,
    MACRO_REVISIONS,
)
from riskloom.functions.sqltext import literal
from riskloom.operators import revisions
from riskloom.operators.complaints import (
    clean_complaints,
    count_by_month_and_product,
    build_monthly_fact,
    build_product_month_fact,
)
from riskloom.operators.conform import get_existing_columns
from riskloom.operators.dimensions import build_dimension, merge_dimension
from riskloom.operators.loans import with_income_band
from riskloom.operators.macro import macro_monthly
from riskloom.plans.datasets import Datasets
from riskloom.runtime.concurrency import run_concurrently
from riskloom.runtime.scratch import materialize, resolve_output_dir
from riskloom.sources.inputs import Source
from riskloom.sources.stored import VersionedTable

# Default cutoff: loans delivered before this date belong to the initial load.
INITIAL_LOAD_END = date(2025, 1, 1)

_MERGE_REPORT_COLUMNS = (
    "complaint_id",
    "date_received",
    "product",
    "issue",
    "company",
    "company_response",
    "timely_response",
    "update_id",
    "merge_action",
)


def upsert_complaints(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Upsert complaint updates into the stored table, replacing the existing rows of revised complaints.

    Updates with a null ``complaint_id`` are quarantined. Returns the merged table's main columns.
    """
    datasets = Datasets(spark, source)
    store_dir = resolve_output_dir(spark, store)
    table = VersionedTable(spark, f"{store_dir}/complaints_merged", "month_start")
    updates = clean_complaints(datasets.raw(COMPLAINT_UPDATES))
    invalid_updates = updates.filter("complaint_id IS NULL").withColumn(
        "reason", F.lit("no_complaint_id")
    )

    def build_initial_version() -> DataFrame:
        complaints = datasets.complaints()
        return revisions.with_initial_version(
            complaints.select(*get_existing_columns(complaints, COMPLAINTS.columns))
        )

    run_concurrently(
        spark,
        lambda: table.create_if_absent(build_initial_version),
        lambda: _quarantine(
            invalid_updates, f"{store_dir}/quarantined_updates", "update_id"
        ),
    )
    if change_set := revisions.merge_complaints(table.read(), updates):
        table.update(*change_set)
    merged_complaints = table.read()
    return merged_complaints.select(
        *get_existing_columns(merged_complaints, _MERGE_REPORT_COLUMNS)
    )


def refresh_complaint_facts(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Recompute the monthly partitions of the complaint fact tables that are affected by revisions.

    A narrow ledger tracks each complaint's current month and product. It is updated last, so a retry
    reprocesses the same months. Returns the initial and current counts by month and product.
    """
    datasets = Datasets(spark, source)
    store_dir = resolve_output_dir(spark, store)
    ledger_table, monthly_table, product_month_table = (
        VersionedTable(spark, f"{store_dir}/{name}", "month_start")
        for name in (
            "complaint_ledger",
            star.FACT_COMPLAINTS_MONTHLY.name,
            star.FACT_COMPLAINTS_BY_PRODUCT_MONTH.name,
        )
    )

    def build_initial_ledger() -> DataFrame:
        return revisions.with_initial_version(
            datasets.complaints().select("complaint_id", "date_received", "product")
        )

    def compute_change_set() -> revisions.ChangeSet | None:
        ledger_table.create_if_absent(build_initial_ledger)
        return revisions.merge_complaints(
            ledger_table.read(), clean_complaints(datasets.raw(COMPLAINT_UPDATES))
        )

    change_set, _, _ = run_concurrently(
        spark,
        compute_change_set,
        lambda: monthly_table.create_if_absent(
            lambda: datasets.complaint_facts().monthly
        ),
        lambda: product_month_table.create_if_absent(
            lambda: datasets.complaint_facts().by_product
        ),
    )
    if change_set:
        counts = materialize(count_by_month_and_product(change_set.rows))
        run_concurrently(
            spark,
            lambda: monthly_table.update(build_monthly_fact(counts), change_set.months),
            lambda: product_month_table.update(
                build_product_month_fact(counts), change_set.months
            ),
        )
        ledger_table.update(*change_set)
    initial_counts = product_month_table.read(version=1).withColumnRenamed(
        "complaints_count", "old_count"
    )
    current_counts = product_month_table.read().withColumnRenamed(
        "complaints_count", "new_count"
    )
    return initial_counts.join(current_counts, ["month_start", "product"], "full")


def append_loan_deliveries(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    initial_load_end: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Append new deliveries to the loan fact table and recompute its income quartile bands.

    The table stores each loan's ID for deduplication and its income for rebanding, but omits macro values.
    Returns counts of total loans, loans added since the initial load and rebanded loans, by month and band.
    """
    loans = Datasets(spark, source).loans()
    table = VersionedTable(
        spark,
        f"{resolve_output_dir(spark, store)}/delivered_loans",
        "issue_month_start",
    )
    is_initial_load = F.expr(f"date(loaded_at) < {literal(initial_load_end)}")

    def build_initial_load() -> DataFrame:
        non_macro_columns = (
            name for name in star.FACT_LOANS.columns if name not in MACRO_MEASURES
        )
        return with_income_band(loans.filter(is_initial_load)).selectExpr(
            "row_id",
            "annual_income",
            *non_macro_columns,
            "true AS in_initial_load",
            "income_band AS initial_band",
        )

    table.create_if_absent(build_initial_load)
    incremental_loans = loans.filter(~is_initial_load).withColumn(
        "in_initial_load", F.lit(False)
    )
    if change_set := revisions.append_loans(table.read(), incremental_loans):
        table.update(*change_set)
    return revisions.delivery_summary(table.read())


def merge_borrower_segments(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    initial_load_end: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Merge borrower segments from new deliveries into the dimension, preserving the surrogate keys reports use."""
    datasets = Datasets(spark, source)
    spec = star.DIM_BORROWER_SEGMENT
    table = VersionedTable(spark, f"{resolve_output_dir(spark, store)}/{spec.name}")

    def build_initial_dimension() -> DataFrame:
        initial_loans = datasets.loans().filter(
            f"date(loaded_at) < {literal(initial_load_end)}"
        )
        return build_dimension(with_income_band(initial_loans), spec)

    loans, _ = run_concurrently(
        spark,
        datasets.banded_loans,
        lambda: table.create_if_absent(build_initial_dimension),
    )
    table.replace(merge_dimension(table.read(), loans, spec))
    return table.read()


def restate_macro_revisions(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Apply macro revisions to the macro fact table and the denormalised values in the loan fact table.

    Invalid revisions are quarantined. Valid ones are persisted, so later runs only need new revisions.
    Returns the restated macro fact table with revision and loan counts for each month.
    """
    datasets = Datasets(spark, source)
    store_dir = resolve_output_dir(spark, store)
    loans_table = VersionedTable(
        spark, f"{store_dir}/{star.FACT_LOANS.name}", "issue_month_start"
    )
    macro_table = VersionedTable(spark, f"{store_dir}/{star.FACT_MACRO_MONTHLY.name}")
    revisions_table = VersionedTable(spark, f"{store_dir}/applied_revisions")
    classified = revisions.classify_macro_revisions(datasets.raw(MACRO_REVISIONS))

    def apply_revisions() -> DataFrame:
        all_revisions = (
            classified.unionByName(revisions_table.read())
            if revisions_table.version
            else classified
        )
        revisions_table.replace(revisions.get_latest_macro_revisions(all_revisions))
        observations = revisions.apply_macro_revisions(
            datasets.observations(), revisions_table.read()
        )
        return materialize(macro_monthly(observations, datasets.loan_window()))

    revised_macro, *_ = run_concurrently(
        spark,
        apply_revisions,
        lambda: loans_table.create_if_absent(datasets.fact_loans),
        lambda: macro_table.create_if_absent(datasets.fact_macro_monthly),
        lambda: _quarantine(
            classified.filter("reason IS NOT NULL"),
            f"{store_dir}/quarantined_revisions",
            "revision_id",
        ),
    )
    # Update the macro fact table last, so a retry still detects the difference and restates the same months.
    if change_set := revisions.restate_loans(
        loans_table.read(), macro_table.read(), revised_macro
    ):
        loans_table.update(*change_set)
        macro_table.replace(revised_macro)
    return revisions.restatement_summary(
        macro_table.read(), revisions_table.read(), loans_table.read()
    )


def _quarantine(rejected_records: DataFrame, path: str, key: str) -> None:
    """Append rejected records to the quarantine table, skipping keys it already contains."""
    table = VersionedTable(rejected_records.sparkSession, path)
    table.update(
        rejected_records.join(table.read(), key, "anti")
        if table.version
        else rejected_records
    )
