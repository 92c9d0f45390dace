"""Streaming jobs for complaints, complaint updates and delivered complaint files.

Complaints can arrive up to a year late and must still be counted, so no stream sets a watermark. Each
job writes its tables and checkpoint under ``store`` and returns the stored result on termination.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.feeds import COMPLAINT_FILES, COMPLAINT_UPDATES, COMPLAINTS
from riskloom.operators import deliveries
from riskloom.operators.complaint_analysis import current_status, rolling_windows
from riskloom.operators.complaints import (
    build_combined_facts,
    clean_complaints,
    count_by_month_and_product,
    counted_complaints,
    build_product_month_fact,
)
from riskloom.operators.conform import add_missing_columns
from riskloom.operators.csv_records import explode_file_bodies
from riskloom.operators.early_warning import spike_alerts
from riskloom.operators.joins import lookup_join
from riskloom.runtime.scratch import materialize, resolve_output_dir
from riskloom.runtime.session import CODEGEN_SETTINGS
from riskloom.sources.change_log import ChangeLog
from riskloom.sources.inputs import Source
from riskloom.sources.stored import VersionedTable
from riskloom.streaming.running import (
    MONTHLY_STATE_CONF,
    PER_COMPLAINT_STATE_CONF,
    StreamOptions,
    read_csv_file_stream,
    read_stream,
    run_stream,
    build_batch_writer,
)


def stream_complaint_files(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Load each newly delivered complaint extract exactly once, and return a summary per file.

    Typed complaints and quarantined records share the ``complaint_records`` table, partitioned by
    ``outcome``, so both are committed atomically.
    """
    output_dir = resolve_output_dir(spark, store)
    headers = deliveries.get_feed_headers(COMPLAINTS)
    table = VersionedTable(spark, f"{output_dir}/complaint_records", "outcome")
    file_stream, extract_records = read_csv_file_stream(
        spark, source, COMPLAINT_FILES, headers, pace
    )

    def prepare_records(records: DataFrame) -> DataFrame:
        return deliveries.prepare_for_storage(
            deliveries.classify_records(records, COMPLAINTS), COMPLAINTS
        )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Skip replayed batches: version 1 is the empty table and batch n commits version n + 2.
        if table.version == batch_id + 1:
            known_empty_files = table.read().filter(
                f"outcome = '{deliveries.REJECTED}' AND reason = 'empty'"
            )
            join_keys = ["file_id", "reason"]
            table.update(
                lookup_join(
                    prepare_records(extract_records(batch_df)),
                    known_empty_files.select(*join_keys),
                    join_keys,
                    "anti",
                )
            )

    empty_df = add_missing_columns(spark.range(0).drop("id"), COMPLAINT_FILES.columns)
    table.create_if_absent(
        lambda: prepare_records(explode_file_bodies(empty_df, headers))
    )
    checkpoint_dir = f"{output_dir}/checkpoints/complaint_records"
    run_stream(
        spark,
        file_stream.writeStream.foreachBatch(load_batch),
        checkpoint_dir,
        pace,
        CODEGEN_SETTINGS,
    )
    return deliveries.complaint_file_summary(table.read())


def stream_complaint_facts(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain both monthly complaint facts in a single table, so they are updated atomically."""
    output_dir = resolve_output_dir(spark, store)
    fact_table = VersionedTable(spark, f"{output_dir}/complaint_facts", "grain")
    counts = count_by_month_and_product(_read_clean_complaints(spark, source, pace))
    writer = build_batch_writer(
        counts,
        "complete",
        lambda batch_df: fact_table.replace(build_combined_facts(batch_df)),
    )
    run_stream(
        spark,
        writer,
        f"{output_dir}/checkpoints/complaint_facts",
        pace,
        MONTHLY_STATE_CONF,
    )
    return fact_table.read()


def stream_complaint_spike_alerts(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a table of active complaint spike alerts, retracting those invalidated by late data."""
    output_dir = resolve_output_dir(spark, store)
    alert_table = VersionedTable(spark, f"{output_dir}/spike_alerts")
    counts = build_product_month_fact(
        count_by_month_and_product(_read_clean_complaints(spark, source, pace))
    )
    writer = build_batch_writer(
        counts, "complete", lambda batch_df: alert_table.replace(spike_alerts(batch_df))
    )
    run_stream(
        spark,
        writer,
        f"{output_dir}/checkpoints/spike_alerts",
        pace,
        MONTHLY_STATE_CONF,
    )
    return alert_table.read()


def stream_distinct_complaints(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count distinct complaints per product over rolling four-week windows, ignoring redelivered duplicates.

    The state has one row per product and complaint id, holding the weeks it was received in and the
    micro-batches that reported them. A batch is identified by its logged timestamp, which is stable
    across replays. Unlike ``dropDuplicates``, this aggregation merges duplicates before the shuffle,
    so a hot key does not cause skew.
    """
    output_dir = resolve_output_dir(spark, store)
    table = VersionedTable(spark, f"{output_dir}/distinct_complaints")

    def update_distinct_counts(batch_df: DataFrame, batch_id: int) -> None:
        prior_occurrences = F.filter(
            "sightings", lambda occurrence: occurrence["batch"] != F.col("batch")
        )
        new_windows = F.array_except(
            rolling_windows(F.col("sightings.week")),
            rolling_windows(prior_occurrences["week"]),
        )
        increments = batch_df.select(
            F.explode(new_windows).alias("window_start"),
            "product",
            F.expr("1L AS distinct_complaints"),
        )
        counts = (
            increments.unionByName(table.read(version=batch_id))
            if batch_id
            else increments
        )
        total_expr = F.sum("distinct_complaints").alias("distinct_complaints")
        totals = materialize(counts.groupBy("window_start", "product").agg(total_expr))
        # Batch n commits version n + 1. A replayed batch must still run to update state, but must not be added again.
        if table.version == batch_id:
            table.replace(totals)

    occurrences = (
        counted_complaints(_read_clean_complaints(spark, source, pace), "product")
        .withColumns(
            {"week": F.trunc("date_received", "week"), "batch": F.current_timestamp()}
        )
        .groupBy("product", "complaint_id")
        .agg(F.collect_set(F.struct("week", "batch")).alias("sightings"))
        .withColumn("batch", F.current_timestamp())
    )
    writer = occurrences.writeStream.outputMode("update").foreachBatch(
        update_distinct_counts
    )
    run_stream(
        spark,
        writer,
        f"{output_dir}/checkpoints/distinct_complaints",
        pace,
        PER_COMPLAINT_STATE_CONF,
    )
    return table.read()


def stream_complaint_status(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the current status of each updated complaint, handling out-of-order updates.

    Each micro-batch writes only the complaints it updates. Read the table with ``get_complaint_status_table``.
    """
    output_dir = resolve_output_dir(spark, store)
    status_table = get_complaint_status_table(spark, output_dir)
    writer = build_batch_writer(
        current_status(read_stream(spark, source, COMPLAINT_UPDATES, pace)),
        "update",
        status_table.append,
    )
    run_stream(
        spark,
        writer,
        f"{output_dir}/checkpoints/complaint_status",
        pace,
        PER_COMPLAINT_STATE_CONF,
    )
    return status_table.read()


def get_complaint_status_table(spark: SparkSession, store: str) -> ChangeLog:
    """Return the table that :func:`stream_complaint_status` maintains under ``store``."""
    return ChangeLog(
        spark, f"{store}/complaint_status", key="complaint_id", version="n_updates"
    )


def _read_clean_complaints(
    spark: SparkSession, source: Source, pace: StreamOptions
) -> DataFrame:
    return clean_complaints(read_stream(spark, source, COMPLAINTS, pace))
