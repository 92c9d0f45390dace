"""Helpers for reading inputs as streams and running checkpointed streaming queries."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from riskloom.feeds import Feed
from riskloom.operators.conform import standardise
from riskloom.operators.csv_records import (
    Headers,
    explode_file_bodies,
    explode_and_repartition_bodies,
)
from riskloom.runtime import filesystem
from riskloom.runtime.session import session_settings
from riskloom.sources.inputs import (
    CATALOG,
    InputLocation,
    Source,
    get_delivered_files,
    locate_input,
)
from riskloom.sources.tables import CSV

_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_FILE_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# State keyed by month and product grows with the number of products, not rows, so a few partitions suffice.
MONTHLY_STATE_CONF = {_STATE_PARTITIONS_KEY: "4"}

# State keyed by complaint grows with the input, so store it in RocksDB instead of on the executor heap.
PER_COMPLAINT_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and state partitioning options for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If unset, the query
            processes all available input and then stops.
        files_per_batch: Maximum number of input files per micro-batch.
        state_partitions: Number of state store partitions, overriding the stream's default. Spark
            fixes this number when the checkpoint is first written.
    """

    interval: str | None = None
    files_per_batch: int = 10_000
    state_partitions: int | None = None


def read_stream(
    spark: SparkSession, source: Source, feed: Feed, options: StreamOptions
) -> DataFrame:
    """Read a Parquet input or catalog table as a standardised stream that picks up new files."""
    return standardise(
        _read_parquet_stream(spark, locate_input(spark, source, feed), options), feed
    )


def read_csv_file_stream(
    spark: SparkSession,
    source: Source,
    file_feed: Feed,
    headers: Headers,
    options: StreamOptions,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a stream of delivered CSV files and a function that extracts the records from a micro-batch.

    For a table source, the stream contains the file bodies. For a directory, it contains only the
    paths, which the batch reader then reads in parallel. Spark skips zero-byte files, so every
    micro-batch from a directory also includes all of that directory's empty files.
    """
    location = locate_input(spark, source, file_feed)
    if location.kind != CSV:
        return _read_parquet_stream(
            spark, location, options
        ), lambda batch_df: explode_and_repartition_bodies(batch_df, headers)

    def extract_records(batch_df: DataFrame) -> DataFrame:
        empty_files_df = explode_file_bodies(
            get_delivered_files(spark, location.address).empty_files(), headers
        )
        # Deduplicate paths: Spark lists a batch's files more than once if any name contains a glob character.
        paths = [
            re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)
            for (path,) in sorted(set(batch_df.collect()))
        ]
        return (
            empty_files_df.unionByName(
                get_delivered_files(spark, location.address, paths).records(headers)
            )
            if paths
            else empty_files_df
        )

    reader = (
        _build_stream_reader(spark, options)
        .format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
    )
    return (
        reader.load(_to_stream_path(spark, location.address))
        .filter("length > 0")
        .select("path"),
        extract_records,
    )


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    options: StreamOptions,
    settings: Mapping[str, str],
) -> None:
    """Run a streaming query until it terminates, resuming from the checkpoint if one exists.

    The query clones the session on start, so ``settings`` apply only to this query.
    """
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    if options.state_partitions:
        settings = {**settings, _STATE_PARTITIONS_KEY: str(options.state_partitions)}
    with session_settings(spark, settings):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def build_batch_writer(
    aggregated_df: DataFrame, mode: str, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch of a streaming aggregation to ``write_batch``.

    The rows are totals rather than increments, so rewriting a batch after a restart is idempotent.
    """
    return aggregated_df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )


def _build_stream_reader(
    spark: SparkSession, options: StreamOptions
) -> DataStreamReader:
    """Build a reader that accepts files of any age. By default Spark skips those a week older than the newest."""
    return spark.readStream.option(
        "maxFilesPerTrigger", options.files_per_batch
    ).option("maxFileAge", "36500d")


def _read_parquet_stream(
    spark: SparkSession, location: InputLocation, options: StreamOptions
) -> DataFrame:
    if location.kind == CSV:
        raise ValueError(f"{location.address} holds no Parquet files to stream")
    if location.kind == CATALOG:
        return _build_stream_reader(spark, options).table(location.address)
    return (
        _build_stream_reader(spark, options)
        .schema(location.read_typed(spark).schema)
        .parquet(_to_stream_path(spark, location.address))
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams accept only directories and globs."""
    parent_dir, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    return f"{parent_dir}/{{{name}}}" if filesystem.is_file(spark, path) else path
