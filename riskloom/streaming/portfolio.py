"""Streaming job for monthly loan portfolio metrics."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.feeds import LOANS, UNEMPLOYMENT
from riskloom.operators.dashboards import monthly_exposure
from riskloom.operators.loans import clean_loans
from riskloom.operators.measures import with_additive_measures, roll_up
from riskloom.plans.datasets import Datasets
from riskloom.runtime.scratch import resolve_output_dir
from riskloom.sources.inputs import Source
from riskloom.sources.stored import VersionedTable
from riskloom.streaming.running import (
    MONTHLY_STATE_CONF,
    StreamOptions,
    read_stream,
    run_stream,
    build_batch_writer,
)


def stream_portfolio_monthly(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update monthly exposure, high-risk share and unemployment as loans arrive, with no lateness limit.

    Unemployment data is reloaded for each micro-batch to pick up newly published months.
    """
    output_dir = resolve_output_dir(spark, store)
    table = VersionedTable(spark, f"{output_dir}/portfolio_monthly")

    def write_batch(monthly_df: DataFrame) -> None:
        table.replace(
            monthly_exposure(
                monthly_df,
                Datasets(monthly_df.sparkSession, source).macro_context([UNEMPLOYMENT]),
            )
        )

    loan_measures = with_additive_measures(
        clean_loans(read_stream(spark, source, LOANS, pace))
    )
    writer = build_batch_writer(
        roll_up(loan_measures, "month_start"), "complete", write_batch
    )
    run_stream(
        spark,
        writer,
        f"{output_dir}/checkpoints/portfolio_monthly",
        pace,
        MONTHLY_STATE_CONF,
    )
    return table.read()
