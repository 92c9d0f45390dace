"""A resumable end-to-end pipeline from raw inputs to published views."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.feeds import CORE_FEEDS
from riskloom.operators.conform import decimals_to_double
from riskloom.operators.joins import join_monthly
from riskloom.operators.views import COMPLAINTS_MONTHLY, PORTFOLIO_MONTHLY
from riskloom.plans.layers import build_analytics_layers
from riskloom.runtime import filesystem
from riskloom.runtime.scratch import resolve_output_dir
from riskloom.sources.inputs import Source, fingerprint
from riskloom.sources.stored import CommitLog
from riskloom.sources.tables import GZIP_CSV, PARQUET, read_analytics_layer
from riskloom.sources.warehouse import Warehouse
from riskloom.star_schema import DIM_TIME

logger = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    warehouse: str | None = None,
    database: str | None = None,
    file_format: str = GZIP_CSV,
    run_id: str | None = None,
) -> DataFrame:
    """Build the layers, load the warehouse and publish the views. Returns a monthly summary.

    Each run has its own directory under ``output``. ``run_id`` defaults to a fingerprint of the input
    files, so a rerun on the same inputs skips completed stages. Readers see the previous run until
    all tables are swapped atomically; ``<output>/published`` then points to the new layers.
    Every run keeps a full copy of the layers, so their CSV files are gzipped by default.
    """
    location = resolve_output_dir(spark, output)
    run_dir = f"{location}/run-{run_id or fingerprint(spark, source, CORE_FEEDS)}-{file_format}"
    layer_dirs = {
        "processed": f"{run_dir}/processed",
        "analytics": f"{run_dir}/analytics",
    }
    target = Warehouse(
        spark, resolve_output_dir(spark, warehouse or f"{location}/warehouse"), database
    )
    # CSV is for export only. The warehouse is loaded from Parquet to avoid parsing it again.
    typed_copy = f"{run_dir}/typed" if file_format != PARQUET else None

    def build_layers() -> None:
        build_analytics_layers(
            spark, source, **layer_dirs, file_format=file_format, typed_copy=typed_copy
        )

    def stage_load() -> str:
        return target.stage(
            read_analytics_layer(spark, typed_copy or layer_dirs["analytics"])
        )

    _run_stage(spark, f"{run_dir}/stages/layers.json", build_layers)
    target.publish(
        _run_stage(spark, f"{run_dir}/stages/load-{target.identity}.json", stage_load)
    )
    target.publish_views()
    publish_log = CommitLog(spark, f"{location}/published")
    if not len(publish_log) or publish_log.entry() != layer_dirs:
        publish_log.add(layer_dirs)
    return _monthly_summary(target)


def _run_stage[R](spark: SparkSession, marker: str, stage: Callable[[], R]) -> R:
    """Run a stage and save its result in a completion marker, or return the saved result if the marker exists."""
    if filesystem.exists(spark, marker):
        logger.info("Skipping the finished stage %s", marker)
        return filesystem.read_json(spark, marker)["result"]
    result = stage()
    filesystem.create_json(spark, marker, {"result": result})
    return result


def _monthly_summary(warehouse: Warehouse) -> DataFrame:
    portfolio = warehouse.table(PORTFOLIO_MONTHLY.name).select(
        "month_start",
        "loan_count",
        "total_exposure",
        "high_risk_exposure_pct",
        "unemployment_rate",
    )
    complaints = warehouse.table(COMPLAINTS_MONTHLY.name).drop("mom_change")
    months = warehouse.table(DIM_TIME.name).select("month_start")
    return decimals_to_double(join_monthly(join_monthly(months, portfolio), complaints))
