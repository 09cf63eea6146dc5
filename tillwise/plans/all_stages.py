"""The end-to-end pipeline, from the operational tables to the exported recommendations."""

import logging
from datetime import datetime

from pyspark.sql import SparkSession

from tillwise.plans.etl import build_warehouse
from tillwise.plans.recommending import recommend_products
from tillwise.plans.reporting import run_reports
from tillwise.plans.segmentation import segment_customers
from tillwise.sources import files
from tillwise.sources.exports import export_path, write_export
from tillwise.sources.formats import PARQUET, FileFormat
from tillwise.sources.scratch import scratch_scope
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_all_stages(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    export_folder: str,
    run_time: datetime,
    file_format: FileFormat = PARQUET,
) -> list[str]:
    """Run the pending stages of the run identified by `run_time`, and return their names.

    Each stage reads only the published output of earlier stages and writes a completion marker.
    Reuse the same `run_time` to resume an interrupted run, or pass a new one to start a new run.
    """

    def export_recommendations() -> None:
        if not files.exists(spark, export_path(export_folder, run_time)):
            recommendations = Warehouse(spark, warehouse_folder).suggestions.read()
            write_export(recommendations, export_folder, run_time)

    stages = {
        "warehouse": lambda: build_warehouse(
            spark, source_folder, warehouse_folder, file_format
        ),
        "segments": lambda: segment_customers(spark, warehouse_folder),
        "reports": lambda: run_reports(spark, warehouse_folder),
        "suggestions": lambda: recommend_products(spark, warehouse_folder),
        "export": export_recommendations,
    }
    marker_folder = f"{warehouse_folder}/runs/{run_time:%Y%m%d_%H%M%S}"
    completed_stages = files.list_names(spark, marker_folder)
    pending_stages = [name for name in stages if name not in completed_stages]
    for name in pending_stages:
        log.info("Running stage %s", name)
        with scratch_scope(spark):
            stages[name]()
        files.create_marker(spark, f"{marker_folder}/{name}")
    return pending_stages
