"""Ingestion jobs: audit the operational tables and load point-of-sale exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
)

from tillwise.functions.money import zero_if_null
from tillwise.operators.dump import STATUS_OK, QUARANTINE_STATUSES, classify_lines
from tillwise.operators.quality import (
    TABLE_BY_CHECK,
    find_failing_rows,
    compute_table_sizes,
)
from tillwise.session import run_concurrently
from tillwise.sources.schemas import LINE_COLUMNS
from tillwise.sources.shop import Shop
from tillwise.sources.stored import StoredTable


def audit_sources(shop: Shop, failures_folder: str) -> DataFrame:
    """Run the data quality checks, and return `checked_rows` and `failed_rows` per check.

    Each failing row is written to `failures_folder` with the check it failed. Schemas are validated
    when the tables are opened. The sources are not modified.
    """
    tables = shop.operational_tables()
    failures_table = StoredTable(shop.spark, failures_folder)
    failures_table.replace(find_failing_rows(**tables))

    failure_counts = (
        failures_table.read()
        .groupBy("check_name")
        .agg(F.sum("occurrences").alias("failed_rows"))
    )
    check_map = map_from_arrays(
        lit(list(TABLE_BY_CHECK)), lit(list(TABLE_BY_CHECK.values()))
    )
    table_checks = map_keys(
        map_filter(check_map, lambda _, table: table == col("table_name"))
    )
    return (
        compute_table_sizes(tables)
        .select(
            explode(table_checks).alias("check_name"),
            col("row_count").alias("checked_rows"),
        )
        .join(failure_counts, "check_name", "left")
        .withColumn("failed_rows", zero_if_null("failed_rows"))
    )


def ingest_dump(dump: DataFrame, folder: str) -> DataFrame:
    """Write a dump's valid lines to `purchases` and its invalid or duplicate lines to `quarantine`.

    Both tables are overwritten, so reruns are idempotent. Returns every line with its status.
    """
    spark = dump.sparkSession
    lines = classify_lines(dump)
    outputs = {
        "purchases": lines.filter(col("status") == STATUS_OK).select(*LINE_COLUMNS),
        "quarantine": lines.filter(col("status").isin(*QUARANTINE_STATUSES)).drop(
            *LINE_COLUMNS
        ),
    }
    run_concurrently(
        spark,
        lambda name: StoredTable(spark, f"{folder}/{name}").replace(outputs[name]),
        outputs,
    )
    return lines
