"""Spark session setup, partition tuning and concurrent job execution."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results; every job also runs in an externally created session.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 8

# Spark sizes partitions by compressed bytes. A purchase row takes about 8 bytes in Parquet but
# about 200 in a sort or aggregation, so the default 128 MB would expand to gigabytes in memory.
MAX_TASK_BYTES = 2**24
# Session config key that overrides `MAX_TASK_BYTES`, for machines with more or less memory.
TASK_BYTES_SETTING = "spark.tillwise.maxTaskBytes"
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# Approximate ratio of a row's shuffle size to its Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 3
# Half a typical purchase row's Parquet size, so a normal split stays within `get_max_task_rows`.
_MIN_ROW_BYTES = 4
_task_sizing_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("tillwise")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def tune_partitioning_for(df: DataFrame) -> DataFrame:
    """Tune the session so a large file-backed table gets more partitions, not larger ones.

    Lowers the file and advisory shuffle partition sizes to `TASK_BYTES_SETTING` and raises the
    shuffle partition count in proportion to the table size. Settings that already give smaller
    partitions are kept. Changes are not reverted, because plans are evaluated lazily after being
    returned to the caller. Returns `df` unchanged.
    """
    spark = df.sparkSession
    max_bytes = _get_max_task_bytes(spark)
    num_tasks = _estimate_task_count(df)
    if num_tasks <= 1:
        return df
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _task_sizing_lock:
        for setting in _TASK_SIZE_SETTINGS:
            current_size = spark.conf.get(setting, None)
            if current_size is None or parse_bytes(current_size) > max_bytes:
                spark.conf.set(setting, max_bytes)
        if num_tasks > get_shuffle_partitions(spark):
            spark.conf.set("spark.sql.shuffle.partitions", num_tasks)
    return df


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the per-task row limit for sorts and aggregations, scaled by `TASK_BYTES_SETTING`."""
    return ceil(_get_max_task_bytes(spark) / _MIN_ROW_BYTES)


def has_oversized_split(df: DataFrame) -> bool:
    """Return whether any input partition of a large table exceeds `get_max_task_rows`.

    Counts the rows in each file split, which does not read any Parquet column data.
    """
    if _estimate_task_count(df) <= 1:
        return False
    partition_counts_df = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return not partition_counts_df.filter(
        col("count") > get_max_task_rows(df.sparkSession)
    ).isEmpty()


def _get_max_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(MAX_TASK_BYTES)))


def _estimate_task_count(df: DataFrame) -> int:
    return ceil(
        _SHUFFLE_EXPANSION_FACTOR
        * _estimate_size_bytes(df)
        / _get_max_task_bytes(df.sparkSession)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item concurrently, so straggler tasks do not leave executors idle.

    Results are returned in the order of `items`. A failure is raised only after all jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
