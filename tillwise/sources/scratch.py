"""Intermediate tables in shared scratch storage, where they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import (
    tune_partitioning_for,
    is_local_mode,
    get_max_task_rows,
    has_oversized_split,
)
from tillwise.sources import files

# Spark packs several small files into one task, so each holds a fraction of the per-task row limit.
_MAX_FILES_PER_TASK = 16

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a one-machine session may do without.

    Such a session gets a temporary folder, which goes when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillwise-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_scratch_scope.get() or get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to scratch storage and read it back, optionally in another session.

    This truncates the lineage and gives the optimizer accurate size statistics, so the result is
    broadcast only if it really is small. Filters on `partition_by` benefit from partition pruning.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def split_if_oversized(df: DataFrame) -> DataFrame:
    """Return a file-backed DataFrame, copied into smaller files if an input split is too large.

    Spark cannot split a Parquet row group or a gzip file, so the task that reads one would also
    sort or group all of it in memory. The copy only streams rows and keeps adjacent rows together.
    """
    if not has_oversized_split(df):
        return df
    spark = df.sparkSession
    path = new_scratch_path(spark, "split")
    rows_per_file = ceil(get_max_task_rows(spark) / _MAX_FILES_PER_TASK)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, compression="zstd"
    )
    return tune_partitioning_for(spark.read.schema(df.schema).parquet(path))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving row order and any columns that Parquet cannot store."""
    sc = df.sparkSession.sparkContext
    scratch_root = get_scratch_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root)
    return df.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store a `with` block's intermediate tables in a new directory and delete it on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        files.remove_owned_path(spark, scratch_dir)
