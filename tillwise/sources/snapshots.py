"""Validate that a job initialized from a snapshot receives the same snapshot on every run."""

from pyspark.sql import DataFrame

from tillwise.sources import files


class ChangedSnapshotError(ValueError):
    """Raised when a stored table was initialized from a different snapshot."""


def require_same_snapshot(snapshot: DataFrame, job_dir: str) -> None:
    """Record the snapshot's fingerprint in `job_dir` on the first call; raise if it later differs.

    The fingerprint is the row count and source size in bytes, which need no Parquet data scan.
    Updating from a different snapshot would silently mix two states of the source data.
    """
    leaves = snapshot._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    fingerprint = f"{snapshot.count()}-rows-{size_bytes}-bytes"
    recorded = files.list_names(snapshot.sparkSession, f"{job_dir}/_snapshot")
    if not recorded:
        files.create_marker(snapshot.sparkSession, f"{job_dir}/_snapshot/{fingerprint}")
    elif recorded != [fingerprint]:
        raise ChangedSnapshotError(
            f"{job_dir} was started from a snapshot of {recorded[0]}, not {fingerprint}; use a new folder"
        )
