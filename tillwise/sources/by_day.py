"""Purchase lines partitioned by day, so that individual partitions can be overwritten."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType, StructType

from tillwise.sources import files
from tillwise.sources.schemas import LINE_COLUMNS, SOURCE_SCHEMAS
from tillwise.sources.versions import PATCH, Version, VersionedDirectory

UNDATED_PARTITION = "undated"
_SCHEMA = StructType([*SOURCE_SCHEMAS["purchases"]]).add("day", StringType())

Day = date | None


def _to_partition_value(day: Day) -> str:
    return day.isoformat() if day else UNDATED_PARTITION


def _write_day_partitions(purchases: DataFrame, path: str) -> None:
    partition_value = coalesce(
        col("purchase_date").cast("string"), lit(UNDATED_PARTITION)
    )
    output_df = purchases.select(*LINE_COLUMNS, partition_value.alias("day"))
    # Rebalance so that a small partition gets one file and a skewed one is split across tasks.
    output_df.hint("rebalance", "day").write.partitionBy("day").parquet(path)


class DailyPurchases(VersionedDirectory):
    """A purchases table that reads each day partition from the latest version containing it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._listed: dict[Version, DataFrame] = {}

    def replace(self, purchases: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `purchases`. Rows with a null date get their own partition."""
        self.publish(lambda path: _write_day_partitions(purchases, path), version)

    def replace_days(
        self, days: Collection[Day], purchases: DataFrame, version: int | None = None
    ) -> None:
        """Atomically overwrite the partitions for `days`, leaving other partitions untouched."""

        def write_patch(path: str) -> None:
            _write_day_partitions(purchases, path)
            written = set(files.list_names(self.spark, path))
            for empty_partition in {
                f"day={_to_partition_value(day)}" for day in days
            } - written:
                files.create_marker(self.spark, f"{path}/{empty_partition}/_EMPTY")

        self.publish(write_patch, version, PATCH)

    def read(
        self, as_of: int | None = None, days: Collection[Day] | None = None
    ) -> DataFrame:
        """Read the table as of a version, scanning only the partitions for `days` if given."""
        latest_versions = self._holders(as_of)
        requested = (
            latest_versions.keys()
            if days is None
            else {_to_partition_value(day) for day in days}
        )
        version_dfs = [
            self._scan(version).filter(col("day").isin(partitions))
            for version in self.chain(as_of)
            if (
                partitions := [
                    value
                    for value in requested
                    if latest_versions.get(value) == version
                ]
            )
        ]
        empty_df = self.spark.createDataFrame([], _SCHEMA)
        return reduce(DataFrame.union, version_dfs or [empty_df]).drop("day")

    def superseded_days(self) -> dict[Version, list[str]]:
        """Map each current version to its partition paths that a later version has superseded."""
        latest_versions = self._holders()
        return {
            version: [
                f"{version.path}/day={partition}"
                for partition in self._labels(version)
                if latest_versions[partition] != version
            ]
            for version in self.chain()
        }

    def drop_own_superseded(self, keep: int = 1) -> None:
        """Delete this run's superseded partitions and any of its patches that are left empty."""
        super().drop_own_superseded(keep)
        for version, paths in self.superseded_days().items():
            if version.is_own:
                for path in paths:
                    files.remove_owned_path(self.spark, path)
                if version.kind == PATCH and not self._labels(version):
                    self._drop_if_own(version)

    def replaced_days(self) -> set[Day]:
        """Return the days overwritten since the last full write."""
        partitions = {
            value for patch in self.chain()[1:] for value in self._labels(patch)
        }
        return {
            None if value == UNDATED_PARTITION else date.fromisoformat(value)
            for value in partitions
        }

    def _holders(self, as_of: int | None = None) -> dict[str, Version]:
        """Map each partition value to the latest version that contains it."""
        chain = self.required_chain(as_of)
        return {
            partition: version
            for version in chain
            for partition in self._labels(version)
        }

    def _scan(self, version: Version) -> DataFrame:
        """Read a version, listing its partitions only once because versions are immutable."""
        if version not in self._listed:
            self._listed[version] = self.spark.read.schema(_SCHEMA).parquet(
                version.path
            )
        return self._listed[version]

    def _labels(self, version: Version) -> list[str]:
        names = files.list_names(self.spark, version.path)
        return [name.removeprefix("day=") for name in names if name.startswith("day=")]
