"""Parquet tables with atomic overwrite, append and upsert operations."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tillwise.session import tune_partitioning_for
from tillwise.sources.key_ranges import build_key_range_filter
from tillwise.sources.versions import FULL, PATCH, Version, VersionedDirectory

MAX_PATCHES = 16

Scan = Callable[[Sequence[Version]], DataFrame]


def sum_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by `key` and sum all other columns, preserving their types."""
    measures = [field for field in rows.schema if field.name not in key]
    return rows.groupBy(*key).agg(
        *[F.sum(m.name).cast(m.dataType).alias(m.name) for m in measures]
    )


class StoredTable(VersionedDirectory):
    """A table that supports overwrite and append. Each file is sorted by `key`, if given."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        super().__init__(spark, path)
        self.key = list(key)
        self._written_schemas: dict[str, StructType] = {}

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of a version, defaulting to the latest."""
        return self._assemble(self.required_chain(as_of), self.scan)

    def find(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame | None:
        """Like `read`, but return None if no version exists up to `as_of`. Other errors propagate.

        If `among` is given, semi-join on its columns, which must be key columns. A range filter on
        its first column limits the scan to Parquet pages near those values.
        """
        chain = self.chain(as_of)
        if not chain:
            return None
        if among is None:
            return self._assemble(chain, self.scan)
        range_filter = build_key_range_filter(among, among.columns[0])

        def scan_matches(versions: Sequence[Version]) -> DataFrame:
            df = self.scan(versions).filter(range_filter)
            return self.match(df, among, among.columns, "left_semi").select(df.columns)

        return self._assemble(chain, scan_matches)

    def match(
        self, stored_df: DataFrame, other_df: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        """Join stored rows to `other_df` by key. Override for tables with skewed keys."""
        return stored_df.join(other_df, on, how)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, version, FULL)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append `rows` to the table."""
        self._write(rows, version, PATCH)

    def scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read the rows written by the given versions."""
        schema = self._written_schemas.get(versions[-1].path)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return tune_partitioning_for(
            reader.parquet(*[version.path for version in versions])
        )

    def _write(self, rows: DataFrame, version: int | None, kind: str) -> None:
        def write_parquet(path: str) -> None:
            sorted_df = rows.sortWithinPartitions(self.key) if self.key else rows
            codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
            sorted_df.write.parquet(path, compression=codec)
            self._written_schemas[path] = rows.schema

        self.publish(write_parquet, version, kind)

    def _assemble(self, chain: Sequence[Version], scan: Scan) -> DataFrame:
        return scan(chain)


class MergeOnReadTable(StoredTable):
    """A merge-on-read table for state that is appended every batch but read a few keys at a time.

    Rows are appended as they arrive, and `merge_fn` merges them into one row per key on read. The
    table is compacted every `MAX_PATCHES` appends to keep the version chain short.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, key)
        self.fold = merge_fn

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append `rows`, which must contain at most one row per key."""
        chain = self.chain()
        if len(chain) <= MAX_PATCHES:
            super().append(rows, version)
        else:
            self.replace(self.fold(self.scan(chain).unionByName(rows)), version)
            self.drop_own_superseded()

    def _assemble(self, chain: Sequence[Version], scan: Scan) -> DataFrame:
        return self.fold(scan(chain)) if chain[1:] else scan(chain)


class SumTable(MergeOnReadTable):
    """A merge-on-read table that sums appended increments by key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path, key, partial(sum_by_key, key=key))


class UpsertTable(StoredTable):
    """A table that is upserted on a non-null key. A key may have multiple rows.

    An upsert writes only the changed keys, so its cost scales with the change, not the table size.
    Readers merge patches into the last full version. Compaction runs every `MAX_PATCHES` upserts.
    """

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Replace all rows for the keys in `rows`. A row matching `delete_if` deletes its key."""
        chain = self.chain()
        is_deleted = lit(False) if delete_if is None else delete_if
        if not chain:
            self.replace(rows.filter(~is_deleted), version)
        elif len(chain) <= MAX_PATCHES:
            version = chain[-1].number + 1 if version is None else version
            patch_df = rows.withColumns(
                {"_version": lit(version), "_deleted": is_deleted}
            )
            self._write(patch_df, version, PATCH)
        else:
            stored_df = self._assemble(chain, self.scan)
            unchanged_df = self.match(stored_df, rows, self.key, "left_anti").select(
                stored_df.columns
            )
            self.replace(unchanged_df.unionByName(rows.filter(~is_deleted)), version)
            self.drop_own_superseded()

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert rows with new keys."""
        self.upsert(rows, version)

    def add(self, increments: DataFrame, version: int, count_col: str) -> None:
        """Add one row of increments per key to the stored sums; delete keys where `count_col` is 0.

        `increments` is evaluated several times, so materialize it if it is expensive to compute.
        """
        stored_df = self.find(version - 1, among=increments.select(self.key))
        totals = increments
        if stored_df is not None:
            totals = sum_by_key(stored_df.unionByName(increments), self.key)
        self.upsert(totals, version, delete_if=col(count_col) == 0)

    def compare(self, since: int) -> DataFrame:
        """Return keys written after version `since` with `old` and `new` rows (null if absent).

        Requires one row per key. If a full version was written in between, all keys are returned.
        """
        newer_versions = [
            version for version in self.required_chain() if version.number > since
        ]
        if newer_versions and newer_versions[0].kind == PATCH:
            old_df = self.find(since, among=self.scan(newer_versions).select(self.key))
            new_df = self._current(
                self.scan(newer_versions), newer_versions[1:], self.scan
            ).filter("NOT _deleted")
        else:
            old_df, new_df = self.read(since), self.read()
        row_struct = struct(*old_df.columns)
        before_df = old_df.select(*self.key, row_struct.alias("old"))
        return before_df.join(
            new_df.select(*self.key, row_struct.alias("new")), self.key, "full"
        )

    def _assemble(self, chain: Sequence[Version], scan: Scan) -> DataFrame:
        base_df, patches = scan(chain[:1]), chain[1:]
        if not patches:
            return base_df
        prior_df = base_df.withColumns(
            {"_version": lit(chain[0].number), "_deleted": lit(False)}
        )
        if patches[:-1]:
            prior_df = prior_df.unionByName(scan(patches[:-1]))
        merged_df = self._current(prior_df, patches, scan).unionByName(
            scan(patches[-1:])
        )
        return merged_df.filter("NOT _deleted").select(base_df.columns)

    def _current(
        self, rows: DataFrame, patches: Sequence[Version], scan: Scan
    ) -> DataFrame:
        """Filter out rows whose key has a higher `_version` in any of `patches`."""
        if not patches:
            return rows
        latest_versions = (
            scan(patches).groupBy(self.key).agg(F.max("_version").alias("_newest"))
        )
        joined_df = self.match(rows, latest_versions, self.key, "left")
        return joined_df.filter("_newest IS NULL OR _newest <= _version").drop(
            "_newest"
        )
