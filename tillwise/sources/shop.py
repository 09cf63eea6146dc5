"""Read and write a shop's directory of source tables."""

from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.session import tune_partitioning_for, run_concurrently
from tillwise.sources import files
from tillwise.sources.formats import PARQUET, FileFormat, require_columns
from tillwise.sources.schemas import OPERATIONAL_TABLES, SOURCE_SCHEMAS
from tillwise.sources.scratch import split_if_oversized
from tillwise.sources.versions import VersionedDirectory


def conform_to_schema(
    df: DataFrame, name: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform external data to source table `name`: rename and cast columns and drop extras."""
    schema = SOURCE_SCHEMAS[name]
    renamed_df = df.withColumnsRenamed(dict(renames or {}))
    require_columns(name, schema, renamed_df.columns)
    return renamed_df.select(
        *[col(field.name).cast(field.dataType) for field in schema]
    )


class SourceTables(NamedTuple):
    """The three tables that a warehouse is derived from."""

    customers: DataFrame
    catalogue: DataFrame
    purchases: DataFrame


class Shop:
    """A shop's source tables, each loaded and validated against its schema on first use.

    A table is either published by `write`, or delivered by an external system as a file or
    directory named like `purchases.parquet`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self.folder = folder
        self.file_format = file_format

    @classmethod
    def write(
        cls,
        spark: SparkSession,
        folder: str,
        file_format: FileFormat = PARQUET,
        drop_superseded: bool = False,
        **tables: DataFrame,
    ) -> "Shop":
        """Overwrite the given tables in `folder` without cleaning or renaming, and return a `Shop`.

        CSV and JSON are gzipped unless the format's `compression` option overrides it.
        With `drop_superseded`, older versions written by this run are deleted.
        """
        conformed = {name: conform_to_schema(df, name) for name, df in tables.items()}

        def overwrite_table(name: str) -> None:
            target = VersionedDirectory(spark, f"{folder}/{name}")
            target.publish(
                lambda path: file_format.compressed().write(conformed[name], path)
            )
            if drop_superseded:
                target.drop_own_superseded(keep=1)

        run_concurrently(spark, overwrite_table, tables)
        return cls(spark, folder, file_format)

    def locate(self, name: str) -> str:
        """Return the path of a table's data file or directory."""
        chain = VersionedDirectory(self.spark, f"{self.folder}/{name}").chain()
        if chain:
            return chain[-1].path
        external_path = f"{self.folder}/{name}.{self.file_format.name}"
        if not files.exists(self.spark, external_path):
            raise files.MissingTableError(f"table {name} is missing from {self.folder}")
        return external_path

    def table(self, name: str) -> DataFrame:
        """Read a source table by name."""
        df = self.file_format.read(self.spark, self.locate(name), SOURCE_SCHEMAS[name])
        return tune_partitioning_for(df)

    def find(self, name: str) -> DataFrame | None:
        """Read an optional table, returning None if it is missing. Other errors propagate."""
        try:
            return self.table(name)
        except files.MissingTableError:
            return None

    def operational_tables(self) -> dict[str, DataFrame]:
        """Return customers, products and purchases, keyed by table name."""
        return {name: getattr(self, name) for name in OPERATIONAL_TABLES}

    @property
    def sources(self) -> SourceTables:
        """Customers, catalogue and purchases. Raises if a table or column is missing."""
        return SourceTables(self.customers, self.catalogue, self.split_purchases)

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer account."""
        return self.table("customers")

    @cached_property
    def products(self) -> DataFrame:
        """One row per product on sale, keyed by `id`."""
        return self.table("products")

    @cached_property
    def catalogue(self) -> DataFrame:
        """Products with `id` renamed to `product_id`, the join key used by all other tables."""
        return self.products.withColumnRenamed("id", "product_id")

    @cached_property
    def purchases(self) -> DataFrame:
        """One row per purchase line. Duplicate rows count as separate lines."""
        return self.table("purchases")

    @cached_property
    def split_purchases(self) -> DataFrame:
        """Purchases in splits small enough for a task to sort or group, for any source layout."""
        return split_if_oversized(self.purchases)

    @cached_property
    def segment_labels(self) -> DataFrame:
        """The recorded marketing segment for each customer account."""
        return self.table("segment_labels")

    @cached_property
    def purchase_feed(self) -> DataFrame:
        """Change feed of new, corrected and cancelled lines since the `purchases` snapshot."""
        return self.table("purchase_feed")

    @cached_property
    def dashboard_requests(self) -> DataFrame:
        """Dashboard requests to look up a customer by name."""
        return self.table("dashboard_requests")
