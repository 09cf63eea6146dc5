"""Warehouse storage: eight tables that are rebuilt together, plus downstream job outputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import run_concurrently
from tillwise.sources.files import MissingTableError
from tillwise.sources.stored import StoredTable

WAREHOUSE_TABLES = (
    "customers",
    "products",
    "enriched_purchases",
    "interactions",
    "customer_spend",
    "customer_purchase_count",
    "customer_top_products",
    "product_popularity",
)


class Warehouse:
    """A warehouse whose multi-table reads use one consistent build, even after a partial build."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.model_folder = f"{folder}/segment_model"
        self.segments = self.output("customer_segments")
        self.suggestions = self.output("recommendations")
        self._tables = {name: self.output(name) for name in WAREHOUSE_TABLES}

    def output(self, name: str) -> StoredTable:
        """Return a standalone table in the warehouse directory."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def build_number(self, *names: str) -> int | None:
        """Return the latest build containing all named tables (default: all eight), or None."""
        table_versions = [
            self._tables[name].versions() for name in names or WAREHOUSE_TABLES
        ]
        return max(
            set.intersection(
                *({v.number for v in versions} for versions in table_versions)
            ),
            default=None,
        )

    def read(self, *names: str, build: int | None = None) -> dict[str, DataFrame]:
        """Read the named tables (default: all eight) from `build` or the latest that has them."""
        names = names or WAREHOUSE_TABLES
        build = self._required_build(names) if build is None else build
        tables = run_concurrently(
            self.spark, lambda name: self._tables[name].read(build), names
        )
        return dict(zip(names, tables))

    def current_paths(self) -> dict[str, str]:
        """Return each table's Parquet path, including segments and recommendations if stored."""
        build = self._required_build(WAREHOUSE_TABLES)
        chains = {name: table.chain(build) for name, table in self._tables.items()}
        chains["customer_segments"] = self.segments.chain()
        chains["recommendations"] = self.suggestions.chain()
        return {name: chain[-1].path for name, chain in chains.items() if chain}

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Write a new build, leaving segments, models and recommendations unchanged."""
        build = max(table.next_number() for table in self._tables.values())
        run_concurrently(
            self.spark,
            lambda name: self._tables[name].replace(tables[name], build),
            tables,
        )

    def drop_own_superseded(self) -> None:
        """Delete earlier builds written by this run, provided the current build is complete."""
        if {table.latest() for table in self._tables.values()} == {self.build_number()}:
            for table in self._tables.values():
                table.drop_own_superseded(keep=1)

    def _required_build(self, names: Sequence[str]) -> int:
        build = self.build_number(*names)
        if build is None:
            raise MissingTableError(
                f"no build at {self.folder} holds {', '.join(names)}"
            )
        return build
