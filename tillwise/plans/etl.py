"""The nightly ETL job that builds the eight warehouse tables from the three operational tables."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr, lit

from tillwise.functions.money import line_total, sum_amounts
from tillwise.operators.matrix import matrix_shape
from tillwise.operators.purchases import (
    CELL_KEY,
    attach_product_details,
    aggregate_by_customer_product,
    enrich_purchases,
    get_top_products_per_customer,
)
from tillwise.operators.quality import compute_table_sizes
from tillwise.session import run_concurrently
from tillwise.sources.formats import PARQUET, FileFormat
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Shop, SourceTables
from tillwise.sources.warehouse import WAREHOUSE_TABLES, Warehouse

log = logging.getLogger(__name__)

# The measure whose sum reconciles each table with its sources.
_CONTROL_MEASURES = {
    "customers": "int(city IS NOT NULL)",
    "products": "price",
    "enriched_purchases": "line_total",
    "interactions": "mean_quantity",
    "customer_spend": "total_spend",
    "customer_purchase_count": "purchase_count",
    "customer_top_products": "times_bought",
    "product_popularity": "purchase_count",
}


@dataclass(frozen=True)
class BuildSummary:
    """Statistics for a build. `best_seller` is a popularity row, or None if there are no sales."""

    source_rows: dict[str, int]
    matrix_shape: tuple[int, int]
    best_seller: Row | None


def derive_tables(
    sources: SourceTables, names: Sequence[str] = WAREHOUSE_TABLES
) -> Mapping[str, DataFrame]:
    """Derive the named warehouse tables with at most two full scans of the purchases.

    One scan enriches the purchase lines. The other materializes aggregates per customer and
    product, including null ids, which feed the five aggregate tables. For a large table, the
    customer id column is also sketched to detect hot keys.
    """
    return _LazyDerivedTables(sources, names)


class _LazyDerivedTables(Mapping):
    """A mapping that plans each table on access, so the two scans can run concurrently."""

    def __init__(self, sources: SourceTables, names: Sequence[str]):
        self._sources = sources
        self._names = names
        self._summing = Lock()

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def __getitem__(self, name: str) -> DataFrame:
        customers, catalogue, purchases = self._sources
        purchase_count = F.sum("times_bought").alias("purchase_count")
        match name if name in self._names else None:
            case "customers":
                return customers
            case "products":
                return catalogue
            case "enriched_purchases":
                # Sorted files let a single-customer lookup skip nearly all Parquet pages.
                return enrich_purchases(purchases, catalogue).sortWithinPartitions(
                    "customer_id"
                )
            case "interactions":
                return self._sums_with(*CELL_KEY, "mean_quantity").select(
                    *CELL_KEY, "mean_quantity"
                )
            case "customer_spend":
                total_spend = sum_amounts("spend").alias("total_spend")
                return (
                    self._sums_with("customer_id")
                    .groupBy("customer_id")
                    .agg(total_spend)
                )
            case "customer_purchase_count":
                return (
                    self._sums_with("customer_id")
                    .groupBy("customer_id")
                    .agg(purchase_count)
                )
            case "customer_top_products":
                return get_top_products_per_customer(
                    self._sums_with(*CELL_KEY).select(*CELL_KEY, "times_bought")
                )
            case "product_popularity":
                product_counts = (
                    self._sums_with("product_id")
                    .groupBy("product_id")
                    .agg(purchase_count)
                )
                return attach_product_details(product_counts, catalogue)
        raise KeyError(name)

    def _sums_with(self, *non_null_cols: str) -> DataFrame:
        with self._summing:
            return self._sums.dropna(subset=non_null_cols)

    @cached_property
    def _sums(self) -> DataFrame:
        aggregates = aggregate_by_customer_product(
            self._sources.purchases,
            count("*").alias("times_bought"),
            avg("quantity").alias("mean_quantity"),
            F.sum(line_total()).alias("spend"),
        )
        return (
            materialize(aggregates)
            if len(set(self) - {"customers", "products"}) > 2
            else aggregates
        )


def build_warehouse(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    file_format: FileFormat = PARQUET,
) -> BuildSummary:
    """Replace the eight warehouse tables. Nothing is written if a source or column is missing."""
    shop = Shop(spark, source_folder, file_format)
    warehouse = Warehouse(spark, warehouse_folder)
    warehouse.replace(derive_tables(shop.sources))

    tables = warehouse.read()
    dimensions = {name: tables[name] for name in ("customers", "products")}
    summary_queries = [
        compute_table_sizes(dimensions | {"purchases": tables["enriched_purchases"]}),
        matrix_shape(tables["interactions"]),
        tables["product_popularity"]
        .orderBy(desc("purchase_count"), "product_id")
        .limit(1),
    ]
    sizes, (shape,), best_sellers = run_concurrently(
        spark, lambda df: df.collect(), summary_queries
    )
    summary = BuildSummary(
        {row.table_name: row.row_count for row in sizes},
        tuple(shape),
        best_sellers[0] if best_sellers else None,
    )
    log.info("Built the warehouse at %s: %s", warehouse_folder, summary)
    return summary


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each warehouse table's `row_count` and `control_total` for reconciliation."""
    totals = [
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            expr(
                f"double(coalesce(sum({_CONTROL_MEASURES[name]}), 0)) AS control_total"
            ),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, totals)
