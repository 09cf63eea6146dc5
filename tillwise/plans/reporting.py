"""Run the six standard warehouse reports and ad hoc SQL reports."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import reports
from tillwise.plans.etl import build_warehouse
from tillwise.session import run_concurrently
from tillwise.sources.scratch import checkpoint
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_TITLES = {
    "top_products": "Ten most bought products",
    "top_customers": "Ten customers who spend most",
    "category_summary": "Most popular categories",
    "top_product_pairs": "Products bought together",
    "city_distribution": "Customers by city",
    "price_band_popularity": "Popularity by price band",
}


@dataclass(frozen=True)
class Report:
    """A materialized report whose rows can be read without recomputation."""

    title: str
    rows: DataFrame
    row_count: int


def run_reports(
    spark: SparkSession, warehouse_folder: str, source_folder: str | None = None
) -> dict[str, Report]:
    """Run the six standard reports, and store each under `reports/` in the warehouse.

    If `source_folder` is given and the warehouse does not exist yet, it is built first.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    if source_folder and warehouse.build_number() is None:
        build_warehouse(spark, source_folder, warehouse_folder)
    tables = warehouse.read()
    customers = tables["customers"]
    catalogue = tables["products"]
    popularity = tables["product_popularity"]
    purchases = tables["enriched_purchases"]
    totals = tables["customer_spend"].join(
        tables["customer_purchase_count"], "customer_id"
    )
    definitions = {
        "top_products": lambda: reports.top_products(popularity, catalogue),
        "top_customers": lambda: reports.top_customers(totals, customers),
        "category_summary": lambda: reports.category_summary(popularity, catalogue),
        "top_product_pairs": lambda: reports.top_product_pairs(purchases, catalogue),
        "city_distribution": lambda: reports.city_distribution(customers),
        "price_band_popularity": lambda: reports.price_band_popularity(
            popularity, catalogue
        ),
    }

    def run_report(name: str) -> Report:
        table = warehouse.output(f"reports/{name}")
        df = definitions[name]()
        table.replace(df.select("rank", *df.drop("rank").columns))
        return _materialize_report(REPORT_TITLES[name], table.read().orderBy("rank"))

    return dict(zip(definitions, run_concurrently(spark, run_report, definitions)))


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    title: str,
    parameters: dict[str, Any] | None = None,
) -> Report:
    """Run a SQL statement with `:name` parameters against `tables`, e.g. from `Warehouse.read`.

    The tables are registered by name as temporary views and remain available in the session.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return _materialize_report(title, checkpoint(spark.sql(statement, parameters)))


def _materialize_report(title: str, df: DataFrame) -> Report:
    report = Report(title, df, df.count())
    log.info("%s: %d rows", title, report.row_count)
    return report
