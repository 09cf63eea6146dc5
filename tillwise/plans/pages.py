"""Serve customer dashboard pages from stored tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.operators import dashboard
from tillwise.operators.joins import salted_join
from tillwise.operators.purchases import attach_product_details, latest_lines
from tillwise.operators.suggestions import suggest
from tillwise.sources.exports import write_export
from tillwise.sources.key_ranges import build_key_range_filter
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

PAGE_INPUTS = (
    "customers",
    "products",
    "enriched_purchases",
    "customer_spend",
    "customer_purchase_count",
)


class UnknownCustomerError(LookupError):
    """Raised when no customer matches the requested name."""


@dataclass(frozen=True)
class CustomerPage:
    """The dashboard data for one or more customers."""

    card: DataFrame
    suggestions: DataFrame
    history: DataFrame

    def rows(self) -> DataFrame:
        """Union all sections, tagged by `section` and `rank`; missing columns are null."""
        sections = {
            "profile": self.card.withColumn("rank", lit(1)),
            "suggestion": self.suggestions,
            "history": self.history.drop("price"),
        }
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            (df.withColumn("section", lit(name)) for name, df in sections.items()),
        )


class CustomerPageService:
    """Looks up customers in the warehouse's current build and segment table.

    Segment statistics and recommendations depend on all customers, so they are precomputed once per
    build and labels version. A lookup then reads only the requested customers' rows. Without stored
    labels, the segment columns are null and recommendations fall back to global popularity.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse_folder: str,
        segment_table: str = "customer_segments",
    ):
        warehouse = Warehouse(spark, warehouse_folder)
        segments = warehouse.output(segment_table)
        build = warehouse.build_number(*PAGE_INPUTS)
        labels_version = segments.latest()
        tables = warehouse.read(*PAGE_INPUTS, build=build)
        self._customers, catalogue, self._lines, self._spend, self._counts = (
            tables.values()
        )
        self._labels = None if labels_version is None else segments.read(labels_version)

        def read_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
            table = warehouse.output(
                f"pages/{build}-{segment_table}-{labels_version}/{name}"
            )
            if not table.exists():
                table.replace(compute())
            return table.read()

        def compute_recommendations() -> DataFrame:
            recommendations = suggest(
                self._customers, catalogue, self._lines, self._labels
            ).drop("segment")
            return attach_product_details(
                recommendations, catalogue
            ).sortWithinPartitions("customer_id")

        def compute_segment_stats() -> DataFrame:
            return dashboard.segment_figures(self._labels, self._spend)

        self._suggestions = read_or_compute("suggestions", compute_recommendations)
        self._figures = (
            None
            if labels_version is None
            else read_or_compute("segment_figures", compute_segment_stats)
        )

    def of_name(self, name: str) -> CustomerPage:
        """Return the page for an exact name match, using the lowest id if several match."""
        customer_filter = col("customer_id") == self._resolve(name)
        page = self._page(lambda df: df.filter(customer_filter))
        return CustomerPage(
            page.card, page.suggestions.orderBy("rank"), page.history.orderBy("rank")
        )

    def of_names(self, names: DataFrame) -> CustomerPage:
        """Return the page data for each distinct `customer_name`, ignoring unknown names."""
        customer_ids = dashboard.get_requested_customers(names, self._customers).select(
            "customer_id"
        )
        customer_ids = materialize(customer_ids)
        range_filter = build_key_range_filter(customer_ids, "customer_id")
        return self._page(
            lambda df: salted_join(df.filter(range_filter), customer_ids, "customer_id")
        )

    def export(self, name: str, folder: str, requested_at: datetime) -> str:
        """Write a customer's recommendations to a CSV named by request time; return its path."""
        customer_id = self._resolve(name)
        recommendations = self._suggestions.filter(col("customer_id") == customer_id)
        single_partition = recommendations.repartition(1).sortWithinPartitions("rank")
        return write_export(
            single_partition, f"{folder}/customer_{customer_id}", requested_at
        )

    def _resolve(self, name: str) -> int:
        matches = dashboard.build_name_lookup(
            self._customers.filter(col("customer_name") == name)
        )
        if (row := matches.first()) is None:
            raise UnknownCustomerError(f"no customer is named {name!r}")
        return row.customer_id

    def _page(self, filter_customers: Callable[[DataFrame], DataFrame]) -> CustomerPage:
        totals = filter_customers(self._spend).join(
            filter_customers(self._counts), "customer_id"
        )
        labels = None if self._labels is None else filter_customers(self._labels)
        return CustomerPage(
            dashboard.build_customer_profiles(
                filter_customers(self._customers), totals, labels, self._figures
            ),
            filter_customers(self._suggestions),
            latest_lines(filter_customers(self._lines)),
        )
