"""Streaming jobs that incrementally maintain tables derived from purchase lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.dates import week_start
from tillwise.functions.money import average_ticket, line_total
from tillwise.operators.changes import compute_popularity_deltas
from tillwise.operators.pairs import PAIR_KEY, compute_pair_weight_deltas
from tillwise.operators.purchases import (
    CELL_KEY,
    HISTORY_LENGTH,
    attach_product_details,
    customer_totals,
    enrich_purchases,
    filter_to_catalogue,
    latest_lines,
    compute_product_frequency,
    product_popularity,
    rank_by_popularity,
)
from tillwise.operators.ranking import top_k_per_group
from tillwise.operators.reports import REPORT_LENGTH
from tillwise.plans.change_log import ChangeLog
from tillwise.sources.scratch import materialize
from tillwise.sources.stored import UpsertTable, StoredTable, SumTable, sum_by_key
from tillwise.streaming.job import MicroBatchJob, StreamJob, deduplicate_stream


class EnrichedPurchases(StreamJob):
    """Writes deduplicated purchase lines enriched with line totals and product details."""

    def __init__(self, spark: SparkSession, folder: str, catalogue: DataFrame):
        super().__init__(spark, folder)
        self.catalogue = catalogue
        self.path = f"{folder}/enriched_purchases"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        enriched = enrich_purchases(
            deduplicate_stream(stream, "purchase_id"), self.catalogue
        )
        return enriched.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


class CustomerSpend(MicroBatchJob):
    """Maintains total spend, line count and average ticket per customer.

    Each batch upserts only the customers it contains.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/customer_spend", ["customer_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return customer_totals(stream).withColumn("avg_ticket", average_ticket())

    def apply(self, batch: DataFrame, version: int) -> None:
        self.table.upsert(batch, version)

    def result(self) -> DataFrame:
        return self.table.read()


class WeeklyTopProducts(MicroBatchJob):
    """Maintains the top `k` products per week. Late-arriving lines update their purchase week."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalogue: DataFrame,
        k: int = REPORT_LENGTH,
    ):
        super().__init__(spark, folder)
        self.catalogue = catalogue
        self.k = k
        self.table = UpsertTable(spark, f"{folder}/weekly_top_products", ["week_start"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_lines = stream.filter(
            "purchase_date IS NOT NULL AND product_id IS NOT NULL"
        )
        week = week_start("purchase_date").alias("week_start")
        return valid_lines.groupBy(week, "product_id").agg(
            count("*").alias("purchase_count")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        # Counts only increase, so ranking the previous top k plus the updated products is enough.
        counts = filter_to_catalogue(batch, self.catalogue)
        previous_top_k = self.table.find(
            version - 1, among=batch.select("week_start").distinct()
        )
        if previous_top_k is not None:
            counts = (
                counts.unionByName(previous_top_k.select(counts.columns))
                .groupBy("week_start", "product_id")
                .agg(F.max("purchase_count").alias("purchase_count"))
            )
        order_by = [desc("purchase_count"), "product_id"]
        top_k = top_k_per_group(counts, "week_start", order_by, self.k)
        self.table.upsert(attach_product_details(top_k, self.catalogue), version)

    def result(self) -> DataFrame:
        return self.table.read()


class PurchaseHistories(MicroBatchJob):
    """Maintains the latest `k` purchase lines per customer.

    Older lines are discarded because they can never re-enter the latest `k`.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = HISTORY_LENGTH):
        super().__init__(spark, folder)
        self.k = k
        self.table = UpsertTable(spark, f"{folder}/purchase_history", ["customer_id"])

    def apply(self, batch: DataFrame, version: int) -> None:
        existing = self.table.find(
            version - 1, among=batch.select("customer_id").distinct()
        )
        lines = (
            batch
            if existing is None
            else batch.unionByName(existing.select(batch.columns))
        )
        histories = latest_lines(lines, self.k).withColumn("line_total", line_total())
        self.table.upsert(histories, version)

    def result(self) -> DataFrame:
        return self.table.read()


class CoPurchasePairs(MicroBatchJob):
    """Maintains co-purchase pair weights incrementally from each batch's basket changes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.baskets = SumTable(spark, f"{folder}/baskets", CELL_KEY)
        self.table = UpsertTable(spark, f"{folder}/co_purchase_pairs", PAIR_KEY)

    def condense(self, batch: DataFrame) -> DataFrame:
        return compute_product_frequency(batch)

    def apply(self, batch: DataFrame, version: int) -> None:
        existing = self.baskets.find(
            version - 1, among=batch.select("customer_id").distinct()
        )
        previous_baskets = batch.limit(0) if existing is None else materialize(existing)
        self.table.add(
            materialize(compute_pair_weight_deltas(previous_baskets, batch)),
            version,
            "times_together",
        )
        self.baskets.append(batch, version)

    def result(self) -> DataFrame:
        return self.table.read()


class ProductPopularity(MicroBatchJob):
    """Maintains the product popularity ranking from a purchases snapshot and its change feed."""

    def __init__(self, spark: SparkSession, folder: str, purchases: DataFrame):
        super().__init__(spark, folder)
        self.log = ChangeLog(purchases, f"{folder}/change_log")
        self.table = StoredTable(spark, f"{folder}/product_popularity")

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.table.exists():
            self.table.replace(
                rank_by_popularity(product_popularity(self.log.purchases))
            )
        return stream

    def apply(self, batch: DataFrame, version: int) -> None:
        self.log.record(batch, version)
        deltas = compute_popularity_deltas(self.log.movements(since=version - 1))
        previous_counts = self.table.read(as_of=version - 1).drop("rank")
        counts = sum_by_key(previous_counts.unionByName(deltas), ["product_id"])
        self.table.replace(
            rank_by_popularity(counts.filter("purchase_count > 0")), version
        )
        self.table.drop_own_superseded()

    def result(self) -> DataFrame:
        return self.table.read()
