"""Streaming jobs that process dashboard requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, explode, sequence
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.money import line_total, sum_amounts, zero_if_null
from tillwise.operators.dashboard import get_recommendations_by_name, build_name_lookup
from tillwise.operators.joins import salted_join
from tillwise.sources.key_ranges import build_key_range_filter
from tillwise.sources.scratch import materialize
from tillwise.sources.stored import UpsertTable, SumTable
from tillwise.streaming.job import MicroBatchJob, StreamJob, deduplicate_stream

FOLLOW_UP_DAYS = 7

_REQUEST_COLUMNS = ["request_id", "customer_id", "request_day"]
_FOLLOW_UP_KEY = ["customer_id", "request_id"]
_WINDOW_KEY = ["customer_id", "request_day"]


class ServedRequests(StreamJob):
    """Deduplicates requests and joins them to recommendations by customer name.

    Recommendations come from a snapshot taken when the job is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        suggestions: DataFrame,
    ):
        super().__init__(spark, folder)
        recommendations = get_recommendations_by_name(
            build_name_lookup(customers), suggestions
        )
        self.answers = materialize(recommendations.filter("rank IS NOT NULL"))
        self.path = f"{folder}/served_requests"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        requests = deduplicate_stream(
            stream.select("request_id", "customer_name"), "request_id"
        )
        responses = salted_join(requests, self.answers, "customer_name")
        return responses.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


class RequestFollowUps(MicroBatchJob):
    """Maintains the customer's purchase count and revenue for the `days` days after each request.

    A stream-stream join would keep every purchase line in state indefinitely and fan out for
    customers with many lines and requests. Instead, lines are pre-aggregated by customer and day,
    and each batch recomputes only new requests and those whose window its purchases may affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        days: int = FOLLOW_UP_DAYS,
    ):
        super().__init__(spark, folder)
        self.days = days
        self.directory = materialize(
            build_name_lookup(customers).drop("customer_count")
        )
        self.daily_sales = SumTable(
            spark, f"{folder}/daily_sales", ["customer_id", "day"]
        )
        self.table = UpsertTable(spark, f"{folder}/request_follow_ups", _FOLLOW_UP_KEY)

    @staticmethod
    def combine(requests: DataFrame, purchases: DataFrame) -> DataFrame:
        """Union both streams into the job's input. Purchase rows have a null `request_id`."""
        request_events = requests.selectExpr(
            "request_id", "customer_name", "date(requested_at) AS day"
        )
        purchase_events = purchases.filter(
            "customer_id IS NOT NULL AND purchase_date IS NOT NULL"
        ).select(
            "customer_id",
            col("purchase_date").alias("day"),
            line_total().alias("revenue"),
        )
        return request_events.unionByName(purchase_events, allowMissingColumns=True)

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("request_id", "customer_name", "customer_id", "day").agg(
            count("*").alias("purchase_count"), sum_amounts("revenue").alias("revenue")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        sales = batch.filter("request_id IS NULL").drop("request_id", "customer_name")
        self.daily_sales.append(sales, version)
        requests = materialize(self._affected_requests(batch, sales, version))
        customer_ids = requests.select("customer_id").distinct()
        customer_sales = self.daily_sales.find(version, among=customer_ids)
        window_dates = sequence(
            date_add("request_day", 1), date_add("request_day", self.days)
        )
        totals = (
            requests.select(_WINDOW_KEY)
            .distinct()
            .withColumn("day", explode(window_dates))
            .join(customer_sales, ["customer_id", "day"], "left")
            .groupBy(_WINDOW_KEY)
            .agg(
                zero_if_null(F.sum("purchase_count")).alias("purchase_count"),
                sum_amounts("revenue").alias("revenue"),
            )
        )
        self.table.upsert(salted_join(requests, totals, _WINDOW_KEY), version)

    def result(self) -> DataFrame:
        return self.table.read()

    def _affected_requests(
        self, batch: DataFrame, sales: DataFrame, version: int
    ) -> DataFrame:
        request_events = batch.selectExpr(
            "request_id", "customer_name", "day AS request_day"
        )
        new_requests = salted_join(
            request_events, self.directory, "customer_name"
        ).select(_REQUEST_COLUMNS)
        existing = self.table.find(as_of=version - 1)
        if existing is None:
            return new_requests
        date_ranges = sales.groupBy("customer_id").agg(
            date_sub(F.min("day"), self.days).alias("earliest"),
            F.max("day").alias("last_sale"),
        )
        candidates = existing.filter(build_key_range_filter(sales, "customer_id"))
        stale_requests = salted_join(candidates, date_ranges, "customer_id").filter(
            "request_day >= earliest AND request_day < last_sale"
        )
        return new_requests.union(stale_requests.select(_REQUEST_COLUMNS)).distinct()
