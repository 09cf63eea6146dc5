"""Registry of streaming jobs, mapping each job name to its static tables and input stream."""

from pyspark.sql import DataFrame

from tillwise.operators.suggestions import suggest
from tillwise.sources.arrivals import read_inbox_stream
from tillwise.sources.shop import Shop
from tillwise.streaming import purchases
from tillwise.streaming.job import StreamJob
from tillwise.streaming.requests import RequestFollowUps, ServedRequests
from tillwise.streaming.segments import OnlineKMeansSegments

_PURCHASE_ONLY_JOBS = {
    "spend": purchases.CustomerSpend,
    "history": purchases.PurchaseHistories,
    "pairs": purchases.CoPurchasePairs,
    "segments": OnlineKMeansSegments,
}
_PRODUCT_LOOKUP_JOBS = {
    "enriched": purchases.EnrichedPurchases,
    "weekly": purchases.WeeklyTopProducts,
}

JOB_NAMES = (
    *_PURCHASE_ONLY_JOBS,
    *_PRODUCT_LOOKUP_JOBS,
    "popularity",
    "requests",
    "follow-ups",
)


def create_job(
    name: str, shop: Shop, inbox: str, folder: str
) -> tuple[StreamJob, DataFrame]:
    """Return the named job, which writes to `folder`, and its input stream from `inbox/<table>`."""
    spark = shop.spark

    def read_stream(table: str) -> DataFrame:
        return read_inbox_stream(spark, f"{inbox}/{table}", table)

    if name == "popularity":
        return purchases.ProductPopularity(spark, folder, shop.purchases), read_stream(
            "purchase_feed"
        )
    if name == "requests":
        labels = shop.find("segment_labels")
        suggestions = suggest(shop.customers, shop.catalogue, shop.purchases, labels)
        job = ServedRequests(spark, folder, shop.customers, suggestions)
        return job, read_stream("dashboard_requests")
    if name == "follow-ups":
        combined = RequestFollowUps.combine(
            read_stream("dashboard_requests"), read_stream("purchases")
        )
        return RequestFollowUps(spark, folder, shop.customers), combined
    if name in _PRODUCT_LOOKUP_JOBS:
        return _PRODUCT_LOOKUP_JOBS[name](spark, folder, shop.catalogue), read_stream(
            "purchases"
        )
    return _PURCHASE_ONLY_JOBS[name](spark, folder), read_stream("purchases")
