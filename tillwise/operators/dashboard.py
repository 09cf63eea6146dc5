"""Customer dashboard datasets, computed in batch for any number of customers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillwise.functions.dates import export_name
from tillwise.functions.money import rounded_ratio, zero_if_null
from tillwise.functions.text import format_amount
from tillwise.operators.joins import salted_join, salts_by_key
from tillwise.operators.purchases import HISTORY_LENGTH, enrich_purchases, latest_lines
from tillwise.operators.segments import (
    attach_segments,
    filter_labelled,
    summarize_segments,
)
from tillwise.sources.scratch import materialize


def build_name_lookup(customers: DataFrame) -> DataFrame:
    """Map each exact name to its lowest `customer_id` and the number of customers sharing it."""
    return (
        customers.filter("customer_name IS NOT NULL")
        .groupBy("customer_name")
        .agg(
            F.min("customer_id").alias("customer_id"),
            count("*").alias("customer_count"),
        )
    )


def get_requested_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Return `customer_name` and `customer_id` for each distinct requested customer."""
    names = requests.select("customer_name").distinct()
    return (
        build_name_lookup(customers).join(names, "customer_name").drop("customer_count")
    )


def segment_figures(labels: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute each segment's size and mean spend per buyer, rounded to the cent."""
    return summarize_segments(labels, totals).select(
        "segment",
        col("customer_count").alias("segment_size"),
        rounded_ratio(col("segment_spend"), col("buyer_count")).alias(
            "segment_avg_spend"
        ),
    )


def build_customer_profiles(
    customers: DataFrame,
    totals: DataFrame,
    labels: DataFrame | None,
    segment_stats: DataFrame | None = None,
) -> DataFrame:
    """Join each customer's contact details, spend, purchase count and segment statistics.

    Non-buyers get zero spend and purchases. Without `labels`, the segment columns are null. If
    `segment_stats` is precomputed by `segment_figures`, `totals` and `labels` only need to cover
    `customers`.
    """
    if labels is None:
        labels = attach_segments(customers.select("customer_id"), None)
    if segment_stats is None:
        segment_stats = materialize(segment_figures(labels, totals))
    return (
        customers.select("customer_id", "customer_name", "email", "city")
        .join(totals, "customer_id", "left")
        .join(
            salted_join(filter_labelled(labels), segment_stats, "segment"),
            "customer_id",
            "left",
        )
        .withColumns(
            {name: zero_if_null(name) for name in ("total_spend", "purchase_count")}
        )
        .withColumn("spend_text", format_amount(col("total_spend")))
        .withColumn("segment_spend_text", format_amount(col("segment_avg_spend")))
    )


def purchase_history(
    customers: DataFrame,
    purchases: DataFrame,
    catalogue: DataFrame,
    k: int = HISTORY_LENGTH,
) -> DataFrame:
    """Return the latest `k` lines for each of `customers`, with totals and product details."""
    # An inner join is not pushed below the limit, so even the largest account joins only `k` rows.
    recent_lines = latest_lines(purchases, k).join(
        customers.select("customer_id"), "customer_id"
    )
    return enrich_purchases(recent_lines, catalogue)


def get_recommendations_by_name(
    name_lookup: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return the recommendations for each name, or one row with a null rank if it has none."""
    names = name_lookup.select("customer_name", "customer_id")
    return names.join(recommendations.drop("segment"), "customer_id", "left")


def build_request_responses(
    requests: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Join distinct requests to the output of `get_recommendations_by_name`.

    A request without recommendations gets one row with rank 0. `export_name` is set only when an
    export was requested and there are recommendations to export.
    """
    get_salts = partial(salts_by_key, requests, "customer_name")
    responses = salted_join(
        requests.distinct(), recommendations, "customer_name", "left", get_salts
    )
    should_export = col("wants_export") & col("rank").isNotNull()
    return responses.withColumns(
        {
            "export_name": when(should_export, export_name(col("requested_at"))),
            "rank": zero_if_null("rank"),
        }
    )
