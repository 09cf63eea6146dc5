"""Approximate aggregates with known error, for metrics whose exact values need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
)

from tillwise.functions.money import zero_if_null
from tillwise.operators.joins import salted_join
from tillwise.operators.pairs import get_top_pairs
from tillwise.operators.segments import filter_labelled

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB per sketch.
SKETCH_PRECISION = 14
ACTIVITY_DAYS = 30
PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

TOP_PAIRS = 100


def _buyer_sketch() -> Column:
    return hll_sketch_agg("customer_id", SKETCH_PRECISION)


def estimate_product_buyers(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each catalogue product's exact `purchase_count` and estimated distinct buyers."""
    metrics = {
        "purchase_count": count("*"),
        "buyer_estimate": hll_sketch_estimate(_buyer_sketch()),
    }
    stats = purchases.groupBy("product_id").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    return catalogue.join(stats, "product_id", "left").select(
        "product_id", *[zero_if_null(name).alias(name) for name in metrics]
    )


def estimate_active_buyers(
    purchases: DataFrame, catalogue: DataFrame, window_days: int = ACTIVITY_DAYS
) -> DataFrame:
    """Compute rolling purchase counts and buyer estimates for each category and day with a sale.

    Lines are scanned once into daily sketches, which are merged over the trailing `window_days`.
    """
    categories = catalogue.filter("category IS NOT NULL").select(
        "product_id", "category"
    )
    lines = purchases.filter("purchase_date IS NOT NULL AND customer_id IS NOT NULL")
    daily_sketches = (
        salted_join(lines, categories, "product_id")
        .groupBy("category", "purchase_date")
        .agg(count("*").alias("lines"), _buyer_sketch().alias("buyers"))
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy("category", date_add("purchase_date", "age").alias("purchase_date"))
        .agg(
            F.min("age").alias("days_since_sale"),
            F.sum("lines").alias("purchase_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
        )
        .filter("days_since_sale = 0")
        .drop("days_since_sale")
        .withColumn("window_start", date_sub("purchase_date", window_days - 1))
    )


def estimate_spend_quantiles(
    totals: DataFrame, labels: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate buyer `spend` at each `percentile` for each segment."""
    quantiles = [percentile / 100 for percentile in percentiles]
    spends = percentile_approx(
        col("total_spend").cast("double"), quantiles, PERCENTILE_ACCURACY
    )
    return (
        totals.join(filter_labelled(labels), "customer_id")
        .groupBy("segment")
        .agg(count("*").alias("buyer_count"), spends.alias("spend"))
        .withColumn("percentile", lit(list(percentiles)))
        .select("segment", "buyer_count", inline(arrays_zip("percentile", "spend")))
    )


def estimate_top_pairs(
    purchases: DataFrame, catalogue: DataFrame, k: int = TOP_PAIRS
) -> DataFrame:
    """Return the top `k` co-purchased product pairs, with an exact `weight_estimate`.

    Tasks emit only per-tile sums, so computing exact weights is cheaper than sampling customers
    in a way that is robust to skew from a dominant account.
    """
    top_pairs = get_top_pairs(purchases, catalogue, k)
    return top_pairs.withColumnRenamed("times_together", "weight_estimate")
