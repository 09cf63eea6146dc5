"""Approximate aggregations with known error bounds that avoid large shuffles."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import estimates
from tillwise.operators.purchases import customer_totals
from tillwise.queries.common import conform_to_schema
from tillwise.sources.shop import Shop


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's approximate distinct buyer count and exact line item count."""
    shop = Shop(spark, data_dir)
    return estimates.estimate_product_buyers(shop.purchases, shop.catalogue)


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over a rolling 30-day window for each day and category."""
    shop = Shop(spark, data_dir)
    return conform_to_schema(
        estimates.estimate_active_buyers(shop.purchases, shop.catalogue),
        "category string, purchase_date date, window_start date, purchase_count bigint, "
        "buyer_estimate bigint",
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's median and other spend percentiles, which are robust to outliers."""
    shop = Shop(spark, data_dir)
    return conform_to_schema(
        estimates.estimate_spend_quantiles(
            customer_totals(shop.purchases), shop.segment_labels
        ),
        "segment int, percentile int, buyer_count bigint, spend double",
    )


def approx_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 co-purchase pairs of catalogue products with their estimated weights."""
    shop = Shop(spark, data_dir)
    return conform_to_schema(
        estimates.estimate_top_pairs(shop.purchases, shop.catalogue),
        "rank int, product_a bigint, product_b bigint, weight_estimate bigint",
    )
