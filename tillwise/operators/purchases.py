"""Purchase line enrichment and basic aggregations.

Aggregations use map-side partial aggregation or salting, so a hot customer or product does not
overload one task. Null ids are excluded from grouping; unknown ids are kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, desc_nulls_last, lit, pmod

from tillwise.functions.money import line_total, sum_amounts, zero_if_null
from tillwise.operators.joins import salted_join, salts_by_key
from tillwise.operators.ranking import rank_all, top_k_per_group
from tillwise.session import is_broadcastable
from tillwise.sources.schemas import PRODUCT_DETAILS

CELL_KEY = ["customer_id", "product_id"]
TOP_PRODUCTS_PER_CUSTOMER = 3
HISTORY_LENGTH = 20


def attach_product_details(
    df: DataFrame, catalogue: DataFrame, how: str = "left"
) -> DataFrame:
    """Add name, category and list price; an inner join drops null and unknown products."""
    details = catalogue.select("product_id", *PRODUCT_DETAILS)
    return salted_join(df, details, "product_id", how).select(
        *df.columns, *PRODUCT_DETAILS
    )


def filter_to_catalogue(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Keep the rows whose product is in the catalogue."""
    return salted_join(df, catalogue.select("product_id"), "product_id", "left_semi")


def enrich_purchases(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add `line_total` and product details to every purchase line."""
    return attach_product_details(
        purchases.withColumn("line_total", line_total()), catalogue
    )


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Compute `total_spend` and `purchase_count` per buyer. Supports streaming DataFrames."""
    return (
        purchases.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            sum_amounts(line_total()).alias("total_spend"),
            count("*").alias("purchase_count"),
        )
    )


def compute_product_frequency(purchases: DataFrame) -> DataFrame:
    """Count lines per customer and product as `times_bought`, regardless of quantity."""
    identified_lines = purchases.filter(
        "customer_id IS NOT NULL AND product_id IS NOT NULL"
    )
    return identified_lines.groupBy(CELL_KEY).agg(count("*").alias("times_bought"))


def aggregate_by_customer_product(
    purchases: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by customer and product, including null ids, and cluster the output by customer.

    This lets downstream per-customer sums and rankings reduce their data before shuffling, at any
    table size. Hot customers are detected with a frequency sketch and salted by product.
    """
    salts = (
        lit(1)
        if is_broadcastable(purchases)
        else salts_by_key(purchases, "customer_id")
    )
    return (
        purchases.withColumn("_salt", pmod(F.hash("product_id"), salts))
        .repartition("customer_id", "_salt")
        .groupBy(*CELL_KEY, "_salt")
        .agg(*agg_exprs)
        .drop("_salt")
        .sortWithinPartitions("customer_id")
    )


def get_basket_items(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per customer and catalogue product; a basket covers all of their purchases."""
    return compute_product_frequency(
        filter_to_catalogue(purchases.select(CELL_KEY), catalogue)
    ).select(CELL_KEY)


def get_top_products_per_customer(
    frequency: DataFrame, k: int = TOP_PRODUCTS_PER_CUSTOMER
) -> DataFrame:
    """Return each buyer's top `k` rows of `compute_product_frequency` by `times_bought`."""
    return top_k_per_group(
        frequency, "customer_id", [desc("times_bought"), "product_id"], k
    )


def product_popularity(purchases: DataFrame) -> DataFrame:
    """Count lines per sold product as `purchase_count`, including anonymous purchases."""
    lines_with_product = purchases.filter("product_id IS NOT NULL")
    return lines_with_product.groupBy("product_id").agg(
        count("*").alias("purchase_count")
    )


def rank_by_popularity(popularity: DataFrame) -> DataFrame:
    """Add each product's `rank` by descending `purchase_count`."""
    return rank_all(popularity, [desc("purchase_count"), "product_id"])


def attach_purchase_counts(catalogue: DataFrame, popularity: DataFrame) -> DataFrame:
    """Add `purchase_count` to every catalogue product, defaulting to 0 if unsold."""
    counts = popularity.select("product_id", "purchase_count")
    joined = catalogue.join(counts, "product_id", "left")
    return joined.withColumn("purchase_count", zero_if_null("purchase_count"))


def latest_lines(lines: DataFrame, k: int = HISTORY_LENGTH) -> DataFrame:
    """Return each buyer's `k` latest lines with their `rank`; null dates sort last."""
    order_by = [desc_nulls_last("purchase_date"), desc("purchase_id")]
    return top_k_per_group(
        lines.filter("customer_id IS NOT NULL"), "customer_id", order_by, k
    )
