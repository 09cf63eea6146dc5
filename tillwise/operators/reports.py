"""Standard business reports, built from aggregates such as those stored in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    try_divide,
    when,
)

from tillwise.functions.money import (
    HIGH_PRICE_THRESHOLD,
    MEDIUM_PRICE_THRESHOLD,
    average_ticket,
    price_band,
    rounded_ratio,
)
from tillwise.functions.text import capitalize_name, format_amount, format_percentage
from tillwise.operators.pairs import attach_to_both_sides, get_top_pairs
from tillwise.operators.purchases import (
    attach_product_details,
    attach_purchase_counts,
    filter_to_catalogue,
    compute_product_frequency,
)
from tillwise.operators.ranking import rank_all, top_k, top_k_per_group

REPORT_LENGTH = 10


def top_products(
    popularity: DataFrame, catalogue: DataFrame, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return the top `k` catalogue products by purchase count."""
    counts = popularity.select("product_id", "purchase_count")
    sold_products = attach_product_details(counts, catalogue, "inner")
    return top_k(sold_products, [desc("purchase_count"), "product_id"], k)


def _join_customer_totals(totals: DataFrame, customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_name", "city").join(
        totals, "customer_id"
    )


def top_customers(
    totals: DataFrame, customers: DataFrame, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return the top `k` known customers by total spend, with their `avg_ticket`."""
    ranked = top_k(
        _join_customer_totals(totals, customers),
        [desc("total_spend"), "customer_id"],
        k,
    )
    return ranked.withColumn("avg_ticket", average_ticket())


def customer_value(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank all known buyers by spend, adding `running_spend` to show revenue concentration."""
    ranked = rank_all(
        _join_customer_totals(totals, customers),
        [desc("total_spend"), "customer_id"],
        running={"running_spend": "total_spend"},
    )
    return ranked.withColumn("avg_ticket", average_ticket())


def category_summary(popularity: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the product count, purchase count and mean list price per category.

    Unsold products are included.
    """
    categories = (
        attach_purchase_counts(catalogue, popularity)
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            F.sum("purchase_count").alias("purchase_count"),
            try_divide(F.sum("price").cast("double"), count("price")).alias(
                "avg_price"
            ),
        )
    )
    return rank_all(categories, [desc("purchase_count"), asc_nulls_last("category")])


def top_product_pairs(
    purchases: DataFrame, catalogue: DataFrame, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return the `k` catalogue product pairs most often bought by the same customer, with names."""
    pairs = get_top_pairs(purchases, catalogue, k)
    named_pairs = attach_to_both_sides(
        pairs, catalogue.withColumnRenamed("product_name", "name"), "name"
    )
    return named_pairs.select(
        "rank", "product_a", "product_b", "name_a", "name_b", "times_together"
    )


def city_distribution(customers: DataFrame) -> DataFrame:
    """Count customers per city, with a `percentage` of the total and a pie chart `chart_label`.

    The chart excludes customers with a null city, so its percentages use a smaller denominator.
    """
    total_count, count_with_city = customers.agg(count("*"), count("city")).first()
    numerator = col("customer_count") * 100
    chart_share = rounded_ratio(numerator, lit(count_with_city).cast("long"), places=1)
    city_counts = customers.groupBy("city").agg(count("*").alias("customer_count"))
    return rank_all(
        city_counts, [desc("customer_count"), asc_nulls_last("city")]
    ).withColumns(
        {
            "percentage": rounded_ratio(numerator, lit(total_count).cast("long")),
            "chart_label": when(
                col("city").isNotNull(), format_percentage(chart_share)
            ),
        }
    )


def price_band_popularity(
    popularity: DataFrame,
    catalogue: DataFrame,
    medium_threshold: float = MEDIUM_PRICE_THRESHOLD,
    high_threshold: float = HIGH_PRICE_THRESHOLD,
) -> DataFrame:
    """Count sold catalogue products and their purchases per price band, ranked by band name."""
    sold_products = popularity.select("product_id", "purchase_count").join(
        catalogue, "product_id"
    )
    band = price_band(col("price"), medium_threshold, high_threshold).alias(
        "price_band"
    )
    band_counts = sold_products.groupBy(band).agg(
        count("*").alias("product_count"),
        F.sum("purchase_count").alias("purchase_count"),
    )
    return top_k(band_counts, ["price_band"], 3)


def build_product_cards(popularity: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add shop page fields: display name, formatted price, price band and purchase count."""
    return attach_purchase_counts(catalogue, popularity).withColumns(
        {
            "display_name": capitalize_name(col("product_name")),
            "price_text": format_amount(col("price"), thousands=False),
            "price_band": price_band(col("price")),
        }
    )


def get_top_products_per_city(
    purchases: DataFrame,
    customers: DataFrame,
    catalogue: DataFrame,
    k: int = REPORT_LENGTH,
) -> DataFrame:
    """Return each city's top `k` catalogue products by purchases, with distinct buyer counts."""
    customer_cities = customers.filter("city IS NOT NULL").select("customer_id", "city")
    sales = (
        compute_product_frequency(filter_to_catalogue(purchases, catalogue))
        .join(customer_cities, "customer_id")
        .groupBy("city", "product_id")
        .agg(
            F.sum("times_bought").alias("purchase_count"),
            count("*").alias("buyer_count"),
        )
    )
    ranked = top_k_per_group(sales, "city", [desc("purchase_count"), "product_id"], k)
    return attach_product_details(ranked, catalogue)
