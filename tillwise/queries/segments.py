"""Customer and product queries based on stored segment labels, plus RFM scoring."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import segments
from tillwise.operators.purchases import customer_totals
from tillwise.operators.rfm import compute_rfm_scores
from tillwise.plans.segmentation import store_segments
from tillwise.queries.common import SPEND_EXPR, TOTALS_CTE, conform_to_schema
from tillwise.queries.sources import PURCHASE_SCHEMA
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.shop import Shop
from tillwise.sources.warehouse import Warehouse


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all customers with their segment to the warehouse and return the table."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    return store_segments(warehouse, shop.customers, shop.segment_labels)


CUSTOMER_SEGMENTS_SQL = "FROM customers LEFT JOIN segment_labels USING (customer_id)"


def segment_member_purchases(
    spark: SparkSession, data_dir: str, segment: int | None = None
) -> DataFrame:
    """Return all purchases by customers in `segment`, which defaults to the largest segment."""
    shop = Shop(spark, data_dir)
    if segment is None:
        segment = segments.find_largest_segment(shop.segment_labels)
    purchases_df = segments.filter_by_segment(
        shop.purchases, shop.segment_labels, segment
    )
    return conform_to_schema(purchases_df, f"segment int, {PURCHASE_SCHEMA}")


SEGMENT_MEMBER_PURCHASES_SQL = """
    SELECT segment, purchase_id, customer_id, product_id, purchase_date, quantity,
           unit_price::DOUBLE AS unit_price
    FROM purchases JOIN segment_labels USING (customer_id)
    WHERE segment = (
        SELECT segment FROM segment_labels WHERE segment IS NOT NULL
        GROUP BY segment ORDER BY count(*) DESC, segment LIMIT 1
    )
"""


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's customer count, buyer count and average spend per buyer."""
    shop = Shop(spark, data_dir)
    return conform_to_schema(
        segments.summarize_segments(
            shop.segment_labels, customer_totals(shop.purchases)
        ),
        "segment int, customer_count bigint, buyer_count bigint, avg_spend double",
    )


SEGMENT_SUMMARY_SQL = f"""
    WITH {TOTALS_CTE}
    SELECT segment, count(*) AS customer_count, count(spend) AS buyer_count,
           avg(spend)::DOUBLE AS avg_spend
    FROM segment_labels LEFT JOIN totals USING (customer_id)
    WHERE segment IS NOT NULL GROUP BY segment
"""


def segment_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 cities by customer count in each segment."""
    shop = Shop(spark, data_dir)
    cities_df = segments.get_top_cities(
        segments.attach_segments(shop.customers, shop.segment_labels)
    )
    return conform_to_schema(
        cities_df, "segment int, rank int, city string, customer_count bigint"
    )


SEGMENT_TOP_CITIES_SQL = """
    SELECT segment,
           row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, city)::INT AS rank,
           city, count(*) AS customer_count
    FROM customers JOIN segment_labels USING (customer_id)
    WHERE segment IS NOT NULL AND city IS NOT NULL GROUP BY segment, city QUALIFY rank <= 3
"""


def segment_product_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by purchase count within each segment."""
    shop = Shop(spark, data_dir)
    return segments.compute_segment_product_frequency(
        shop.purchases, shop.segment_labels
    )


SEGMENT_PRODUCT_FREQUENCY_SQL = """
    SELECT segment, product_id, count(*) AS frequency,
           row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, product_id)::INT AS rank
    FROM purchases JOIN segment_labels USING (customer_id)
    WHERE segment IS NOT NULL AND product_id IS NOT NULL GROUP BY segment, product_id
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return conform_to_schema(
        compute_rfm_scores(Shop(spark, data_dir).purchases),
        "customer_id bigint, recency_days int, purchase_count bigint, total_spend double, "
        "recency_score int, frequency_score int, spend_score int",
    )


def _rfm_score_sql(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


CUSTOMER_RFM_SCORES_SQL = f"""
    WITH buyers AS (
        SELECT customer_id, count(*) AS purchase_count, {SPEND_EXPR} AS spend,
               ((SELECT max(purchase_date) FROM purchases) - max(purchase_date))::INT recency_days
        FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
    SELECT customer_id, recency_days, purchase_count, spend::DOUBLE AS total_spend,
           {_rfm_score_sql("recency_days DESC NULLS FIRST")} AS recency_score,
           {_rfm_score_sql("purchase_count")} AS frequency_score,
           {_rfm_score_sql("spend")} AS spend_score
    FROM buyers
"""
