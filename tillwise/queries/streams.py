"""Queries that replay stored tables through the streaming jobs and return the final output."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.suggestions import suggest
from tillwise.queries.affinity import CO_PURCHASE_PAIRS_SQL
from tillwise.queries.common import (
    MERGED_CTE,
    SPEND_EXPR,
    TOTALS_CTE,
    rounded_ratio_sql,
    conform_to_schema,
)
from tillwise.queries.dashboard import (
    CUSTOMER_BY_NAME_SQL,
    LATEST_LINES_CTE,
    SERVE_DASHBOARD_REQUESTS_SQL,
)
from tillwise.queries.warehouse import ENRICHED_PURCHASE_SCHEMA, ENRICHED_PURCHASES_SQL
from tillwise.sources.arrivals import replay_as_stream
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.shop import Shop
from tillwise.streaming import purchases, requests, segments


def stream_enriched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming purchases and write them with line totals and product details."""
    shop = Shop(spark, data_dir)
    job = purchases.EnrichedPurchases(
        spark, new_scratch_path(spark, "stream"), shop.catalogue
    )
    return conform_to_schema(
        job.catch_up(replay_as_stream(shop, "purchases", job.folder)),
        ENRICHED_PURCHASE_SCHEMA,
    )


STREAM_ENRICHED_PURCHASES_SQL = f"SELECT DISTINCT * FROM ({ENRICHED_PURCHASES_SQL})"


def stream_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each buyer's total spend, purchase count and average ticket."""
    job = purchases.CustomerSpend(spark, new_scratch_path(spark, "stream"))
    return conform_to_schema(
        job.catch_up(replay_as_stream(Shop(spark, data_dir), "purchases", job.folder)),
        "customer_id bigint, total_spend double, purchase_count bigint, avg_ticket double",
    )


STREAM_CUSTOMER_SPEND_SQL = f"""
    WITH {TOTALS_CTE}
    SELECT customer_id, spend::DOUBLE AS total_spend, purchase_count,
           {rounded_ratio_sql("spend", "purchase_count")} AS avg_ticket
    FROM totals
"""


def stream_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the product ranking from a change feed of purchase inserts, updates and deletes."""
    shop = Shop(spark, data_dir)
    job = purchases.ProductPopularity(
        spark, new_scratch_path(spark, "stream"), shop.purchases
    )
    ranking_df = job.catch_up(replay_as_stream(shop, "purchase_feed", job.folder))
    return conform_to_schema(
        ranking_df, "product_id bigint, purchase_count bigint, rank int"
    )


STREAM_PRODUCT_POPULARITY_SQL = f"""
    WITH {MERGED_CTE}
    SELECT product_id, count(*) AS purchase_count,
           row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS rank
    FROM merged WHERE product_id IS NOT NULL GROUP BY product_id
"""


def stream_weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 10 products per week, updating past weeks for late-arriving purchases."""
    shop = Shop(spark, data_dir)
    job = purchases.WeeklyTopProducts(
        spark, new_scratch_path(spark, "stream"), shop.catalogue
    )
    return conform_to_schema(
        job.catch_up(replay_as_stream(shop, "purchases", job.folder)),
        "week_start date, rank int, product_id bigint, product_name string, purchase_count bigint",
    )


STREAM_WEEKLY_TOP_PRODUCTS_SQL = """
    WITH weekly AS (
        SELECT date_trunc('week', purchase_date)::DATE AS week_start, product_id, product_name,
               count(*) AS purchase_count
        FROM purchases JOIN products ON id = product_id WHERE purchase_date IS NOT NULL GROUP BY ALL
    )
    SELECT week_start,
           row_number() OVER (
               PARTITION BY week_start ORDER BY purchase_count DESC, product_id
           )::INT AS rank,
           product_id, product_name, purchase_count
    FROM weekly QUALIFY rank <= 10
"""


def stream_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each buyer's 20 most recent purchases from an out-of-order stream."""
    job = purchases.PurchaseHistories(spark, new_scratch_path(spark, "stream"))
    return conform_to_schema(
        job.catch_up(replay_as_stream(Shop(spark, data_dir), "purchases", job.folder)),
        "customer_id bigint, rank int, purchase_id bigint, purchase_date date, product_id bigint, "
        "quantity int, line_total double",
    )


STREAM_PURCHASE_HISTORY_SQL = f"""
    WITH {LATEST_LINES_CTE} SELECT * EXCLUDE (product_name, category, unit_price) FROM latest_lines
"""


def stream_co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update co-purchase weights by pairing new purchases with earlier ones."""
    job = purchases.CoPurchasePairs(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(
        replay_as_stream(Shop(spark, data_dir), "purchases", job.folder)
    )


STREAM_CO_PURCHASE_PAIRS_SQL = CO_PURCHASE_PAIRS_SQL


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming dashboard requests and serve the customer's suggestions for each."""
    shop = Shop(spark, data_dir)
    suggestions_df = suggest(
        shop.customers, shop.catalogue, shop.purchases, shop.segment_labels
    )
    job = requests.ServedRequests(
        spark, new_scratch_path(spark, "stream"), shop.customers, suggestions_df
    )
    return conform_to_schema(
        job.catch_up(replay_as_stream(shop, "dashboard_requests", job.folder)),
        "request_id bigint, rank int, customer_id bigint, product_id bigint, score bigint, "
        "method string",
    )


STREAM_SERVE_REQUESTS_SQL = f"""
    SELECT * EXCLUDE export_name FROM ({SERVE_DASHBOARD_REQUESTS_SQL}) WHERE rank > 0
"""


def stream_request_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the customer's purchases in the seven days after each dashboard request."""
    shop = Shop(spark, data_dir)
    job = requests.RequestFollowUps(
        spark, new_scratch_path(spark, "stream"), shop.customers
    )
    request_stream = replay_as_stream(shop, "dashboard_requests", job.folder)
    combined_stream = job.combine(
        request_stream, replay_as_stream(shop, "purchases", job.folder)
    )
    return conform_to_schema(
        job.catch_up(combined_stream),
        "request_id bigint, customer_id bigint, purchase_count bigint, revenue double",
    )


STREAM_REQUEST_FOLLOW_UPS_SQL = f"""
    SELECT request_id, c.customer_id, count(purchase_id) AS purchase_count,
           {SPEND_EXPR}::DOUBLE AS revenue
    FROM (SELECT DISTINCT * FROM dashboard_requests)
    JOIN ({CUSTOMER_BY_NAME_SQL}) c USING (customer_name)
    LEFT JOIN purchases b
        ON b.customer_id = c.customer_id AND purchase_date - requested_at::DATE BETWEEN 1 AND 7
    GROUP BY request_id, c.customer_id
"""


def stream_update_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the scaler and k-means centroids online, then label buyers with the final model."""
    job = segments.OnlineKMeansSegments(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(
        replay_as_stream(Shop(spark, data_dir), "purchases", job.folder)
    )
