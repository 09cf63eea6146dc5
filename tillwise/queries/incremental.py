"""Queries that incrementally update stored tables from the change feeds."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.changes import classify_customer_changes
from tillwise.plans import refresh, upserts
from tillwise.queries.common import (
    CELLS_CTE,
    MERGED_CTE,
    SPEND_EXPR,
    TOTALS_CTE,
    pairs_sql,
    conform_to_schema,
    recommendations_sql,
)
from tillwise.queries.sources import PURCHASE_SCHEMA
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.shop import Shop

Stored = TypeVar("Stored")


def _run_with_feed(
    job: Callable[..., Stored], spark: SparkSession, data_dir: str
) -> Stored:
    """Run a job on the purchases and their change feed, writing to a new scratch directory."""
    shop = Shop(spark, data_dir)
    return job(
        shop.purchases, shop.purchase_feed, new_scratch_path(spark, job.__name__)
    )


def upsert_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored purchases after merging inserts, updates and cancellations."""
    return conform_to_schema(
        _run_with_feed(upserts.upsert_purchases, spark, data_dir),
        f"{PURCHASE_SCHEMA}, change_id bigint",
    )


UPSERT_PURCHASES_SQL = f"""
    WITH {MERGED_CTE} SELECT * REPLACE (unit_price::DOUBLE AS unit_price) FROM merged
"""


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer changes and return all customers, marked inserted, updated or unchanged."""
    shop = Shop(spark, data_dir)
    table_path = new_scratch_path(spark, "upsert_customers")
    merged = upserts.upsert_customers(
        shop.customers, shop.table("customer_updates"), table_path
    )
    return classify_customer_changes(shop.customers, merged)


UPSERT_CUSTOMERS_SQL = """
    WITH latest AS (
        SELECT * EXCLUDE (update_id, changed_at) FROM customer_updates
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC
        ) = 1
    ),
    changed AS (FROM latest EXCEPT FROM customers)
    SELECT *, 'unchanged' AS outcome FROM customers ANTI JOIN changed USING (customer_id)
    UNION ALL
    SELECT *, if(customer_id IN (SELECT customer_id FROM customers), 'updated', 'inserted')
    FROM changed
"""


def refresh_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's purchase count and spend before and after applying the change feed."""
    table = _run_with_feed(refresh.refresh_customer_spend, spark, data_dir)
    previous_totals = table.read(as_of=0).selectExpr(
        "customer_id",
        "purchase_count AS previous_count",
        "total_spend AS previous_spend",
    )
    return conform_to_schema(
        table.read().join(previous_totals, "customer_id", "left"),
        "customer_id bigint, purchase_count bigint, total_spend double, previous_count bigint, "
        "previous_spend double",
    )


REFRESH_CUSTOMER_SPEND_SQL = f"""
    WITH {MERGED_CTE}, {TOTALS_CTE}
    SELECT customer_id, count(*) AS purchase_count, {SPEND_EXPR}::DOUBLE AS total_spend,
           min(t.purchase_count) AS previous_count, min(spend)::DOUBLE AS previous_spend
    FROM merged LEFT JOIN totals t USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def refresh_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction matrix entries inserted, updated or deleted by the change feed."""
    return refresh.find_changed_means(
        _run_with_feed(refresh.refresh_interactions, spark, data_dir), since=0
    )


REFRESH_INTERACTIONS_SQL = f"""
    WITH {MERGED_CTE}, {CELLS_CTE},
    later AS (
        SELECT customer_id, product_id, avg(quantity) AS new_mean FROM merged
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
    )
    SELECT customer_id, product_id, mean_quantity AS old_mean, new_mean
    FROM cells FULL JOIN later USING (customer_id, product_id)
    WHERE old_mean IS DISTINCT FROM new_mean
"""


def refresh_co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-purchase weights that differ after applying the change feed."""
    pairs = _run_with_feed(refresh.refresh_co_purchase_pairs, spark, data_dir)
    return refresh.find_changed_weights(pairs, since=0)


REFRESH_CO_PURCHASE_PAIRS_SQL = f"""
    WITH {MERGED_CTE}, {pairs_sql("earlier")}, {pairs_sql("later", "merged")}
    SELECT product_a, product_b, coalesce(earlier.times_together, 0) AS old_weight,
           coalesce(later.times_together, 0) AS new_weight
    FROM earlier FULL JOIN later USING (product_a, product_b) WHERE old_weight <> new_weight
"""


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendations added, removed or re-ranked by the change feed."""
    shop = Shop(spark, data_dir)
    return refresh.refresh_recommendations(
        shop.customers,
        shop.catalogue,
        shop.purchases,
        shop.segment_labels,
        shop.purchase_feed,
        new_scratch_path(spark, "refresh_recommendations"),
    )


REFRESH_RECOMMENDATIONS_SQL = f"""
    WITH {MERGED_CTE}, {recommendations_sql("earlier")}, {recommendations_sql("later", "merged")}
    SELECT customer_id, product_id, earlier.rank AS old_rank, later.rank AS new_rank
    FROM earlier FULL JOIN later USING (customer_id, product_id)
    WHERE old_rank IS DISTINCT FROM new_rank
"""


def backfill_purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write purchases partitioned by date, apply the change feed and summarise changes per day."""
    table = _run_with_feed(refresh.backfill_days, spark, data_dir)
    return conform_to_schema(
        refresh.summarize_daily_changes(Shop(spark, data_dir).purchases, table),
        "purchase_date date, lines_before bigint, lines_after bigint, revenue_after double, "
        "rewritten boolean",
    )


BACKFILL_PURCHASE_DAYS_SQL = f"""
    WITH {MERGED_CTE}
    SELECT purchase_date, count(*) FILTER (earlier) AS lines_before,
           count(*) FILTER (NOT earlier) AS lines_after, {SPEND_EXPR}::DOUBLE AS revenue_after,
           bool_or(purchase_id IN (SELECT purchase_id FROM winners)) AS rewritten
    FROM (
        SELECT purchase_id, purchase_date, true AS earlier FROM purchases
        UNION ALL BY NAME SELECT *, false AS earlier FROM merged
    )
    GROUP BY purchase_date
"""
