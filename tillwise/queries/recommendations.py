"""Queries that generate and evaluate product recommendations for each strategy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.operators import collaborative
from tillwise.operators.backtest import (
    Holdout,
    compare_collaborative,
    compare_strategies,
)
from tillwise.operators.purchases import attach_product_details, get_basket_items
from tillwise.operators.suggestions import METHOD_SEGMENT, compute_exposure, suggest
from tillwise.plans import recommending
from tillwise.plans.etl import derive_tables
from tillwise.queries.common import BASKETS_CTE, conform_to_schema, recommendations_sql
from tillwise.sources.exports import read_export, write_export
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.shop import Shop
from tillwise.sources.warehouse import Warehouse

EXAMPLE_RUN_TIME = datetime(2025, 7, 1, 18, 30, 5)

_RECOMMENDED_PRODUCT_SCHEMA = "product_id bigint, product_name string, category string, price double, score bigint"


def _recommend_with_details(shop: Shop, labels: DataFrame | None) -> DataFrame:
    recommendations = suggest(shop.customers, shop.catalogue, shop.purchases, labels)
    return attach_product_details(recommendations, shop.catalogue)


def _rename_metrics_at_5(metrics: DataFrame) -> DataFrame:
    return metrics.withColumnsRenamed(
        {"precision": "precision_at_5", "recall": "recall_at_5"}
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer, ranked by segment popularity.

    Falls back to global popularity for customers with no segment candidates. Writes the required
    warehouse tables and any existing segment labels, then runs the job.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.replace(derive_tables(shop.sources, recommending.RECOMMENDATION_INPUTS))
    labels = shop.find("segment_labels")
    if labels is not None:
        warehouse.output("segment_labels").replace(labels)
    recommendations = recommending.recommend_products(
        spark, warehouse.folder, "segment_labels"
    )
    return conform_to_schema(
        recommendations,
        f"customer_id bigint, rank int, {_RECOMMENDED_PRODUCT_SCHEMA}, method string",
    )


RECOMMEND_PRODUCTS_SQL = f"""
    WITH {recommendations_sql("suggested")}
    SELECT customer_id, rank, product_id, product_name, category, price, score, method
    FROM suggested
"""


def recommend_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer, ranked by global popularity."""
    recommendations = _recommend_with_details(Shop(spark, data_dir), labels=None)
    return conform_to_schema(
        recommendations, f"customer_id bigint, rank int, {_RECOMMENDED_PRODUCT_SCHEMA}"
    )


_NO_LABELS_CTE = "no_labels AS (FROM segment_labels WHERE false)"

RECOMMEND_GLOBAL_SQL = f"""
    WITH {_NO_LABELS_CTE}, {recommendations_sql("suggested", labels="no_labels")}
    SELECT customer_id, rank, product_id, product_name, category, price, score FROM suggested
"""


def recommend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five unpurchased products per labelled customer, by segment popularity."""
    shop = Shop(spark, data_dir)
    recommendations = _recommend_with_details(shop, shop.segment_labels).filter(
        col("method") == METHOD_SEGMENT
    )
    return conform_to_schema(
        recommendations,
        f"customer_id bigint, rank int, segment int, {_RECOMMENDED_PRODUCT_SCHEMA}",
    )


RECOMMEND_BY_SEGMENT_SQL = f"""
    WITH {recommendations_sql("suggested")}
    SELECT customer_id, rank, segment, product_id, product_name, category, price, score
    FROM suggested WHERE method = 'segment'
"""


def export_recommendations_csv(
    spark: SparkSession, data_dir: str, run_time: datetime = EXAMPLE_RUN_TIME
) -> DataFrame:
    """Export all recommendations as CSV under a timestamped name and read the export back."""
    shop = Shop(spark, data_dir)
    recommendations = _recommend_with_details(shop, shop.segment_labels)
    path = write_export(recommendations, new_scratch_path(spark, "exports"), run_time)
    exported = read_export(spark, path).withColumn(
        "export_name", lit(path.rpartition("/")[2])
    )
    return conform_to_schema(
        exported,
        f"customer_id bigint, rank int, {_RECOMMENDED_PRODUCT_SCHEMA}, method string, export_name string",
    )


EXPORT_RECOMMENDATIONS_CSV_SQL = f"""
    SELECT * REPLACE (nullif(product_name, '') AS product_name, nullif(category, '') AS category),
           'recommendations_20250701_183005.csv' AS export_name
    FROM ({RECOMMEND_PRODUCTS_SQL})
"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers each product is recommended to, including products with no exposure."""
    shop = Shop(spark, data_dir)
    recommendations = suggest(
        shop.customers, shop.catalogue, shop.purchases, shop.segment_labels
    )
    return compute_exposure(recommendations, shop.catalogue, shop.customers)


RECOMMENDATION_EXPOSURE_SQL = f"""
    WITH {recommendations_sql("suggested")}
    SELECT id AS product_id, count(*) FILTER (method = 'segment') AS segment_count,
           count(*) FILTER (method = 'global') AS global_count,
           count(*) FILTER (rank = 1) AS first_count,
           count(rank) / (SELECT nullif(count(*), 0) FROM customers) AS reach
    FROM products LEFT JOIN suggested ON id = suggested.product_id GROUP BY id
"""


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare segment recommendations with global popularity, holding out the last 30 days."""
    shop = Shop(spark, data_dir)
    holdout = Holdout.split(shop.purchases, shop.catalogue)
    return _rename_metrics_at_5(
        compare_strategies(holdout, shop.customers, shop.segment_labels)
    )


BACKTEST_RECOMMENDATIONS_SQL = f"""
    WITH {_NO_LABELS_CTE},
    cutoff AS (SELECT max(purchase_date) - 30 FROM purchases),
    training AS (FROM purchases WHERE purchase_date <= (FROM cutoff)),
    targets AS (
        SELECT customer_id, product_id
        FROM purchases JOIN customers USING (customer_id) JOIN products ON id = product_id
        WHERE purchase_date > (FROM cutoff)
        EXCEPT SELECT customer_id, product_id FROM training
    ),
    {recommendations_sql("popular", "training", "no_labels")},
    {recommendations_sql("segmented", "training")},
    offered AS (
        SELECT strategy, customer_id, t.product_id IS NOT NULL AS hit
        FROM (
            SELECT 'global' AS strategy, * FROM popular
            UNION ALL SELECT 'segment', * FROM segmented
        )
        LEFT JOIN targets t USING (customer_id, product_id)
        WHERE customer_id IN (SELECT customer_id FROM targets)
    ),
    counts AS (
        SELECT strategy, (SELECT count(DISTINCT customer_id) FROM targets) AS customer_count,
               (SELECT count(*) FROM targets) AS target_count, count(hit) AS suggestion_count,
               count(*) FILTER (hit) AS hit_count,
               count(DISTINCT customer_id) FILTER (hit) AS served
        FROM (SELECT unnest(['global', 'segment']) AS strategy)
        LEFT JOIN offered USING (strategy) GROUP BY strategy
    )
    SELECT * EXCLUDE served, hit_count / nullif(suggestion_count, 0) AS precision_at_5,
           hit_count / nullif(target_count, 0) AS recall_at_5,
           served / nullif(customer_count, 0) AS hit_rate
    FROM counts
"""


def recommend_by_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer using item-based collaborative filtering."""
    shop = Shop(spark, data_dir)
    return collaborative.suggest_by_similar_products(
        get_basket_items(shop.purchases, shop.catalogue)
    )


RECOMMEND_BY_SIMILAR_PRODUCTS_SQL = f"""
    WITH {BASKETS_CTE},
    neighbours AS (
        SELECT product_a, product_b,
               round(1e6 * both_count / sqrt(baskets_a * baskets_b))::BIGINT AS millionths
        FROM shared WHERE millionths > 0
        QUALIFY row_number() OVER (PARTITION BY product_a ORDER BY millionths DESC, product_b) <= 20
    )
    SELECT customer_id,
           row_number() OVER (
               PARTITION BY customer_id ORDER BY sum(millionths) DESC, product_b
           )::INT AS rank,
           product_b AS product_id, sum(millionths) / 1e6 AS score
    FROM baskets b JOIN neighbours ON b.product_id = product_a
    WHERE NOT EXISTS (
        FROM baskets o WHERE o.customer_id = b.customer_id AND o.product_id = product_b
    )
    GROUP BY customer_id, product_b QUALIFY rank <= 5
"""


def recommend_by_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer using user-based collaborative filtering."""
    shop = Shop(spark, data_dir)
    return collaborative.suggest_by_similar_customers(
        get_basket_items(shop.purchases, shop.catalogue)
    )


RECOMMEND_BY_SIMILAR_CUSTOMERS_SQL = f"""
    WITH {BASKETS_CTE},
    sized AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS size FROM baskets),
    alike AS (
        SELECT a.customer_id, b.customer_id AS other, count(*) / sqrt(a.size * b.size) AS likeness
        FROM sized a JOIN sized b USING (product_id) GROUP BY 1, 2, a.size, b.size
    ),
    scores AS (
        SELECT alike.customer_id, product_id, sum(likeness) AS score
        FROM alike JOIN baskets ON baskets.customer_id = other GROUP BY ALL
    )
    SELECT customer_id,
           row_number() OVER (
               PARTITION BY customer_id ORDER BY printf('%.7e', score)::DOUBLE DESC, product_id
           )::INT AS rank,
           product_id, score
    FROM scores ANTI JOIN baskets USING (customer_id, product_id) QUALIFY rank <= 5
"""


def recommend_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer using a latent factor model.

    Logs the hits on a holdout of the last 30 days.
    """
    shop = Shop(spark, data_dir)
    return recommending.backtest_factor_model(
        shop.purchases, shop.catalogue
    ).suggestions


def backtest_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest collaborative filtering methods against global popularity on the last 30 days."""
    shop = Shop(spark, data_dir)
    return _rename_metrics_at_5(
        compare_collaborative(Holdout.split(shop.purchases, shop.catalogue))
    )
