"""Queries for the warehouse and its derived tables."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.operators import matrix, purchases
from tillwise.operators.changes import apply_changes, latest_changes
from tillwise.plans import etl, publishing, reconciling, upserts
from tillwise.plans.reporting import run_sql
from tillwise.queries.common import (
    CELLS_CTE,
    MERGED_CTE,
    SPEND_EXPR,
    TOTALS_CTE,
    conform_to_schema,
)
from tillwise.queries.sources import PURCHASE_SCHEMA
from tillwise.sources.schemas import CUSTOMER_COLUMNS, LINE_COLUMNS
from tillwise.sources.scratch import materialize, new_scratch_path
from tillwise.sources.shop import Shop, SourceTables
from tillwise.sources.versions import VersionedDirectory
from tillwise.sources.warehouse import WAREHOUSE_TABLES, Warehouse

ENRICHED_PURCHASE_SCHEMA = f"{PURCHASE_SCHEMA}, line_total double, product_name string, category string, price double"


def enriched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with its line total, product name, category and list price."""
    shop = Shop(spark, data_dir)
    return conform_to_schema(
        purchases.enrich_purchases(shop.purchases, shop.catalogue),
        ENRICHED_PURCHASE_SCHEMA,
    )


ENRICHED_PURCHASES_SQL = """
    SELECT purchase_id, customer_id, product_id, purchase_date, quantity,
           b.unit_price::DOUBLE AS unit_price,
           (quantity * b.unit_price::DECIMAL(24, 2))::DOUBLE AS line_total,
           product_name, category, price::DOUBLE AS price
    FROM purchases b LEFT JOIN products ON id = product_id
"""


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean quantity per customer and product as a sparse matrix in long format."""
    return matrix.interactions(Shop(spark, data_dir).split_purchases)


INTERACTION_MATRIX_SQL = f"WITH {CELLS_CTE} FROM cells"


def interaction_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matrix with one column per product and return statistics for each stored row."""
    output_dir = VersionedDirectory(spark, new_scratch_path(spark, "wide-matrix"))
    wide_matrix = matrix.pivot_to_wide(interaction_matrix(spark, data_dir))
    output_dir.publish(lambda path: matrix.write_wide(wide_matrix, path))
    return matrix.summarize_wide_rows(spark, output_dir.required_chain()[0].path)


INTERACTION_MATRIX_WIDE_SQL = f"""
    WITH {CELLS_CTE},
    filled AS (
        SELECT customer_id, product_id, coalesce(mean_quantity, 0) AS cell
        FROM (SELECT DISTINCT customer_id FROM cells)
        CROSS JOIN (SELECT DISTINCT product_id FROM cells)
        LEFT JOIN cells USING (customer_id, product_id)
    )
    SELECT customer_id, count(*)::INT AS product_columns,
           (count(*) FILTER (cell <> 0))::INT AS nonzero_cells, sum(abs(cell)) AS absolute_sum,
           max(cell) AS largest_cell,
           first(product_id ORDER BY cell DESC, product_id) AS largest_product_id
    FROM filled GROUP BY customer_id
"""


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total spend and purchase count for each buyer."""
    totals_df = purchases.customer_totals(Shop(spark, data_dir).purchases)
    return conform_to_schema(
        totals_df, "customer_id bigint, total_spend double, purchase_count bigint"
    )


CUSTOMER_SPEND_SQL = f"""
    WITH {TOTALS_CTE} SELECT customer_id, spend::DOUBLE AS total_spend, purchase_count FROM totals
"""


def customer_product_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per customer and product."""
    return purchases.compute_product_frequency(Shop(spark, data_dir).purchases)


CUSTOMER_PRODUCT_FREQUENCY_SQL = """
    SELECT customer_id, product_id, count(*) AS times_bought FROM purchases
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
"""


def customer_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's top 3 products by purchase count."""
    top_products_df = purchases.get_top_products_per_customer(
        customer_product_frequency(spark, data_dir)
    )
    return top_products_df.select("customer_id", "rank", "product_id", "times_bought")


CUSTOMER_TOP_PRODUCTS_SQL = f"""
    SELECT customer_id,
           row_number() OVER (
               PARTITION BY customer_id ORDER BY times_bought DESC, product_id
           )::INT AS rank,
           product_id, times_bought
    FROM ({CUSTOMER_PRODUCT_FREQUENCY_SQL}) QUALIFY rank <= 3
"""


def popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by purchase count, including discontinued products."""
    shop = Shop(spark, data_dir)
    ranking_df = purchases.rank_by_popularity(
        purchases.product_popularity(shop.purchases)
    )
    return conform_to_schema(
        purchases.attach_product_details(ranking_df, shop.catalogue),
        "product_id bigint, rank int, purchase_count bigint, product_name string, "
        "category string, price double",
    )


POPULARITY_RANKING_SQL = """
    SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS rank,
           count(*) AS purchase_count, product_name, category, price::DOUBLE AS price
    FROM purchases LEFT JOIN products p ON id = product_id
    WHERE product_id IS NOT NULL GROUP BY product_id, product_name, category, p.price
"""


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and return each stored table's row count and control total."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    etl.build_warehouse(spark, data_dir, warehouse_dir)
    return etl.compute_control_totals(Warehouse(spark, warehouse_dir).read())


BUILD_WAREHOUSE_SQL = f"""
    WITH {CELLS_CTE}, {TOTALS_CTE},
    controls (table_name, row_count, total) AS (
        SELECT 'customers', count(*), count(city)::DOUBLE FROM customers
        UNION ALL SELECT 'products', count(*), sum(price) FROM products
        UNION ALL SELECT 'enriched_purchases', count(*), {SPEND_EXPR} FROM purchases
        UNION ALL SELECT 'interactions', count(*), sum(mean_quantity) FROM cells
        UNION ALL SELECT 'customer_spend', count(*), sum(spend) FROM totals
        UNION ALL SELECT 'customer_purchase_count', count(*), sum(purchase_count) FROM totals
        UNION ALL
        SELECT 'customer_top_products', count(*), sum(times_bought)
        FROM ({CUSTOMER_TOP_PRODUCTS_SQL})
        UNION ALL
        SELECT 'product_popularity', count(DISTINCT product_id), count(product_id) FROM purchases
    )
    SELECT table_name, row_count, coalesce(total, 0) AS control_total FROM controls
"""


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse before and after applying the change feed.

    Returns the control totals for each load, read via SQL from a separate session.
    """
    shop = Shop(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    database = f"warehouse_{uuid4().hex}"
    reader_session = spark.newSession()
    load_totals = []
    merged_df = apply_changes(shop.split_purchases, latest_changes(shop.purchase_feed))
    for load_number, purchases_df in enumerate([shop.split_purchases, merged_df], 1):
        sources = shop.sources._replace(purchases=purchases_df)
        publishing.publish_warehouse(
            sources, warehouse_dir, database, drop_superseded=True
        )
        tables = {
            name: reader_session.sql(f"TABLE {database}.{name}")
            for name in WAREHOUSE_TABLES
        }
        totals_df = etl.compute_control_totals(tables).select(
            lit(load_number).alias("load_number"), "*"
        )
        load_totals.append(materialize(totals_df, spark))
    return DataFrame.union(*load_totals)


PUBLISH_WAREHOUSE_SQL = f"""
    WITH {MERGED_CTE}
    SELECT 1 AS load_number, * FROM ({BUILD_WAREHOUSE_SQL})
    UNION ALL
    SELECT 2, * FROM (WITH purchases AS (FROM merged) FROM ({BUILD_WAREHOUSE_SQL}))
"""


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse table's drift from the sources after customer and purchase upserts."""
    shop = Shop(spark, data_dir)
    base_dir = new_scratch_path(spark, "reconciliation")
    Warehouse(spark, f"{base_dir}/warehouse").replace(etl.derive_tables(shop.sources))
    updates_df = shop.table("customer_updates")
    feed_df = shop.purchase_feed
    customers_df = upserts.upsert_customers(
        shop.customers, updates_df, f"{base_dir}/customers"
    )
    purchases_df = upserts.upsert_purchases(
        shop.split_purchases, feed_df, f"{base_dir}/purchases"
    )
    current_sources = SourceTables(
        customers_df.select(*CUSTOMER_COLUMNS),
        shop.catalogue,
        purchases_df.select(*LINE_COLUMNS),
    )
    return reconciling.reconcile_warehouse(
        current_sources, f"{base_dir}/warehouse", f"{base_dir}/findings"
    )


# Pre-aggregate purchases per customer so that high-volume customers do not skew the join.
MONTHLY_SALES_STATEMENT = """
    WITH monthly AS (
        SELECT trunc(purchase_date, 'month') AS month_start, customer_id, category,
               count(*) AS lines, sum(line_total) AS spend
        FROM enriched_purchases
        GROUP BY ALL
    )
    SELECT month_start, city, category, sum(lines) AS purchase_count,
           count(customer_id) AS buyer_count, coalesce(sum(spend), 0) AS revenue
    FROM monthly LEFT JOIN customers USING (customer_id)
    GROUP BY ALL
"""


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc SQL query on the stored warehouse for sales by month, city and category."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.replace(etl.derive_tables(Shop(spark, data_dir).sources))
    title = "Monthly sales by city and category"
    report = run_sql(spark, warehouse.read(), MONTHLY_SALES_STATEMENT, title)
    return conform_to_schema(
        report.rows,
        "month_start date, city string, category string, purchase_count bigint, "
        "buyer_count bigint, revenue double",
    )


WAREHOUSE_SQL_SQL = f"""
    SELECT date_trunc('month', purchase_date)::DATE AS month_start, city, category,
           count(*) AS purchase_count, count(DISTINCT customer_id) AS buyer_count,
           {SPEND_EXPR}::DOUBLE AS revenue
    FROM purchases LEFT JOIN customers USING (customer_id) LEFT JOIN products ON id = product_id
    GROUP BY ALL
"""
