"""Customer dashboard queries, computed in batch for all customers and requests."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import dashboard, suggestions
from tillwise.operators.purchases import customer_totals
from tillwise.plans.etl import derive_tables
from tillwise.plans.pages import PAGE_INPUTS, CustomerPageService
from tillwise.queries.common import (
    TOTALS_CTE,
    rounded_ratio_sql,
    conform_to_schema,
    recommendations_sql,
)
from tillwise.queries.warehouse import ENRICHED_PURCHASES_SQL
from tillwise.sources.scratch import materialize, new_scratch_path
from tillwise.sources.shop import Shop
from tillwise.sources.warehouse import Warehouse


def customer_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer name with its lowest customer ID and the number of matches."""
    return dashboard.build_name_lookup(Shop(spark, data_dir).customers)


CUSTOMER_BY_NAME_SQL = """
    SELECT customer_name, min(customer_id) AS customer_id, count(*) AS customer_count
    FROM customers WHERE customer_name IS NOT NULL GROUP BY customer_name
"""


def customer_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's contact details, spend, purchase count and segment metrics."""
    shop = Shop(spark, data_dir)
    totals = materialize(customer_totals(shop.purchases))
    return conform_to_schema(
        dashboard.build_customer_profiles(
            shop.customers, totals, shop.find("segment_labels")
        ),
        "customer_id bigint, customer_name string, email string, city string, "
        "purchase_count bigint, total_spend double, segment int, segment_size bigint, "
        "segment_avg_spend double, spend_text string, segment_spend_text string",
    )


CUSTOMER_DASHBOARD_SQL = f"""
    WITH {TOTALS_CTE},
    figures AS (
        SELECT segment, count(*) AS segment_size,
               {rounded_ratio_sql("sum(spend)", "count(spend)")} AS segment_avg_spend
        FROM segment_labels LEFT JOIN totals USING (customer_id) GROUP BY segment
    )
    SELECT customer_id, customer_name, email, city, coalesce(t.purchase_count, 0) AS purchase_count,
           coalesce(spend, 0)::DOUBLE AS total_spend, segment, segment_size, segment_avg_spend,
           printf('$%,.2f', total_spend) AS spend_text,
           printf('$%,.2f', segment_avg_spend) AS segment_spend_text
    FROM customers
    LEFT JOIN totals t USING (customer_id)
    LEFT JOIN segment_labels USING (customer_id)
    LEFT JOIN figures USING (segment)
"""


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 20 latest line items with product name, category and line total."""
    shop = Shop(spark, data_dir)
    return conform_to_schema(
        dashboard.purchase_history(shop.customers, shop.purchases, shop.catalogue),
        "customer_id bigint, rank int, purchase_id bigint, purchase_date date, product_id bigint, "
        "product_name string, category string, quantity int, unit_price double, line_total double",
    )


LATEST_LINES_CTE = f"""
    latest_lines AS (
        SELECT customer_id,
               row_number() OVER (
                   PARTITION BY customer_id ORDER BY purchase_date DESC NULLS LAST, purchase_id DESC
               )::INT AS rank,
               purchase_id, purchase_date, product_id, product_name, category, quantity,
               unit_price, line_total
        FROM ({ENRICHED_PURCHASES_SQL}) WHERE customer_id IS NOT NULL QUALIFY rank <= 20
    )"""

PURCHASE_HISTORY_SQL = f"""
    WITH {LATEST_LINES_CTE} FROM latest_lines WHERE customer_id IN (SELECT customer_id FROM customers)
"""


def customer_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested customer's page: profile, recommendations and latest purchases.

    Writes the required warehouse tables and any existing segment labels, then looks up the
    customers by name.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.replace(derive_tables(shop.sources, PAGE_INPUTS))
    labels = shop.find("segment_labels")
    if labels is not None:
        warehouse.output("segment_labels").replace(labels)
    return conform_to_schema(
        CustomerPageService(spark, warehouse.folder, "segment_labels")
        .of_names(shop.dashboard_requests)
        .rows(),
        "customer_id bigint, section string, rank int, customer_name string, email string, "
        "city string, purchase_count bigint, total_spend double, segment int, segment_size bigint, "
        "segment_avg_spend double, product_id bigint, product_name string, category string, "
        "price double, score bigint, method string, purchase_id bigint, purchase_date date, "
        "quantity int, unit_price double, line_total double",
    )


CUSTOMER_PAGE_SQL = f"""
    WITH {recommendations_sql("suggested")}, {LATEST_LINES_CTE},
    sections AS (
        SELECT customer_id, 'profile' AS section, 1 AS rank,
               * EXCLUDE (customer_id, spend_text, segment_spend_text)
        FROM ({CUSTOMER_DASHBOARD_SQL})
        UNION ALL BY NAME SELECT 'suggestion' AS section, * EXCLUDE (segment) FROM suggested
        UNION ALL BY NAME SELECT 'history' AS section, * FROM latest_lines
    )
    FROM sections WHERE customer_id IN (
        SELECT customer_id FROM ({CUSTOMER_BY_NAME_SQL})
        JOIN dashboard_requests USING (customer_name)
    )
"""


def unpurchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue products that each requested customer has not purchased."""
    shop = Shop(spark, data_dir)
    requested_customers = dashboard.get_requested_customers(
        shop.dashboard_requests, shop.customers
    )
    return conform_to_schema(
        suggestions.unpurchased_products(
            requested_customers, shop.catalogue, shop.purchases
        ),
        "customer_id bigint, product_id bigint, category string",
    )


UNPURCHASED_PRODUCTS_SQL = f"""
    SELECT customer_id, id AS product_id, category
    FROM ({CUSTOMER_BY_NAME_SQL}) c CROSS JOIN products
    WHERE customer_name IN (SELECT customer_name FROM dashboard_requests)
      AND NOT EXISTS (FROM purchases b WHERE b.customer_id = c.customer_id AND b.product_id = id)
"""


def serve_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's recommendations and export filename for each dashboard request."""
    shop = Shop(spark, data_dir)
    requested_customers = dashboard.get_requested_customers(
        shop.dashboard_requests, shop.customers
    )
    recommendations = suggestions.suggest(
        requested_customers, shop.catalogue, shop.purchases, shop.segment_labels
    )
    recommendations_by_name = dashboard.get_recommendations_by_name(
        requested_customers, recommendations
    )
    return conform_to_schema(
        dashboard.build_request_responses(
            shop.dashboard_requests, recommendations_by_name
        ),
        "request_id bigint, rank int, customer_id bigint, product_id bigint, score bigint, "
        "method string, export_name string",
    )


SERVE_DASHBOARD_REQUESTS_SQL = f"""
    WITH {recommendations_sql("suggested")}
    SELECT request_id, coalesce(s.rank, 0) AS rank, customer_id, product_id, score, method,
           CASE WHEN wants_export AND s.rank > 0
                THEN strftime(requested_at, 'recommendations_%Y%m%d_%H%M%S.csv') END AS export_name
    FROM (SELECT DISTINCT * FROM dashboard_requests)
    LEFT JOIN ({CUSTOMER_BY_NAME_SQL}) USING (customer_name)
    LEFT JOIN suggested s USING (customer_id)
"""
