"""Business report queries, run individually on the sources or together on the warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import reports
from tillwise.operators.purchases import customer_totals, product_popularity
from tillwise.plans.reporting import run_reports
from tillwise.queries.common import (
    TOTALS_CTE,
    pairs_sql,
    rounded_ratio_sql,
    conform_to_schema,
)
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.shop import Shop

_PRODUCT_COUNTS_CTE = """
    counted AS (
        SELECT id, product_name, category, price, count(purchase_id) AS lines,
               CASE WHEN price < 50 THEN 'low' WHEN price < 150 THEN 'medium' ELSE 'high' END
                   AS price_band
        FROM products LEFT JOIN purchases ON id = product_id GROUP BY ALL
    )"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 catalogue products by purchase count."""
    shop = Shop(spark, data_dir)
    return conform_to_schema(
        reports.top_products(product_popularity(shop.purchases), shop.catalogue),
        "rank int, product_id bigint, product_name string, category string, price double, "
        "purchase_count bigint",
    )


TOP_PRODUCTS_SQL = f"""
    WITH {_PRODUCT_COUNTS_CTE}
    SELECT row_number() OVER (ORDER BY lines DESC, id)::INT AS rank, id AS product_id,
           product_name, category, price::DOUBLE AS price, lines AS purchase_count
    FROM counted WHERE lines > 0 QUALIFY rank <= 10
"""


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers with purchases by spend, including average ticket and a running total."""
    shop = Shop(spark, data_dir)
    return conform_to_schema(
        reports.customer_value(customer_totals(shop.purchases), shop.customers),
        "customer_id bigint, customer_name string, city string, total_spend double, "
        "purchase_count bigint, avg_ticket double, rank bigint, running_spend double",
    )


CUSTOMER_VALUE_SQL = f"""
    WITH {TOTALS_CTE}
    SELECT customer_id, customer_name, city, spend::DOUBLE AS total_spend, purchase_count,
           {rounded_ratio_sql("spend", "purchase_count")} AS avg_ticket,
           row_number() OVER by_spend AS rank, (sum(spend) OVER by_spend)::DOUBLE AS running_spend
    FROM customers JOIN totals USING (customer_id)
    WINDOW by_spend AS (ORDER BY spend DESC, customer_id)
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by spend, with their average ticket."""
    shop = Shop(spark, data_dir)
    return conform_to_schema(
        reports.top_customers(customer_totals(shop.purchases), shop.customers),
        "rank int, customer_id bigint, customer_name string, city string, total_spend double, "
        "purchase_count bigint, avg_ticket double",
    )


TOP_CUSTOMERS_SQL = f"""
    SELECT rank::INT AS rank, * EXCLUDE (rank, running_spend)
    FROM ({CUSTOMER_VALUE_SQL}) WHERE rank <= 10
"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by purchase count, including product count and average list price."""
    shop = Shop(spark, data_dir)
    return conform_to_schema(
        reports.category_summary(product_popularity(shop.purchases), shop.catalogue),
        "rank int, category string, product_count bigint, purchase_count bigint, avg_price double",
    )


CATEGORY_SUMMARY_SQL = f"""
    WITH {_PRODUCT_COUNTS_CTE}
    SELECT row_number() OVER (ORDER BY sum(lines) DESC, category NULLS LAST)::INT AS rank, category,
           count(*) AS product_count, sum(lines)::BIGINT AS purchase_count,
           avg(price)::DOUBLE AS avg_price
    FROM counted GROUP BY category
"""


def top_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 catalogue product pairs most often bought by the same customer."""
    shop = Shop(spark, data_dir)
    return reports.top_product_pairs(shop.purchases, shop.catalogue)


TOP_PRODUCT_PAIRS_SQL = f"""
    WITH {pairs_sql("pairs")}
    SELECT row_number() OVER (ORDER BY times_together DESC, product_a, product_b)::INT AS rank,
           product_a, product_b, a.product_name AS name_a, b.product_name AS name_b, times_together
    FROM pairs JOIN products a ON a.id = product_a JOIN products b ON b.id = product_b
    QUALIFY rank <= 10
"""


def city_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, percentage and pie chart label for each city."""
    return conform_to_schema(
        reports.city_distribution(Shop(spark, data_dir).customers),
        "rank int, city string, customer_count bigint, percentage double, chart_label string",
    )


CITY_DISTRIBUTION_SQL = f"""
    WITH cities AS (SELECT city, count(*) AS n FROM customers GROUP BY city),
    bases AS (SELECT count(*) AS everyone, count(city) AS located FROM customers)
    SELECT row_number() OVER (ORDER BY n DESC, city NULLS LAST)::INT AS rank, city,
           n AS customer_count, {rounded_ratio_sql("100 * n", "everyone")} AS percentage,
           if(city IS NULL, NULL, printf('%.1f%%', {rounded_ratio_sql("100 * n", "located", 1)}))
               AS chart_label
    FROM cities, bases
"""


def price_band_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sold products and their purchases in the low, medium and high price bands."""
    shop = Shop(spark, data_dir)
    return conform_to_schema(
        reports.price_band_popularity(
            product_popularity(shop.purchases), shop.catalogue
        ),
        "price_band string, product_count bigint, purchase_count bigint",
    )


PRICE_BAND_POPULARITY_SQL = f"""
    WITH {_PRODUCT_COUNTS_CTE}
    SELECT price_band, count(*) AS product_count, sum(lines)::BIGINT AS purchase_count
    FROM counted WHERE lines > 0 GROUP BY price_band
"""


def catalog_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display fields and a purchase count for every catalogue product, even if unsold."""
    shop = Shop(spark, data_dir)
    return conform_to_schema(
        reports.build_product_cards(product_popularity(shop.purchases), shop.catalogue),
        "product_id bigint, display_name string, category string, price double, "
        "price_text string, price_band string, purchase_count bigint",
    )


CATALOG_PURCHASE_COUNTS_SQL = f"""
    WITH {_PRODUCT_COUNTS_CTE}
    SELECT id AS product_id, upper(product_name[1]) || lower(product_name[2:]) AS display_name,
           category, c.price::DOUBLE AS price, '$' || c.price AS price_text, price_band,
           lines AS purchase_count
    FROM counted c
"""


def city_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 catalogue products by purchase count in each city."""
    shop = Shop(spark, data_dir)
    return conform_to_schema(
        reports.get_top_products_per_city(
            shop.purchases, shop.customers, shop.catalogue
        ),
        "city string, rank int, product_id bigint, product_name string, purchase_count bigint, "
        "buyer_count bigint",
    )


CITY_TOP_PRODUCTS_SQL = """
    SELECT city,
           row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, product_id)::INT AS rank,
           product_id, product_name, count(*) AS purchase_count,
           count(DISTINCT customer_id) AS buyer_count
    FROM purchases JOIN customers USING (customer_id) JOIN products ON id = product_id
    WHERE city IS NOT NULL GROUP BY city, product_id, product_name QUALIFY rank <= 10
"""

# Maps each standard report to its (item, measure) SQL expressions.
_REPORT_SUMMARY_COLUMNS = {
    "top_products": ("product_id", "purchase_count"),
    "top_customers": ("customer_id", "total_spend"),
    "category_summary": ("category", "purchase_count"),
    "top_product_pairs": ("concat(product_a, '-', product_b)", "times_together"),
    "city_distribution": ("city", "customer_count"),
    "price_band_popularity": ("price_band", "purchase_count"),
}


def run_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six standard reports on a stored warehouse and union their summary columns."""
    results = run_reports(
        spark, new_scratch_path(spark, "warehouse"), source_folder=data_dir
    )
    summary_dfs = [
        results[name].rows.selectExpr(
            f"{report_number} AS report",
            "int(rank) AS rank",
            f"string({item}) AS item",
            f"double({measure}) AS measure",
        )
        for report_number, (name, (item, measure)) in enumerate(
            _REPORT_SUMMARY_COLUMNS.items(), start=1
        )
    ]
    return reduce(DataFrame.union, summary_dfs)


RUN_WAREHOUSE_REPORTS_SQL = f"""
    SELECT 1 AS report, rank, product_id::TEXT AS item, purchase_count::DOUBLE AS measure
    FROM ({TOP_PRODUCTS_SQL})
    UNION ALL SELECT 2, rank, customer_id::TEXT, total_spend FROM ({TOP_CUSTOMERS_SQL})
    UNION ALL SELECT 3, rank, category, purchase_count FROM ({CATEGORY_SUMMARY_SQL})
    UNION ALL
    SELECT 4, rank, product_a || '-' || product_b, times_together FROM ({TOP_PRODUCT_PAIRS_SQL})
    UNION ALL SELECT 5, rank, city, customer_count FROM ({CITY_DISTRIBUTION_SQL})
    UNION ALL
    SELECT 6, row_number() OVER (ORDER BY price_band)::INT, price_band, purchase_count
    FROM ({PRICE_BAND_POPULARITY_SQL})
"""
