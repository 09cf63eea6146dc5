"""Output schema helper and SQL fragments shared by the reference queries."""

from pyspark.sql import DataFrame


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns listed in `schema` ("name type, ..."), in that order."""
    fields = (field.split() for field in schema.split(","))
    return df.selectExpr(
        *[f"CAST({name} AS {data_type}) AS {name}" for name, data_type in fields]
    )


def rounded_ratio_sql(numerator: str, denominator: str, scale: int = 2) -> str:
    """Build SQL for an exact quotient, rounded half away from zero to `scale` decimal places."""
    multiplier = 10**scale
    scaled_quotient = f"(CAST(abs({numerator}) * {2 * multiplier} AS HUGEINT) + {denominator}) // (2 * nullif({denominator}, 0))"
    return f"(sign({numerator}) * ({scaled_quotient}) / {multiplier})"


def recommendations_sql(
    cte_name: str, purchases_table: str = "purchases", labels: str = "segment_labels"
) -> str:
    """Build CTEs ending in `cte_name` that compute recommendations via a full cross join."""
    return f"""
    {cte_name}_overall AS (SELECT product_id, count(*) AS score FROM {purchases_table} GROUP BY ALL),
    {cte_name}_local AS (
        SELECT segment, product_id, count(*) AS score
        FROM {purchases_table} JOIN {labels} USING (customer_id) GROUP BY ALL
    ),
    {cte_name}_options AS (
        SELECT c.customer_id, l.segment, p.id AS product_id, product_name, category, price,
               s.score AS local_score, coalesce(o.score, 0) AS overall_score,
               count(s.score) OVER (PARTITION BY c.customer_id) > 0 AS by_segment
        FROM customers c CROSS JOIN products p
        LEFT JOIN {labels} l ON l.customer_id = c.customer_id
        LEFT JOIN {cte_name}_local s ON s.segment = l.segment AND s.product_id = p.id
        LEFT JOIN {cte_name}_overall o ON o.product_id = p.id
        WHERE NOT EXISTS (
            FROM {purchases_table} b WHERE b.customer_id = c.customer_id AND b.product_id = p.id
        )
    ),
    {cte_name} AS (
        SELECT customer_id, segment, product_id, product_name, category, price::DOUBLE AS price,
               if(by_segment, local_score, overall_score) AS score,
               if(by_segment, 'segment', 'global') AS method,
               row_number() OVER (
                   PARTITION BY customer_id ORDER BY score DESC, product_id
               )::INT AS rank
        FROM {cte_name}_options WHERE score IS NOT NULL QUALIFY rank <= 5
    )"""


SPEND_EXPR = "coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)"

TOTALS_CTE = f"""
    totals AS (
        SELECT customer_id, {SPEND_EXPR} AS spend, count(*) AS purchase_count
        FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
    )"""

CELLS_CTE = """
    cells AS (
        SELECT customer_id, product_id, avg(quantity) AS mean_quantity FROM purchases
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
        GROUP BY ALL
    )"""

BASKETS_CTE = """
    baskets AS (
        SELECT DISTINCT customer_id, product_id FROM purchases JOIN products ON id = product_id
        WHERE customer_id IS NOT NULL
    ),
    holders AS (SELECT product_id, count(*) AS baskets FROM baskets GROUP BY ALL),
    shared AS (
        SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_count,
               ha.baskets AS baskets_a, hb.baskets AS baskets_b
        FROM baskets a
        JOIN baskets b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
        JOIN holders ha ON ha.product_id = a.product_id
        JOIN holders hb ON hb.product_id = b.product_id
        GROUP BY ALL
    )"""

MERGED_CTE = """
    winners AS (
        FROM purchase_feed QUALIFY row_number() OVER (
            PARTITION BY purchase_id ORDER BY changed_at DESC, change_id DESC
        ) = 1
    ),
    merged AS (
        FROM purchases WHERE purchase_id NOT IN (SELECT purchase_id FROM winners)
        UNION ALL BY NAME
        SELECT * EXCLUDE (changed_at, cancelled) FROM winners WHERE NOT cancelled
    )"""


def pairs_sql(cte_name: str, purchases_table: str = "purchases") -> str:
    """Build CTEs ending in `cte_name` that compute co-purchase weights via a self-join."""
    return f"""
    {cte_name}_counts AS (SELECT customer_id, product_id, count(*) AS n FROM {purchases_table} GROUP BY ALL),
    {cte_name} AS (
        SELECT a.product_id AS product_a, b.product_id AS product_b,
               sum(a.n * b.n)::BIGINT AS times_together
        FROM {cte_name}_counts a
        JOIN {cte_name}_counts b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
        GROUP BY ALL
    )"""
