"""Queries that load, profile and audit source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.operators.matrix import matrix_shape, filter_complete_lines
from tillwise.operators.quality import profile_columns, compute_table_sizes
from tillwise.plans.intake import audit_sources, ingest_dump
from tillwise.queries.common import CELLS_CTE, conform_to_schema
from tillwise.session import run_concurrently
from tillwise.sources.formats import FileFormat
from tillwise.sources.schemas import OPERATIONAL_TABLES, SOURCE_SCHEMAS
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.shop import Shop

PURCHASE_SCHEMA = (
    "purchase_id bigint, customer_id bigint, product_id bigint, purchase_date date, "
    "quantity int, unit_price double"
)


def load_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the operational tables through Parquet, CSV and JSON, and profile each copy."""
    tables = Shop(spark, data_dir).operational_tables()

    def copy_and_profile(file_format: str) -> DataFrame:
        shop_copy = Shop.write(
            spark,
            new_scratch_path(spark, file_format),
            FileFormat(file_format),
            **tables,
        )
        profile_dfs = [
            profile_columns(df).withColumn("table_name", lit(name))
            for name, df in shop_copy.operational_tables().items()
        ]
        return reduce(DataFrame.union, profile_dfs).withColumn(
            "file_format", lit(file_format)
        )

    return conform_to_schema(
        reduce(
            DataFrame.union,
            run_concurrently(spark, copy_and_profile, ["parquet", "csv", "json"]),
        ),
        "file_format string, table_name string, column_name string, row_count bigint, "
        "null_count bigint, distinct_count bigint",
    )


LOAD_SOURCE_TABLES_SQL = " UNION ALL ".join(
    f"""
    SELECT unnest(['parquet', 'csv', 'json']) AS file_format, '{table}' AS table_name,
           '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table}"""
    for table in OPERATIONAL_TABLES
    for column in SOURCE_SCHEMAS[table].names
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the operational tables and the interaction matrix."""
    shop = Shop(spark, data_dir)
    shape_df = matrix_shape(filter_complete_lines(shop.purchases))
    matrix_profile_df = shape_df.withColumn("table_name", lit("interaction_matrix"))
    return compute_table_sizes(shop.operational_tables()).unionByName(matrix_profile_df)


TABLE_PROFILE_SQL = f"""
    WITH {CELLS_CTE}
    SELECT 'customers' AS table_name, count(*) AS row_count, 5::BIGINT AS column_count
    FROM customers
    UNION ALL SELECT 'products', count(*), 4 FROM products
    UNION ALL SELECT 'purchases', count(*), 6 FROM purchases
    UNION ALL
    SELECT 'interaction_matrix', count(DISTINCT customer_id), count(DISTINCT product_id) FROM cells
"""


def audit_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per data quality check and store the failing rows for review."""
    summary_df = audit_sources(Shop(spark, data_dir), new_scratch_path(spark, "audit"))
    return conform_to_schema(
        summary_df, "check_name string, checked_rows bigint, failed_rows bigint"
    )


AUDIT_SOURCE_TABLES_SQL = """
    WITH line_checks AS (
        SELECT count(*) AS checked_rows,
               count(*) - count(DISTINCT purchase_id) AS repeated_row,
               count(*) - count(b.customer_id) AS null_customer,
               count(b.customer_id) - count(c.customer_id) AS unknown_customer,
               count(*) - count(product_id) AS null_product,
               count(product_id) - count(id) AS unknown_product,
               count(*) - count(purchase_date) AS null_date,
               count(*) - count(*) FILTER (quantity BETWEEN 1 AND 5) AS bad_quantity,
               count(*) - count(unit_price) AS null_unit_price,
               count(*) FILTER (unit_price <> price) AS off_list_price,
               count(*) FILTER (purchase_date < signup_date) AS before_signup
        FROM purchases b
        LEFT JOIN customers c ON b.customer_id = c.customer_id
        LEFT JOIN products ON id = product_id
    )
    SELECT check_name, checked_rows, failed_rows FROM (
        UNPIVOT line_checks ON COLUMNS(* EXCLUDE checked_rows)
        INTO NAME check_name VALUE failed_rows
    )
    UNION ALL
    SELECT 'bad_price', count(*), count(*) - count(*) FILTER (price BETWEEN 10 AND 500)
    FROM products
    UNION ALL
    SELECT 'hidden_namesake', count(*), count(customer_name) - count(DISTINCT customer_name)
    FROM customers
"""


def ingest_purchase_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's status and parsed values; store valid and rejected rows separately."""
    parsed_df = ingest_dump(
        Shop(spark, data_dir).table("purchase_dump"), new_scratch_path(spark, "ingest")
    )
    return conform_to_schema(
        parsed_df, f"line_id bigint, status string, {PURCHASE_SCHEMA}"
    )


INGEST_PURCHASE_DUMP_SQL = r"""
    WITH fields AS (
        SELECT line_id, raw_line, [nullif(trim(x, ' '), '') FOR x IN split(raw_line, ',')] AS f
        FROM purchase_dump
    ),
    judged AS (
        SELECT line_id, CASE
            WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank'
            WHEN f[1] = 'purchase_id' THEN 'header'
            WHEN len(f) <> 6 THEN 'bad_shape'
            WHEN f[1] IS NULL
              OR f[1] NOT SIMILAR TO '[0-9]{1,18}'
              OR f[2] NOT SIMILAR TO '[0-9]{1,18}'
              OR f[3] NOT SIMILAR TO '[0-9]{1,18}'
              OR f[4] NOT SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
              OR f[4] < '1900' OR (f[4] IS NOT NULL AND try_cast(f[4] AS DATE) IS NULL)
              OR f[5] NOT SIMILAR TO '-?[0-9]{1,9}'
              OR f[6] NOT SIMILAR TO '-?[0-9]{1,10}(\.[0-9]{1,2})?' THEN 'bad_value'
        END AS fault, if(fault IS NULL, f, NULL) AS v
        FROM fields
    )
    SELECT line_id,
           coalesce(
               fault, if(line_id > min(line_id) OVER (PARTITION BY v[1]::BIGINT), 'repeat', 'ok')
           ) AS status,
           v[1]::BIGINT AS purchase_id, v[2]::BIGINT AS customer_id, v[3]::BIGINT AS product_id,
           v[4]::DATE AS purchase_date, v[5]::INT AS quantity,
           v[6]::DECIMAL(12, 2)::DOUBLE AS unit_price
    FROM judged
"""
