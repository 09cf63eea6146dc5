"""Data profiling and data quality checks for source tables."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    shiftright,
    struct,
    to_json,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, DecimalType, IntegralType, StructField

from tillwise.operators.dashboard import build_name_lookup
from tillwise.operators.joins import salted_join, salts_by_key
from tillwise.sources.schemas import CUSTOMER_COLUMNS, LINE_COLUMNS
from tillwise.sources.scratch import materialize

# Constraints the warehouse and dashboard rely on, as {table: {check name: failure condition}}.
ROW_CHECKS = {
    "purchases": {
        "null_customer": "customer_id IS NULL",
        "unknown_customer": "customer_id IS NOT NULL AND customer_known IS NULL",
        "null_product": "product_id IS NULL",
        "unknown_product": "product_id IS NOT NULL AND product_known IS NULL",
        "null_date": "purchase_date IS NULL",
        "bad_quantity": "quantity IS NULL OR quantity NOT BETWEEN 1 AND 5",
        "null_unit_price": "unit_price IS NULL",
        "off_list_price": "unit_price <> price",
        "before_signup": "purchase_date < signup_date",
    },
    "products": {"bad_price": "price IS NULL OR price NOT BETWEEN 10 AND 500"},
    "customers": {"hidden_namesake": "first_bearer < customer_id"},
}
DUPLICATE_ROW_CHECK = "repeated_row"
TABLE_BY_CHECK = {
    DUPLICATE_ROW_CHECK: "purchases",
    **{check: table for table, checks in ROW_CHECKS.items() for check in checks},
}


def compute_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` and `column_count` of each table."""
    size_dfs = [
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).cast("long").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, size_dfs)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts for each column in a single scan.

    Values that can be encoded as a bigint are bucketed into 64-bit bitmaps, which avoids shuffling
    an id column one value at a time. Any other value forms its own group with a single bit set.
    """
    encoded = {field.name: _encode_as_bigint(field) for field in df.schema}
    unencoded_columns = [name for name, number in encoded.items() if number is None]
    aliases = {name: f"value_{index}" for index, name in enumerate(unencoded_columns)}

    def to_struct(index: int, name: str) -> Column:
        number = lit(0).cast("long") if name in aliases else encoded[name]
        return struct(
            lit(index).alias("place"),
            when(col(name).isNotNull(), number).alias("number"),
            *[
                when(lit(c == name), col(c)).alias(alias)
                for c, alias in aliases.items()
            ],
        )

    bitmaps = (
        df.select(
            inline(array(*[to_struct(*column) for column in enumerate(df.columns)]))
        )
        .groupBy("place", shiftright("number", 6).alias("word"), *aliases.values())
        .agg(
            expr("count(*) AS held"),
            expr("bit_or(shiftleft(1L, int(number & 63))) AS bits"),
        )
    )
    column_indices = df.sparkSession.range(0, len(encoded), 1, 1).selectExpr(
        "int(id) AS place"
    )
    return (
        bitmaps.unionByName(column_indices, allowMissingColumns=True)
        .groupBy(get(lit(df.columns), "place").alias("column_name"))
        .agg(
            expr("coalesce(sum(held), 0) AS row_count"),
            expr("coalesce(sum(held) FILTER (WHERE word IS NULL), 0) AS null_count"),
            expr("coalesce(sum(bit_count(bits)), 0) AS distinct_count"),
        )
    )


def _encode_as_bigint(field: StructField) -> Column | None:
    """Return a lossless bigint encoding of the column, or None if its type is unsupported."""
    column = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, DateType):
        return unix_date(column).cast("long")
    if isinstance(data_type, DecimalType) and data_type.precision <= 18:
        return (column * 10**data_type.scale).cast("long")
    return column.cast("long") if isinstance(data_type, IntegralType) else None


def find_failing_rows(
    customers: DataFrame, products: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return each check failure with its `check_name`, JSON `record` and `occurrences`.

    A duplicated row is reported once, with the number of extra copies as `occurrences`.
    """
    signups = customers.select(
        "customer_id", "signup_date", lit(True).alias("customer_known")
    )
    list_prices = products.selectExpr(
        "id AS product_id", "price", "true AS product_known"
    )
    name_lookup = build_name_lookup(customers).selectExpr(
        "customer_name", "customer_id AS first_bearer"
    )
    lines = salted_join(purchases, signups, "customer_id", "left")
    product_salts = partial(salts_by_key, purchases, "product_id")
    priced_lines = salted_join(lines, list_prices, "product_id", "left", product_salts)
    # Duplicates match on every column, so only ids need to be shuffled to detect them.
    duplicate_counts = purchases.groupBy("purchase_id").agg(
        (count("*") - 1).alias("occurrences")
    )
    duplicates = (
        salted_join(
            purchases,
            materialize(duplicate_counts.filter("occurrences > 0")),
            "purchase_id",
        )
        .distinct()
        .select(
            lit(DUPLICATE_ROW_CHECK).alias("check_name"),
            _to_json_record(LINE_COLUMNS),
            "occurrences",
        )
    )
    failures = [
        _run_row_checks(priced_lines, "purchases", LINE_COLUMNS),
        _run_row_checks(products, "products", products.columns),
        _run_row_checks(
            salted_join(customers, name_lookup, "customer_name", "left"),
            "customers",
            CUSTOMER_COLUMNS,
        ),
    ]
    return reduce(DataFrame.unionByName, failures, duplicates)


def _to_json_record(columns: Sequence[str]) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"}).alias("record")


def _run_row_checks(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    check_exprs = [
        when(expr(condition), name) for name, condition in ROW_CHECKS[table].items()
    ]
    return (
        df.filter(coalesce(*check_exprs).isNotNull())
        .withColumn("check_name", explode(array(*check_exprs)))
        .filter("check_name IS NOT NULL")
        .select("check_name", _to_json_record(columns), lit(1).alias("occurrences"))
    )
