"""Synthetic customers, products and purchases at any scale, for demos and load tests.

Every value is derived from a hash of the seed, field name and row id, so the output is
deterministic regardless of partitioning or task retries.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    format_string,
    get,
    lit,
)

from tillwise.functions.dates import date_literal
from tillwise.functions.draws import seeded_random_int
from tillwise.functions.text import capitalize_name
from tillwise.operators.ranking import rank_all
from tillwise.sources.schemas import LINE_COLUMNS, PRICE

# Row counts, categories, cities and value ranges for the demo dataset.
CUSTOMER_COUNT = 500
PRODUCT_COUNT = 50
PURCHASE_COUNT = 10_000
CATEGORIES = ("Electrónicos", "Hogar", "Deportes", "Moda", "Libros", "Juguetes")
CITIES = ("Bogotá", "Medellín", "Cali", "Barranquilla", "Cartagena", "Bucaramanga")
LOWEST_PRICE, HIGHEST_PRICE = 10, 500
MAX_QUANTITY = 5
SIGNUP_DAYS = 365
PURCHASE_DAYS = 180

_CONSONANTS = "bcdfglmnprstvz"
_VOWELS = "aeiou"


def _random_int(seed: int, field: str, choices: int) -> Column:
    return seeded_random_int(choices, "id", f"{seed}:{field}")


def _random_choice(seed: int, field: str, values: Sequence[str]) -> Column:
    return get(lit(list(values)), _random_int(seed, field, len(values)).cast("int"))


def _word(seed: int, field: str, syllables: int) -> Column:
    alphabets = (_CONSONANTS, _VOWELS) * syllables
    letters = [
        _random_choice(seed, f"{field}{i}", alphabet)
        for i, alphabet in enumerate(alphabets)
    ]
    return concat(*letters)


def _random_recent_date(
    seed: int, field: str, as_of: date | None, lookback_days: int
) -> Column:
    return date_sub(
        date_literal(as_of), _random_int(seed, field, lookback_days + 1).cast("int")
    )


def generate_products(
    spark: SparkSession, count: int = PRODUCT_COUNT, seed: int = 42
) -> DataFrame:
    """Generate products 1 to `count` with a one-word name, category and uniformly sampled price."""
    cents = (
        _random_int(seed, "price", (HIGHEST_PRICE - LOWEST_PRICE) * 100 + 1)
        + LOWEST_PRICE * 100
    )
    return spark.range(1, count + 1).select(
        "id",
        capitalize_name(_word(seed, "product", 3)).alias("product_name"),
        _random_choice(seed, "category", CATEGORIES).alias("category"),
        (cents.cast(PRICE) / 100).cast(PRICE).alias("price"),
    )


def generate_customers(
    spark: SparkSession, as_of: date, count: int = CUSTOMER_COUNT, seed: int = 42
) -> DataFrame:
    """Generate customers 1 to `count` with signup dates in the year up to `as_of`."""
    first_name = _word(seed, "given", 2)
    last_name = _word(seed, "family", 3)
    return spark.range(1, count + 1).select(
        col("id").alias("customer_id"),
        concat_ws(" ", capitalize_name(first_name), capitalize_name(last_name)).alias(
            "customer_name"
        ),
        format_string("%s.%s%d@example.com", first_name, last_name, "id").alias(
            "email"
        ),
        _random_choice(seed, "city", CITIES).alias("city"),
        _random_recent_date(seed, "signup", as_of, SIGNUP_DAYS).alias("signup_date"),
    )


def generate_purchases(
    customers: DataFrame,
    catalogue: DataFrame,
    as_of: date | None,
    count: int = PURCHASE_COUNT,
    seed: int = 42,
) -> DataFrame:
    """Generate purchase lines 1 to `count` at list price, sampling customer and product uniformly.

    Customer and product ids need not be contiguous. Returns no rows if either input is empty.
    """
    customer_count = customers.count()
    product_count = catalogue.count()
    indexed_customers = rank_all(
        customers.select("customer_id"), ["customer_id"], name="customer_number"
    )
    indexed_products = rank_all(
        catalogue.select("product_id", "price"), ["product_id"], name="product_number"
    )
    samples = customers.sparkSession.range(1, count + 1).select(
        col("id").alias("purchase_id"),
        (_random_int(seed, "customer", max(customer_count, 1)) + 1).alias(
            "customer_number"
        ),
        (_random_int(seed, "product", max(product_count, 1)) + 1).alias(
            "product_number"
        ),
        _random_recent_date(seed, "day", as_of, PURCHASE_DAYS).alias("purchase_date"),
        (_random_int(seed, "quantity", MAX_QUANTITY) + 1).cast("int").alias("quantity"),
    )
    purchases = samples.join(indexed_products, "product_number").join(
        indexed_customers, "customer_number"
    )
    return purchases.withColumnRenamed("price", "unit_price").select(*LINE_COLUMNS)
