"""Exact monetary arithmetic. Amounts keep a decimal type until the final output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, try_divide, try_mod, when

TOTAL_TYPE = "decimal(33,2)"

# Inclusive lower bounds on list price for the medium and high price bands.
MEDIUM_PRICE_THRESHOLD = 50
HIGH_PRICE_THRESHOLD = 150


def zero_if_null(value: Column | str) -> Column:
    """Replace null values with 0."""
    return coalesce(value, lit(0))


def line_total() -> Column:
    """Return quantity times unit price for a purchase line, or null if either is null."""
    return col("quantity") * col("unit_price")


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, treating nulls as 0."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def rounded_ratio(amount: Column, count: Column, places: int = 2) -> Column:
    """Return `amount / count` rounded half away from zero, or null if the count is 0.

    The amount may have up to `places` decimal places. Spark's decimal division already rounds its
    result, and double rounding can be off by a cent, so this uses integer arithmetic.
    """
    scale_factor = 10**places
    numerator = (F.abs(amount) * (2 * scale_factor)).cast("decimal(37,0)") + count
    quotient = try_divide(numerator - try_mod(numerator, 2 * count), 2 * count)
    return (signum(amount).cast("int") * quotient / scale_factor).cast(
        f"decimal(33,{places})"
    )


def average_ticket() -> Column:
    """Return the average spend per purchase line, rounded to the cent."""
    return rounded_ratio(col("total_spend"), col("purchase_count"))


def price_band(
    price: Column,
    medium_threshold: float = MEDIUM_PRICE_THRESHOLD,
    high_threshold: float = HIGH_PRICE_THRESHOLD,
) -> Column:
    """Bucket a price as 'low', 'medium' or 'high'. Null prices map to 'high'."""
    return (
        when(price < medium_threshold, "low")
        .when(price < high_threshold, "medium")
        .otherwise("high")
    )
