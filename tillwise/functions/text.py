"""Column expressions that format values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    lower,
    replace,
    substr,
    substring,
    upper,
)


def format_amount(amount: Column, thousands: bool = True) -> Column:
    """Format an amount as '$1,234.50', or '$1234.50' if `thousands` is false, preserving nulls."""
    formatted = format_number(F.round(amount, 2), 2)
    return concat(lit("$"), formatted if thousands else replace(formatted, lit(",")))


def format_percentage(percentage: Column) -> Column:
    """Format a percentage as '12.5%', preserving nulls."""
    return concat(percentage.cast("decimal(20,1)").cast("string"), lit("%"))


def capitalize_name(name: Column) -> Column:
    """The first character in upper case and all others, in later words too, in lower case."""
    return concat(upper(substring(name, 1, 1)), lower(substr(name, lit(2))))
