"""Tests for scalar column expressions."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col, lit

from tillwise.functions.dates import export_name, month_start, week_start
from tillwise.functions.money import price_band, rounded_ratio
from tillwise.functions.text import capitalize_name, format_amount, format_percentage

VALUE_COLUMN = "value"


def apply_to_values(spark, column_fn, values, data_type, **kwargs) -> list:
    df = spark.createDataFrame(
        [(value,) for value in values], f"{VALUE_COLUMN} {data_type}"
    )
    return [
        row[0] for row in df.select(column_fn(col(VALUE_COLUMN), **kwargs)).collect()
    ]


def test_rounded_ratio_is_exact_near_rounding_boundary(spark):
    rng = random.Random(3)
    cases = [
        (Decimal(rng.randint(-(10**7), 10**7)) / 100, rng.randint(1, 8))
        for _ in range(300)
    ]
    cases += [
        (Decimal("5000000000.00"), 10**12 + 1),
        (Decimal("-0.01"), 2),
        (Decimal(10**24), 3),
    ]
    df = spark.createDataFrame(cases, "amount decimal(33,2), n bigint")
    for amount, count, ratio in df.select(
        "*", rounded_ratio(df.amount, df.n)
    ).collect():
        cents = int(abs(Fraction(amount)) * 100 / count + Fraction(1, 2))
        assert Fraction(ratio) == Fraction(cents if amount > 0 else -cents, 100)


def test_rounded_ratio_returns_null_for_zero_denominator(spark):
    assert (
        spark.range(1).select(rounded_ratio(lit(Decimal(5)), col("id"))).first()[0]
        is None
    )


def test_price_bands(spark):
    prices = [Decimal("49.99"), Decimal(50), Decimal("149.99"), Decimal(150), None]
    bands = apply_to_values(spark, price_band, prices, "decimal(12,2)")
    assert bands == ["low", "medium", "medium", "high", "high"]


def test_formats_amounts_and_percentages(spark):
    amounts = [Decimal("1234.5"), Decimal(0), Decimal("-1234567.5"), None]
    with_separators = apply_to_values(spark, format_amount, amounts, "decimal(12,2)")
    without_separators = apply_to_values(
        spark, format_amount, amounts, "decimal(12,2)", thousands=False
    )
    assert with_separators == ["$1,234.50", "$0.00", "$-1,234,567.50", None]
    assert without_separators == ["$1234.50", "$0.00", "$-1234567.50", None]
    assert apply_to_values(spark, format_percentage, [12.5, 0.0, None], "double") == [
        "12.5%",
        "0.0%",
        None,
    ]


def test_capitalize_name_uppercases_only_first_character_without_trimming(spark):
    names = ["ñANDÚ Rojo", " lámpara", "", None, "\U0001f6d2A", "ßA"]
    expected = ["Ñandú rojo", " lámpara", "", None, "\U0001f6d2a", "SSa"]
    assert apply_to_values(spark, capitalize_name, names, "string") == expected


def test_dates_truncate_to_monday_and_first_of_month(spark):
    days = [date(2025, 1, 5), date(2025, 1, 6), None]
    assert apply_to_values(spark, week_start, days, "date") == [
        date(2024, 12, 30),
        date(2025, 1, 6),
        None,
    ]
    assert apply_to_values(spark, month_start, days, "date") == [
        date(2025, 1, 1),
        date(2025, 1, 1),
        None,
    ]


def test_export_name_ignores_session_timezone_and_truncates_fractional_seconds(
    spark, configure
):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 5, 999_999)
    names = apply_to_values(spark, export_name, [dst_gap_timestamp], "timestamp_ntz")
    assert names == ["recommendations_20250309_023005.csv"]
