"""Tests for table write compression and for column profiling accuracy and shuffle volume."""

from datetime import date
from decimal import Decimal

import pytest

from tests import shops
from tests.compare import assert_same_rows, to_sorted_rows
from tillwise.operators.quality import profile_columns
from tillwise.sources.formats import FileFormat
from tillwise.sources.shop import Shop


@pytest.mark.parametrize("name", ["csv", "json"])
def test_text_formats_are_compressed_by_default(spark, tmp_path, name):
    purchases_df = shops.create_source_df(
        spark, "purchases", shops.make_purchase_rows([(n, n % 7) for n in range(5000)])
    )
    sizes = {}
    for subdir, options in {"usual": {}, "plain": {"compression": "none"}}.items():
        shop = Shop.write(
            spark,
            f"{tmp_path}/{subdir}",
            FileFormat(name, options),
            purchases=purchases_df,
        )
        assert_same_rows(shop.purchases, purchases_df)
        sizes[subdir] = sum(
            file.stat().st_size for file in (tmp_path / subdir).rglob("part-*")
        )
    assert sizes["usual"] < sizes["plain"] / 2


def test_distinct_count_avoids_shuffling_every_id(spark, stages_of):
    profile_df = profile_columns(
        spark.range(0, 64_000, numPartitions=4).selectExpr("id - 99 AS line")
    )
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages_of(profile_df.toArrow))
        < 2000
    )
    assert to_sorted_rows(profile_df) == [("line", 64_000, 0, 64_000)]


def test_column_profile_is_exact_across_data_types(spark):
    rows = [
        (-(2**63), Decimal("0.01"), date(1969, 12, 31), "a", 0.5),
        (2**63 - 1, Decimal("-0.01"), date(1970, 1, 1), "A", 0.25),
        (-1, Decimal("0.65"), date(1970, 1, 1), "", None),
        (63, Decimal("9999999999.99"), None, None, None),
    ]
    df = spark.createDataFrame(
        rows * 2, "a long, b decimal(12,2), c date, d string, e double"
    )
    expected = [
        ("a", 8, 0, 4),
        ("b", 8, 0, 4),
        ("c", 8, 2, 2),
        ("d", 8, 2, 3),
        ("e", 8, 4, 2),
    ]
    assert to_sorted_rows(profile_columns(df)) == expected
