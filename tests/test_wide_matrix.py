"""Tests for writing and reading the wide-format matrix (one column per product)."""

import numpy as np
from pyarrow.orc import ORCFile

from tests.compare import to_sorted_rows
from tillwise.operators import matrix


def test_wide_table_round_trips_with_bounded_orc_stripes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(matrix, "CELLS_PER_FILE", 121 * 2500)
    monkeypatch.setattr(matrix, "CELLS_PER_STRIPE", 121 * 1000)
    interactions_df = spark.range(6000).selectExpr(
        "id AS customer_id", "id % 120 AS product_id", "id % 5 + 0.5D AS mean_quantity"
    )
    output_dir = tmp_path / "wide"
    matrix.write_wide(
        matrix.pivot_to_wide(interactions_df).coalesce(1), str(output_dir)
    )

    stripe_counts = [ORCFile(file).nstripes for file in output_dir.glob("part-*")]
    assert len(stripe_counts) == 3 and max(stripe_counts) > 1
    wide_table = spark.read.orc(str(output_dir)).toArrow().sort_by("customer_id")
    assert wide_table.column_names == ["customer_id", *map(str, range(120))]
    np.testing.assert_array_equal(
        wide_table["7"], np.where(np.arange(6000) % 120 == 7, 2.5, 0)
    )
    expected = [(n, 120, 1, n % 5 + 0.5, n % 5 + 0.5, n % 120) for n in range(6000)]
    assert (
        to_sorted_rows(matrix.summarize_wide_rows(spark, str(output_dir))) == expected
    )
