"""Tests for shuffle-efficient table reconciliation and joins."""

import pytest

from tests.compare import assert_same_rows, to_sorted_rows
from tillwise.operators import joins
from tillwise.plans.reconciling import compare_by_key


def test_compare_by_key_shuffles_each_row_once(spark, stages_of):
    df = spark.range(0, 5000, numPartitions=4).selectExpr(
        "hash(id) AS key", "id AS value"
    )
    stages = stages_of(compare_by_key(df, df, ["key"]).toArrow)
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 10_000


@pytest.mark.parametrize("by_digest", [False, True])
def test_compare_by_key_is_sensitive_to_nulls_case_whitespace_and_duplicates(
    spark, by_digest
):
    stored = [
        (1, "a", None),
        (2, "a", "b"),
        (3, "ab", ""),
        (4, "a", "b"),
        (5, "a", "b"),
    ]
    current = [
        (1, None, "a"),
        (2, "A", "b"),
        (3, "a", "b"),
        (4, "a ", "b"),
        (6, "a", "b"),
    ]
    stored += [(7, "a", "b")] * 3 + [(8, None, None)] * 2
    current += [(7, "a", "b")] + [(8, None, None)] * 2
    dfs = [
        spark.createDataFrame(rows, "k int, x string, y string")
        for rows in (stored, current)
    ]
    expected = ["stale"] * 4 + ["surplus", "missing", "stale", "equal"]
    assert to_sorted_rows(compare_by_key(*dfs, ["k"], by_digest)) == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_bloom_filter_join_is_exact_with_saturated_filter(
    spark, as_on_a_cluster, monkeypatch, how
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    fact_df = spark.range(3000).selectExpr("nullif(id % 1000, 7) AS key", "id AS line")
    lookup_df = spark.range(120).selectExpr(
        "nullif(id % 60 * 19, 0) AS key", "id AS detail"
    )
    joined_df = joins.bloom_filter_join(fact_df, lookup_df, "key", how)
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))
