"""Tests comparing approximate aggregations with exact results."""

import random

import pytest

from tests import shops
from tests.compare import run_duckdb_query, to_sorted_rows
from tillwise.queries import estimates
from tillwise.queries.common import TOTALS_CTE, pairs_sql

PRODUCT_BUYERS_SQL = """
    SELECT id, count(purchase_id), count(DISTINCT customer_id)
    FROM products LEFT JOIN purchases ON id = product_id GROUP BY id ORDER BY id
"""
ACTIVE_BUYERS_SQL = """
    WITH lines AS (
        SELECT category, purchase_date AS day, customer_id
        FROM purchases JOIN products ON id = product_id WHERE customer_id IS NOT NULL
    )
    SELECT category, last_day, last_day - 29, count(*), count(DISTINCT customer_id)
    FROM (SELECT DISTINCT category, day AS last_day FROM lines) JOIN lines USING (category)
    WHERE day BETWEEN last_day - 29 AND last_day GROUP BY ALL ORDER BY ALL
"""
SEGMENT_SPENDS_SQL = f"""
    WITH {TOTALS_CTE}
    SELECT segment, list(spend::DOUBLE) FROM totals JOIN segment_labels USING (customer_id)
    WHERE segment IS NOT NULL GROUP BY segment
"""
PAIR_WEIGHTS_SQL = f"""
    WITH lines AS (FROM purchases JOIN products ON id = product_id), {pairs_sql("pairs", "lines")}
    FROM pairs
"""


@pytest.fixture(params=["odd_dir", "larger_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql) -> list[tuple]:
    return list(zip(*run_duckdb_query(data_dir, sql).to_pydict().values()))


def assert_counts_are_close(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    for (*_, estimate), (*_, exact) in zip(actual, expected):
        assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def weight_errors(spark, data_dir) -> list[float]:
    exact_weights = {
        (a, b): weight for a, b, weight in query_exact_rows(data_dir, PAIR_WEIGHTS_SQL)
    }
    actual = to_sorted_rows(estimates.approx_top_pairs(spark, data_dir))
    assert [rank for rank, *_ in actual] == list(range(1, 101))
    assert actual == sorted(actual, key=lambda row: (-row[3], row[1], row[2]))
    expected_weights = [exact_weights.pop((a, b)) for _, a, b, _ in actual]
    assert max(exact_weights.values()) <= 1.11 * min(expected_weights)
    return [abs(row[3] / weight - 1) for row, weight in zip(actual, expected_weights)]


def test_buyers_per_product(spark, data_dir):
    actual = to_sorted_rows(estimates.approx_product_buyers(spark, data_dir))
    assert_counts_are_close(actual, query_exact_rows(data_dir, PRODUCT_BUYERS_SQL))


def test_active_buyers(spark, data_dir):
    actual = to_sorted_rows(estimates.approx_active_buyers(spark, data_dir))
    assert_counts_are_close(actual, query_exact_rows(data_dir, ACTIVE_BUYERS_SQL))


def test_spend_quantiles(spark, data_dir):
    spends_by_segment = dict(query_exact_rows(data_dir, SEGMENT_SPENDS_SQL))
    actual = to_sorted_rows(estimates.approx_spend_quantiles(spark, data_dir))
    expected_keys = [
        (segment, p)
        for segment in sorted(spends_by_segment)
        for p in (10, 25, 50, 75, 90, 99)
    ]
    assert [row[:2] for row in actual] == expected_keys
    for segment, percentile, buyer_count, spend in actual:
        assert buyer_count == len(spends_by_segment[segment])
        ranks = [
            i
            for i, value in enumerate(sorted(spends_by_segment[segment]), 1)
            if value == spend
        ]
        assert (
            min(abs(rank - buyer_count * percentile / 100) for rank in ranks)
            <= 1 + 0.005 * buyer_count
        )


def test_top_pairs_are_exact(spark, data_dir):
    assert max(weight_errors(spark, data_dir)) == 0


def test_top_pairs_count_small_baskets_under_customer_skew(spark, tmp_path):
    rng = random.Random(9)
    entries = [
        (-1, product_id)
        for product_id in range(16)
        for _ in range(600 + 10 * product_id)
    ]
    entries += [
        (c, product_id)
        for c in range(20_000)
        for product_id in rng.sample(range(16), 2)
    ]
    entries += [(None, 1), (1, None), (-1, 99)]
    tables = {
        "purchases": shops.make_purchase_rows(entries),
        "products": shops.make_product_rows(range(16)),
    }
    assert max(weight_errors(spark, shops.write_source_tables(tmp_path, tables))) == 0
