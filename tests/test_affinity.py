"""Test product graph components and latent factor recommendations against brute force."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests import dense
from tests.compare import run_duckdb_query, to_sorted_rows
from tillwise.operators import families
from tillwise.plans.recommending import backtest_factor_model
from tillwise.queries import recommendations
from tillwise.sources.shop import Shop

FIRST_PURCHASES_SQL = """
    SELECT customer_id, product_id,
           min(purchase_date) <= (SELECT max(purchase_date) - 30 FROM purchases) AS in_training
    FROM purchases JOIN products ON id = product_id
    WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY 1, 2
"""


def test_each_long_chain_forms_one_connected_component(spark):
    ids = random.Random(8).sample(range(-500, 500), 300)
    chains = ids[:200], ids[200:298], ids[298:]
    edges = [tuple(sorted(edge)) for chain in chains for edge in pairwise(chain)]
    edges_df = spark.createDataFrame(edges, "product_a long, product_b long")
    components_df = families.connected_components(edges_df)
    assert to_sorted_rows(components_df) == sorted(
        (p, min(c)) for c in chains for p in c if p != min(c)
    )


def test_factor_model_excludes_products_customer_bought_in_training(spark, odd_dir):
    training = (
        run_duckdb_query(odd_dir, FIRST_PURCHASES_SQL).to_pandas().query("in_training")
    )
    actual = recommendations.recommend_by_factors(spark, odd_dir).toArrow().to_pandas()
    assert set(actual.customer_id) <= set(training.customer_id)
    for customer_id, customer_purchases in training.groupby("customer_id"):
        candidates = set(training.product_id) - set(customer_purchases.product_id)
        customer_recs = actual[actual.customer_id == customer_id].sort_values("rank")
        assert list(customer_recs["rank"]) == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert (
            customer_recs.product_id.is_unique
            and set(customer_recs.product_id) <= candidates
        )
        assert customer_recs.score.is_monotonic_decreasing


def test_factor_model_beats_popularity_baseline_on_holdout(spark, larger_dir):
    shop = Shop(spark, larger_dir)
    backtest = backtest_factor_model(shop.purchases, shop.catalogue)
    holdout = (
        run_duckdb_query(larger_dir, FIRST_PURCHASES_SQL)
        .to_pandas()
        .query("not in_training")
    )
    assert backtest.hits == len(
        backtest.suggestions.toArrow().to_pandas().merge(holdout)
    )
    assert backtest.hits >= 2 * backtest.popularity_hits > 0
