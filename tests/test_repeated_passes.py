"""Tests for caching buyer vectors in memory across repeated passes."""

import numpy as np
import pandas as pd

from tillwise.operators.features import build_buyer_vectors
from tillwise.operators.sparse import repeated_passes


def test_cached_buyer_vectors_are_compact_and_lossless(spark):
    interactions_df = spark.range(60_000).selectExpr(
        "id div 20 AS customer_id",
        "id % 300 AS product_id",
        "id % 7 / 3 AS mean_quantity",
    )
    with repeated_passes(
        build_buyer_vectors(interactions_df), pd.Index(range(300))
    ) as run_pass:
        totals = run_pass(
            lambda batch: np.bincount(batch.slots, batch.values, 300), 300
        )
        jvm_context = spark.sparkContext._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        cached_rdd_info = max(jvm_context.getRDDStorageInfo(), key=lambda rdd: rdd.id())
        assert 0 < cached_rdd_info.memSize() < 5 * 60_000
    ids = np.arange(60_000)
    np.testing.assert_allclose(totals, np.bincount(ids % 300, ids % 7 / 3), rtol=1e-12)
