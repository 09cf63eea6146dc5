"""Tests for assigning segment labels to buyers."""

import numpy as np
import pandas as pd

from tests.compare import to_sorted_rows
from tillwise.operators.features import Scaler, build_buyer_vectors, explode_vectors
from tillwise.operators.segment_model import SegmentModel


def test_assign_preserves_all_vector_entries_without_join(spark, capsys):
    scaler = Scaler(pd.Index([1, 2]), np.zeros(2), np.ones(2))
    model = SegmentModel(scaler, np.array([3, 8]), np.eye(2))
    rows = [(10, 1, 2.0), (10, 99, 5.0), (11, 2, 1.0)]
    interactions_df = spark.createDataFrame(
        rows, "customer_id long, product_id long, mean_quantity double"
    )
    labelled_df = explode_vectors(
        model.assign(build_buyer_vectors(interactions_df), "entries"), "segment"
    )
    assert to_sorted_rows(labelled_df) == [
        (10, 3, 1, 2.0),
        (10, 3, 99, 5.0),
        (11, 8, 2, 1.0),
    ]
    labelled_df.explain()
    assert "Join" not in capsys.readouterr().out
