"""Test applying a change feed to a large purchases table."""

from datetime import datetime

from tests import shops
from tillwise.operators.changes import apply_changes


def test_unchanged_rows_are_not_shuffled(spark, as_on_a_cluster, stages_of):
    rows = shops.make_purchase_rows([(i % 50, i % 7) for i in range(5000)])
    now = datetime(2025, 7, 1)
    changes = [(n, now, True, row[0], *[None] * 5) for n, row in enumerate(rows[::100])]
    purchases_df = shops.create_source_df(spark, "purchases", rows)
    merged_df = apply_changes(
        purchases_df, shops.create_source_df(spark, "purchase_feed", changes)
    )
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages_of(merged_df.toArrow)) < 500
    )
    assert merged_df.count() == 4950
