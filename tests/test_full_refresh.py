"""Tests for the physical plan of the full refresh result."""

from tillwise.queries.clustering import refresh_all_stages


def test_recommendations_are_not_broadcast_regardless_of_compressed_size(
    spark, corner_dir, capsys
):
    refresh_all_stages(spark, corner_dir).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
