"""Tests for streaming jobs that are interrupted mid-batch and restarted."""

import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import dense, shops
from tests.compare import assert_same_rows, run_duckdb_query, to_sorted_rows
from tillwise.operators.segment_model import SegmentModel
from tillwise.operators.suggestions import suggest
from tillwise.queries import streams
from tillwise.sources import stored
from tillwise.sources.arrivals import read_inbox_stream, replay_as_stream
from tillwise.sources.shop import Shop
from tillwise.streaming import purchases, requests
from tillwise.streaming.segments import OnlineKMeansSegments


class Inbox:
    """A streaming source directory where each file written by a test becomes one micro-batch."""

    def __init__(self, spark, parent_dir: Path, table: str):
        self.table = table
        self.folder = parent_dir / f"{table}-inbox"
        self.folder.mkdir()
        self.stream = read_inbox_stream(
            spark, str(self.folder), table, files_per_batch=1
        )

    def deliver(self, rows: list[tuple]) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            shops.create_arrow_table(self.table, rows), self.folder / file_name
        )


def assert_matches_sql(df, data_dir, sql):
    expected = run_duckdb_query(data_dir, sql)
    double_casts = {
        c: df[c].cast("double") for c, dtype in df.dtypes if "decimal" in dtype
    }
    assert_same_rows(
        df.withColumns(double_casts).select(expected.column_names), expected
    )


@pytest.fixture(autouse=True)
def frequent_full_copies(monkeypatch):
    monkeypatch.setattr(stored, "MAX_PATCHES", 1)


@pytest.fixture
def resumed(spark, odd, tmp_path, stop_at):
    """Run a job, interrupt it before `table` publishes version 2, and restart in the same directory.

    `source` is a streaming DataFrame or the name of a table to replay.
    """

    def run_with_restart(job_class, job_args, source, table):
        def run_job():
            job = job_class(spark, f"{tmp_path}/job", *job_args)
            is_table_name = isinstance(source, str)
            return job.catch_up(
                replay_as_stream(odd, source, job.folder, batches=4)
                if is_table_name
                else source
            )

        stop_at(f"{table}/_published/000002")
        with pytest.raises(StreamingQueryException, match="stopped at"):
            run_job()
        return run_job()

    return run_with_restart


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_all_rows_across_batches(spark, odd, tmp_path, files):
    shop = Shop.write(
        spark, f"{tmp_path}/shop", purchases=odd.purchases.repartition(files)
    )
    job = purchases.CustomerSpend(spark, f"{tmp_path}/job")
    query = job.start(replay_as_stream(shop, "purchases", job.folder))
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == odd.purchases.count()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplicates_purchases_across_restarts(spark, odd, odd_dir, tmp_path):
    purchase_rows = shops.make_edge_case_dataset()["purchases"]
    inbox = Inbox(spark, tmp_path, "purchases")
    for batch in (purchase_rows[:400], purchase_rows[200:]):
        inbox.deliver(batch)
        job = purchases.EnrichedPurchases(spark, f"{tmp_path}/job", odd.catalogue)
        result_df = job.catch_up(inbox.stream)
    assert_matches_sql(result_df, odd_dir, streams.STREAM_ENRICHED_PURCHASES_SQL)


def test_batch_published_before_checkpoint_commit_is_applied_once(
    spark, odd, odd_dir, tmp_path
):
    class FailAfterPublishJob(purchases.CustomerSpend):
        def apply(self, batch_df, version):
            super().apply(batch_df, version)
            if version == 2:
                raise InterruptedError("stopped after publishing")

    stream_df = replay_as_stream(odd, "purchases", str(tmp_path))
    with pytest.raises(StreamingQueryException, match="stopped after"):
        FailAfterPublishJob(spark, str(tmp_path)).catch_up(stream_df)
    result_df = purchases.CustomerSpend(spark, str(tmp_path)).catch_up(stream_df)
    assert_matches_sql(result_df, odd_dir, streams.STREAM_CUSTOMER_SPEND_SQL)


def test_running_job_updates_result_after_each_batch(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "purchases")
    job = purchases.CustomerSpend(spark, f"{tmp_path}/job")
    query = job.start(inbox.stream, interval="100 milliseconds")
    try:
        for count in (1, 2):
            inbox.deliver(shops.make_purchase_rows([(7, 1, 3)]))
            query.processAllAvailable()
            assert to_sorted_rows(job.result()) == [(7, 3 * count, count, 3)]
    finally:
        query.stop()


def test_restart_fails_when_checkpoint_is_missing(spark, odd, tmp_path):
    stream_df = replay_as_stream(odd, "purchases", str(tmp_path), batches=1)
    purchases.CustomerSpend(spark, f"{tmp_path}/job").catch_up(stream_df)
    ignore_checkpoint = shutil.ignore_patterns("checkpoint")
    shutil.copytree(tmp_path / "job", tmp_path / "restored", ignore=ignore_checkpoint)
    with pytest.raises(RuntimeError, match="checkpoint"):
        purchases.CustomerSpend(spark, f"{tmp_path}/restored").start(stream_df)


def test_weekly_top_products_after_restart(odd, odd_dir, resumed):
    result_df = resumed(
        purchases.WeeklyTopProducts, [odd.catalogue], "purchases", "top_products"
    )
    assert_matches_sql(result_df, odd_dir, streams.STREAM_WEEKLY_TOP_PRODUCTS_SQL)


def test_purchase_histories_after_restart(odd_dir, resumed):
    result_df = resumed(
        purchases.PurchaseHistories, [], "purchases", "purchase_history"
    )
    assert_matches_sql(result_df, odd_dir, streams.STREAM_PURCHASE_HISTORY_SQL)


def test_co_purchase_pairs_after_restart(odd_dir, resumed):
    result_df = resumed(purchases.CoPurchasePairs, [], "purchases", "baskets")
    assert_matches_sql(result_df, odd_dir, streams.STREAM_CO_PURCHASE_PAIRS_SQL)


def test_product_popularity_after_restart(odd, odd_dir, resumed):
    result_df = resumed(
        purchases.ProductPopularity, [odd.purchases], "purchase_feed", "popularity"
    )
    ranking_df = result_df.withColumn("rank", result_df["rank"].cast("int"))
    assert_matches_sql(ranking_df, odd_dir, streams.STREAM_PRODUCT_POPULARITY_SQL)


def test_deduplicates_requests_across_restarts(spark, odd, odd_dir, tmp_path):
    recommendations_df = suggest(
        odd.customers, odd.catalogue, odd.purchases, odd.segment_labels
    )
    request_rows = shops.make_edge_case_dataset()["dashboard_requests"]
    inbox = Inbox(spark, tmp_path, "dashboard_requests")
    for batch in (request_rows[:40], request_rows[30:]):
        inbox.deliver(batch)
        job = requests.ServedRequests(
            spark, f"{tmp_path}/job", odd.customers, recommendations_df
        )
        result_df = job.catch_up(inbox.stream)
    assert_matches_sql(result_df, odd_dir, streams.STREAM_SERVE_REQUESTS_SQL)


def test_request_follow_ups_are_independent_of_arrival_order(
    spark, odd, odd_dir, tmp_path, resumed
):
    tables = shops.make_edge_case_dataset()
    request_inbox = Inbox(spark, tmp_path, "dashboard_requests")
    purchase_inbox = Inbox(spark, tmp_path, "purchases")
    job = requests.RequestFollowUps(spark, f"{tmp_path}/job", odd.customers)
    combined_df = job.combine(request_inbox.stream, purchase_inbox.stream)

    request_inbox.deliver(tables["dashboard_requests"][:40])
    assert set(
        to_sorted_rows(job.catch_up(combined_df), "purchase_count", "revenue")
    ) == {(0, 0)}
    purchase_inbox.deliver(tables["purchases"])
    resumed(
        requests.RequestFollowUps, [odd.customers], combined_df, "request_follow_ups"
    )
    request_inbox.deliver(tables["dashboard_requests"][30:])
    assert_matches_sql(
        job.catch_up(combined_df), odd_dir, streams.STREAM_REQUEST_FOLLOW_UPS_SQL
    )


def test_online_kmeans_reflects_all_processed_buyers(spark, odd_dir, tmp_path, resumed):
    labels_df = resumed(OnlineKMeansSegments, [], "purchases", "segment_model")
    model = SegmentModel.load(spark, f"{tmp_path}/job/segment_model")
    quantities = dense.quantity_matrix(odd_dir)
    buyer_ids, segments = zip(
        *to_sorted_rows(OnlineKMeansSegments(spark, f"{tmp_path}/job").members.read())
    )
    assert list(buyer_ids) == list(quantities.index)
    np.testing.assert_allclose(model.scaler.mean, quantities.mean())
    np.testing.assert_allclose(model.scaler.deviation, quantities.std(ddof=0))
    segment_means = quantities.groupby(np.array(segments)).mean()
    np.testing.assert_allclose(model.centres, segment_means, atol=1e-12)

    factors = model.scaler.factors
    squared_distances = dense.squared_distances(
        quantities.to_numpy() * factors, model.centres * factors
    )
    labelled_ids, nearest, distances = zip(*to_sorted_rows(labels_df))
    assert labelled_ids == buyer_ids and list(nearest) == list(
        model.segments[squared_distances.argmin(axis=1)]
    )
    np.testing.assert_allclose(distances, squared_distances.min(axis=1), atol=1e-9)


def test_assigns_new_customers_to_expected_clusters_without_refit(
    spark, tmp_path, monkeypatch
):
    interactions = shops.make_clustered_interactions()
    inbox = Inbox(spark, tmp_path, "purchases")
    job = OnlineKMeansSegments(spark, f"{tmp_path}/job")
    inbox.deliver(
        shops.make_purchase_rows([row for row in interactions if row[0] < 40])
    )
    job.catch_up(inbox.stream)

    monkeypatch.delattr(SegmentModel, "fit")
    new_interactions = [row for row in interactions if row[0] >= 40]
    random.Random(1).shuffle(new_interactions)
    inbox.deliver(shops.make_purchase_rows(new_interactions[:300]))
    inbox.deliver(shops.make_purchase_rows(new_interactions[300:]))
    labels_df = job.catch_up(inbox.stream)
    assert to_sorted_rows(labels_df, "customer_id", "segment") == [
        (c, c % 4) for c in range(200)
    ]
