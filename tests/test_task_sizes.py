"""Tests that task count grows with table size while task size stays bounded."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import shops
from tests.compare import assert_same_rows, run_duckdb_query
from tests.test_queries import STATEMENTS
from tillwise.operators.features import build_customer_features
from tillwise.operators.matrix import interactions
from tillwise.operators.segment_model import SegmentModel
from tillwise.queries import all_queries
from tillwise.sources.formats import FileFormat
from tillwise.sources.shop import Shop

NUM_PURCHASE_LINES = 20_000
JOBS = [
    "build_warehouse",
    "run_warehouse_reports",
    "warehouse_sql",
    "assign_saved_segments",
    "upsert_purchases",
    "stream_purchase_history",
]
JOBS_THAT_SPLIT = [
    "warehouse_sql",
    "assign_saved_segments",
    "upsert_purchases",
]


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    rng = random.Random(1)
    customer_product_pairs = [
        (rng.randrange(3000), rng.randrange(40)) for _ in range(NUM_PURCHASE_LINES)
    ]
    tables = {
        "purchases": shops.make_purchase_rows(customer_product_pairs),
        "products": shops.make_product_rows(range(40)),
        "segment_labels": [(customer, customer % 3) for customer in range(3000)],
    }
    data_dir = shops.write_source_tables(tmp_path_factory.mktemp("busy"), tables)
    path = f"{data_dir}/purchases.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=NUM_PURCHASE_LINES // 20)
    return data_dir


@pytest.fixture(scope="module")
def one_row_group_dir(tmp_path_factory) -> str:
    rng = random.Random(2)
    rows = shops.make_purchase_rows(
        [(rng.randrange(3000), rng.randrange(40)) for _ in range(NUM_PURCHASE_LINES)]
    )
    tables = {
        "purchases": [*rows, *rows[:200], (NUM_PURCHASE_LINES, *[None] * 5)],
        "products": shops.make_product_rows(range(40)),
        "segment_labels": [(customer, customer % 3) for customer in range(3000)],
        "purchase_feed": [
            (n, datetime(2025, 7, 1), n % 2 == 0, row[0], 3000 + n, *row[2:])
            for n, row in enumerate(rows[::100])
        ],
    }
    return shops.write_source_tables(tmp_path_factory.mktemp("one_row_group"), tables)


@pytest.fixture
def small_tasks(configure) -> None:
    configure("spark.sql.shuffle.partitions", "8")
    configure("spark.sql.files.maxPartitionBytes", "128m")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    configure("spark.tillwise.maxTaskBytes", "50000")


@pytest.mark.parametrize("name", JOBS)
def test_mean_records_per_task_is_bounded_in_every_stage(
    spark, busy_dir, configure, stages_of, name
):
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.files.maxPartitionBytes", "128m")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    configure("spark.tillwise.maxTaskBytes", "50000")
    stages = stages_of(lambda: all_queries()[name](spark, busy_dir).toArrow())
    records_per_task = [
        (s.inputRecords() + s.shuffleReadRecords()) / s.numCompleteTasks()
        for s in stages
    ]
    assert max(records_per_task) < NUM_PURCHASE_LINES / 2


@pytest.mark.parametrize("name", JOBS_THAT_SPLIT)
def test_large_row_group_is_split_across_tasks(
    spark, one_row_group_dir, small_tasks, stages_of, name
):
    query, results = all_queries()[name], []
    stages = stages_of(
        lambda: results.append(query(spark, one_row_group_dir).toArrow())
    )
    assert_same_rows(results[0], run_duckdb_query(one_row_group_dir, STATEMENTS[name]))

    status_store = spark.sparkContext._jsc.sc().statusStore()
    records_per_task = []
    for stage in stages:
        # Skip stages that only count or copy rows, since they do not buffer them in memory.
        records_written = stage.outputRecords() + stage.shuffleWriteRecords()
        if stage.peakExecutionMemory() and records_written > NUM_PURCHASE_LINES / 2:
            tasks = status_store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            task_metrics = [
                tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
            ]
            records_per_task += [
                metrics.inputMetrics().recordsRead() for metrics in task_metrics
            ]
    assert 0 < max(records_per_task) < NUM_PURCHASE_LINES / 2


def test_gzipped_table_is_split_without_losing_rows(
    spark, one_row_group_dir, small_tasks, tmp_path
):
    purchases_df = Shop(spark, one_row_group_dir).purchases.coalesce(1)
    split_df = Shop.write(
        spark, str(tmp_path), FileFormat("csv"), purchases=purchases_df
    ).split_purchases
    assert_same_rows(split_df.toArrow(), purchases_df.toArrow())
    partition_counts = split_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < NUM_PURCHASE_LINES / 2


def test_table_with_small_row_groups_is_not_copied(spark, busy_dir, small_tasks):
    shop = Shop(spark, busy_dir)
    assert shop.split_purchases is shop.purchases


def test_centroids_are_computed_without_collecting_labels(spark, busy_dir, stages_of):
    shop = Shop(spark, busy_dir)
    features = build_customer_features(interactions(shop.purchases))
    labels_df = shop.segment_labels
    stages = stages_of(lambda: SegmentModel.from_labels(features, labels_df))
    label_scans = [stage for stage in stages if stage.inputRecords() == 3000]
    assert label_scans and all(stage.shuffleWriteRecords() for stage in label_scans)
