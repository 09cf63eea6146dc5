"""Tests for query plans and for large-data and skew code paths, forced on small inputs."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from tests import shops
from tests.compare import assert_same_rows, run_duckdb_query, to_sorted_rows
from tests.test_queries import QUERIES, STATEMENTS
from tillwise.operators import bundles, matrix, pairs, sparse
from tillwise.operators.features import build_customer_features
from tillwise.operators.joins import salted_join
from tillwise.operators.purchases import get_basket_items, enrich_purchases
from tillwise.operators.ranking import rank_all
from tillwise.operators.suggestions import suggest
from tillwise.plans.etl import derive_tables
from tillwise.session import run_concurrently
from tillwise.sources.warehouse import Warehouse


def check(spark, data_dir, *query_names):
    results = run_concurrently(
        spark, lambda name: QUERIES[name](spark, data_dir).toArrow(), query_names
    )
    for name, result in zip(query_names, results):
        assert_same_rows(result, run_duckdb_query(data_dir, STATEMENTS[name]))


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_ranks_and_running_sums_span_range_partitions(spark, as_on_a_cluster):
    rng = random.Random(2)
    rows = [(i, Decimal(rng.choice([7, rng.randint(-99, 99)])) / 4) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, spend decimal(33,2)")
    ranked_df = rank_all(df, [desc("spend"), "id"], running={"so_far": "spend"})

    ids, spends = zip(*sorted(rows, key=lambda row: (-row[1], row[0])))
    expected = list(zip(range(1, 501), ids, accumulate(spends)))
    assert to_sorted_rows(ranked_df, "rank", "id", "so_far") == expected
    assert (
        ranked_df.select(spark_partition_id(), "rank")
        .toArrow()[0]
        .unique()
        .to_pylist()[1:]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_without_skew(spark, as_on_a_cluster, how):
    facts_df = spark.range(0, 9000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS copied_id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS account",
    )
    lookup_df = spark.range(800).selectExpr("id % 400 AS account", "id AS detail")
    joined_df = salted_join(facts_df, lookup_df, "account", how).withColumn(
        "task", spark_partition_id()
    )
    result = joined_df.toArrow()
    assert_same_rows(
        result.drop_columns("task"), facts_df.join(lookup_df, "account", how)
    )
    assert max(Counter(result["task"].to_pylist()).values()) < result.num_rows / 4


def test_pair_weight_never_overflows_silently(spark):
    interactions_df = spark.range(2).selectExpr("1L AS customer_id", "id AS product_id")
    assert to_sorted_rows(
        pairs.sum_pairwise_products(interactions_df, lit(2**30 + 1), "weight")
    ) == [(0, 1, (2**30 + 1) ** 2)]
    with pytest.raises(Exception, match="may not fit a bigint"):
        pairs.sum_pairwise_products(interactions_df, lit(2**32), "weight").collect()


def test_similarity_recommendations_fall_back_above_broadcast_limit(
    spark, odd_dir, configure
):
    configure(sparse.MODEL_LIMIT_SETTING, "500")
    check(
        spark,
        odd_dir,
        "recommend_by_similar_products",
        "recommend_by_similar_customers",
    )


def test_hot_product_key_does_not_skew_partitions(spark, as_on_a_cluster, configure):
    configure("spark.sql.shuffle.partitions", "32")
    customers_df = spark.range(6000).toDF("customer_id")
    catalogue_df = shops.create_source_df(
        spark, "products", shops.make_product_rows(range(400))
    )
    catalogue_df = catalogue_df.withColumnRenamed("id", "product_id")
    purchases_df = spark.range(0, 18_000, numPartitions=8).selectExpr(
        "id div 3 AS customer_id",
        "if(id % 3 = 0, 7, pmod(hash(id), 400)) AS product_id",
        "1 AS quantity",
        "1 AS unit_price",
    )
    for df in (
        enrich_purchases(purchases_df, catalogue_df),
        suggest(customers_df, catalogue_df, purchases_df),
    ):
        partition_ids = (
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
        assert max(Counter(partition_ids).values()) < 3 * len(partition_ids) / 32


def test_warehouse_build_scans_purchases_twice(spark, corner, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    purchases_df = corner.purchases.mapInArrow(count_rows, corner.purchases.schema)
    Warehouse(spark, str(tmp_path)).replace(
        derive_tables(corner.sources._replace(purchases=purchases_df))
    )
    assert rows_scanned.value == 2 * corner.purchases.count()


def test_tree_aggregation_merges_partial_sums(
    spark, odd_dir, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(sparse, "MAX_FAN_IN", 2)
    check(spark, odd_dir, "segment_silhouette")


def test_multi_pass_bundle_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bundles, "CANDIDATES_PER_PASS", 80)
    rng = random.Random(4)
    baskets = [range(9)] * 3
    baskets += [sorted(rng.sample(range(9), rng.randint(1, 6))) for _ in range(70)]
    items = [
        (customer, product)
        for customer, basket in enumerate(baskets)
        for product in basket
    ]
    invalid_items = [(None, 1), (1, None), (1, 99)]
    purchases_df = shops.create_source_df(
        spark, "purchases", shops.make_purchase_rows(items * 2 + invalid_items)
    )
    catalogue_df = spark.range(9).toDF("product_id")

    subset_counts = Counter(
        s for basket in baskets for n in (2, 3, 4) for s in combinations(basket, n)
    )
    bundles_df = bundles.frequent_bundles(get_basket_items(purchases_df, catalogue_df))
    expected = sorted(
        (list(subset), count) for subset, count in subset_counts.items() if count >= 5
    )
    assert to_sorted_rows(bundles_df, "products", "basket_count") == expected


def test_rejects_oversized_results_before_collecting(odd, monkeypatch):
    monkeypatch.setattr(sparse, "MAX_MODEL_VALUES", 10)
    with pytest.raises(sparse.ModelTooLargeError):
        build_customer_features(matrix.interactions(odd.purchases))
    with pytest.raises(ValueError, match="long form"):
        matrix.pivot_to_wide(matrix.interactions(odd.purchases), max_columns=10)


def test_filters_and_projections_are_pushed_down(spark, odd_dir, capsys):
    plan = get_query_plan(QUERIES["customer_spend"](spark, odd_dir), capsys)
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert (
        "ReadSchema: struct<customer_id:bigint,quantity:int,unit_price:decimal(12,2)>"
        in plan
    )


def test_purchase_history_applies_window_limit_before_shuffle(spark, odd_dir, capsys):
    plan = get_query_plan(QUERIES["purchase_history"](spark, odd_dir), capsys)
    assert "row_number(), 20, Partial" in plan


@pytest.mark.parametrize(
    "name", ["recommend_by_segment", "unpurchased_products", "customer_value"]
)
def test_plan_avoids_cross_joins_and_single_partition(
    spark, odd_dir, as_on_a_cluster, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, odd_dir), capsys)
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoop", "SinglePartition")
    )
