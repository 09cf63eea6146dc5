"""Tests for batch job outputs, idempotency, failure recovery and invalid input handling."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from tests import shops
from tests.compare import assert_same_rows, run_duckdb_query, to_sorted_rows
from tests.test_queries import QUERIES
from tillwise.plans import (
    etl,
    intake,
    publishing,
    recommending,
    reporting,
    segmentation,
)
from tillwise.plans.all_stages import refresh_all_stages
from tillwise.plans.pages import CustomerPageService, UnknownCustomerError
from tillwise.plans.reconciling import reconcile_warehouse
from tillwise.queries import clustering
from tillwise.queries.common import recommendations_sql
from tillwise.queries.incremental import (
    REFRESH_CUSTOMER_SPEND_SQL,
    UPSERT_CUSTOMERS_SQL,
)
from tillwise.sources.exports import export_path, read_export
from tillwise.sources.files import MissingTableError
from tillwise.sources.schemas import SOURCE_SCHEMAS
from tillwise.sources.shop import Shop
from tillwise.sources.stored import StoredTable
from tillwise.sources.warehouse import WAREHOUSE_TABLES, Warehouse


@pytest.fixture
def warehouse(spark, corner, tmp_path) -> Warehouse:
    instance = Warehouse(spark, f"{tmp_path}/warehouse")
    instance.replace(etl.derive_tables(corner.sources))
    return instance


def test_rebuild_returns_summary_and_preserves_segments(
    spark, corner, corner_dir, warehouse
):
    segments_df = segmentation.store_segments(
        warehouse, corner.customers, corner.segment_labels
    )
    segments_before = to_sorted_rows(segments_df)
    totals_before = to_sorted_rows(etl.compute_control_totals(warehouse.read()))
    summary = etl.build_warehouse(spark, corner_dir, warehouse.folder)
    assert summary.source_rows == {"customers": 5, "products": 6, "purchases": 10}
    assert summary.matrix_shape == (4, 5)
    assert (summary.best_seller.product_name, summary.best_seller.purchase_count) == (
        "Lamp",
        3,
    )
    assert to_sorted_rows(etl.compute_control_totals(warehouse.read())) == totals_before
    assert to_sorted_rows(warehouse.segments.read()) == segments_before


def test_interrupted_build_is_not_visible_until_rerun_completes(
    spark, odd_dir, warehouse, stop_at
):
    stop_at("interactions/_published")
    with pytest.raises(InterruptedError):
        etl.build_warehouse(spark, odd_dir, warehouse.folder)
    assert warehouse.read()["customers"].count() == 5
    etl.build_warehouse(spark, odd_dir, warehouse.folder)
    assert warehouse.read()["customers"].count() == 60


def test_build_writes_nothing_when_source_table_is_missing(spark, corner, tmp_path):
    Shop.write(
        spark, f"{tmp_path}/shop", customers=corner.customers, products=corner.products
    )
    with pytest.raises(MissingTableError, match="purchases"):
        etl.build_warehouse(spark, f"{tmp_path}/shop", f"{tmp_path}/warehouse")
    assert not (tmp_path / "warehouse").exists()


def test_reports_read_from_stored_warehouse(spark, odd_dir, warehouse):
    reports = reporting.run_reports(spark, warehouse.folder, source_folder=odd_dir)
    assert [report.row_count for report in reports.values()] == [5, 4, 4, 6, 3, 3]
    assert [report.title for report in reports.values()] == list(
        reporting.REPORT_TITLES.values()
    )
    assert tuple(reports["top_product_pairs"].rows.first()) == (
        1,
        0,
        1,
        "Lamp",
        "Ball",
        3,
    )


def test_run_sql_exposes_all_tables_binds_parameters_and_preserves_order(
    spark, warehouse
):
    counts_sql = " UNION ALL ".join(
        f"SELECT count(*) AS n FROM {name}" for name in WAREHOUSE_TABLES
    )
    sql = f"SELECT n FROM ({counts_sql}) WHERE n > :least ORDER BY n DESC"
    report = reporting.run_sql(spark, warehouse.read(), sql, "Sizes", {"least": 4})
    assert (report.title, report.row_count) == ("Sizes", 6)
    assert [row.n for row in report.rows.collect()] == [10, 9, 8, 6, 5, 5]


def test_segmentation_stores_labels_profiles_elbow_curve_and_projection(
    spark, warehouse
):
    options = {"with_elbow_curve": True, "with_map": True}
    result = segmentation.segment_customers(spark, warehouse.folder, **options)
    stored_labels = to_sorted_rows(warehouse.segments.read(), "customer_id", "segment")
    assert stored_labels == [(1, 0), (2, 1), (3, 2), (4, 3), (5, None)]
    profile = result.profiles.where("segment = 0").first()
    assert (profile.customer_count, profile.avg_spend, profile.main_cities[0].city) == (
        1,
        349.95,
        "Cali",
    )
    assert [k for k, _ in to_sorted_rows(result.elbow_curve)] == [1, 2, 3, 4]
    assert (
        to_sorted_rows(result.buyer_map, "customer_id", "segment") == stored_labels[:4]
    )


def test_global_fallback_applies_to_missing_but_not_corrupt_segment_table(
    spark, corner, warehouse
):
    def run_and_collect_methods():
        return set(
            to_sorted_rows(
                recommending.recommend_products(spark, warehouse.folder), "method"
            )
        )

    assert run_and_collect_methods() == {("global",)}
    segmentation.store_segments(warehouse, corner.customers, corner.segment_labels)
    assert run_and_collect_methods() == {("global",), ("segment",)}
    assert warehouse.suggestions.read().count() == 16

    # Simulate corrupt Parquet files.
    for part_file in Path(warehouse.segments.path).rglob("*.parquet"):
        part_file.write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        run_and_collect_methods()


def test_customer_page_reflects_segment_labels_and_matches_batch_lookup(
    spark, corner, warehouse
):
    unlabelled_page = CustomerPageService(spark, warehouse.folder).of_name("Ana")
    assert to_sorted_rows(unlabelled_page.card, "segment", "segment_size") == [
        (None, None)
    ]
    assert set(to_sorted_rows(unlabelled_page.suggestions, "method")) == {("global",)}

    segmentation.store_segments(warehouse, corner.customers, corner.segment_labels)
    service = CustomerPageService(spark, warehouse.folder)
    page = service.of_name("Ana")
    profile = page.card.first()
    assert (profile.customer_id, profile.spend_text, profile.segment_spend_text) == (
        1,
        "$349.95",
        "$366.64",
    )
    assert [row.product_name for row in page.suggestions.collect()] == ["Ball", "Desk"]
    assert [row.purchase_id for row in page.history.collect()] == [3, 2, 1]
    assert_same_rows(
        service.of_names(corner.customers).rows().where("customer_id = 1"), page.rows()
    )
    with pytest.raises(UnknownCustomerError):
        service.of_name("ana")


def test_lookup_reuses_precomputed_results_and_exports_only_requested_customer(
    spark, corner, warehouse, tmp_path, monkeypatch
):
    segmentation.store_segments(warehouse, corner.customers, corner.segment_labels)
    CustomerPageService(spark, warehouse.folder)
    monkeypatch.delattr("tillwise.plans.pages.suggest")
    monkeypatch.delattr("tillwise.operators.dashboard.segment_figures")
    service = CustomerPageService(spark, warehouse.folder)
    assert service.of_name("Marta").card.first().segment_size == 3
    for name in ("Ana", "Marta"):
        service.export(name, f"{tmp_path}/exports", datetime(2025, 7, 1, 18, 30, 5))
    (part_file,) = tmp_path.glob(
        "exports/customer_1/recommendations_20250701_183005.csv/*.csv"
    )
    assert part_file.read_text().splitlines() == [
        "customer_id,rank,product_id,product_name,category,price,score,method",
        "1,1,3,Ball,Toys,149.99,2,segment",
        "1,2,2,Desk,Home,150.00,1,segment",
    ]


def test_views_expose_latest_published_load_to_other_sessions(
    spark, corner, odd, warehouse, stop_at
):
    reader_session = spark.newSession()

    def count_rows(*table_names):
        return [
            reader_session.sql(f"SELECT count(*) FROM shop.{name}").first()[0]
            for name in table_names
        ]

    segmentation.store_segments(warehouse, corner.customers, corner.segment_labels)
    publishing.register_views(spark, warehouse.folder, "shop")
    stop_at("interactions/_published")
    with pytest.raises(InterruptedError):
        publishing.publish_warehouse(
            odd.sources, warehouse.folder, "shop", drop_superseded=True
        )
    assert count_rows("customers", "customer_segments") == [5, 5]

    publishing.publish_warehouse(
        odd.sources, warehouse.folder, "shop", drop_superseded=True
    )
    assert count_rows("customers", "customer_segments") == [60, 5]
    all_versions_df = reader_session.read.parquet(
        f"{warehouse.folder}/customers", recursiveFileLookup=True
    )
    assert all_versions_df.count() == 60


def test_drop_superseded_retains_single_version_after_repeated_loads(
    spark, corner, tmp_path
):
    for _ in range(3):
        Shop.write(
            spark, str(tmp_path), drop_superseded=True, purchases=corner.purchases
        )
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 10
    )


def test_reconciliation_reports_each_mismatched_key(spark, corner, warehouse, tmp_path):
    def reconcile(sources):
        summary_df = reconcile_warehouse(
            sources, warehouse.folder, f"{tmp_path}/findings"
        )
        return {name: tuple(counts) for name, *counts in summary_df.collect()}

    assert all(
        counts[0] and not any(counts[1:])
        for counts in reconcile(corner.sources).values()
    )
    # Duplicate purchase 1 and reassign customer 3's only purchase to customer 5 under a new ID.
    rows = shops.make_small_dataset()["purchases"]
    rows = [(11, 5, *row[2:]) if row[0] == 8 else row for row in rows] + rows[:1]
    assert reconcile(
        corner.sources._replace(
            purchases=shops.create_source_df(spark, "purchases", rows)
        )
    ) == {
        "customers": (5, 0, 0, 0),
        "products": (6, 0, 0, 0),
        "enriched_purchases": (8, 1, 1, 1),
        "interactions": (7, 1, 1, 1),
        "customer_spend": (2, 1, 1, 1),
        "customer_purchase_count": (2, 1, 1, 1),
        "customer_top_products": (6, 1, 1, 1),
        "product_popularity": (4, 1, 0, 0),
    }
    findings_df = StoredTable(spark, f"{tmp_path}/findings").read()
    assert to_sorted_rows(
        findings_df.where("table_name = 'customer_spend'"), "key", "finding"
    ) == [
        ('{"customer_id":1}', "stale"),
        ('{"customer_id":3}', "surplus"),
        ('{"customer_id":5}', "missing"),
    ]


def test_reconciliation_detects_customer_and_spend_changes_from_incremental_feeds(
    spark, odd_dir
):
    actual = {
        row[0]: row[1:]
        for row in QUERIES["reconcile_warehouse"](spark, odd_dir).collect()
    }
    outcome_counts = Counter(
        run_duckdb_query(odd_dir, UPSERT_CUSTOMERS_SQL)["outcome"].to_pylist()
    )
    assert actual["customers"] == (
        *map(outcome_counts.get, ("unchanged", "updated", "inserted")),
        0,
    )
    spends = run_duckdb_query(odd_dir, REFRESH_CUSTOMER_SPEND_SQL).to_pandas()
    unchanged = sum(spends.total_spend == spends.previous_spend)
    inserted = sum(spends.previous_spend.isna())
    assert actual["customer_spend"][:3] == (
        unchanged,
        len(spends) - unchanged - inserted,
        inserted,
    )


def test_resumed_refresh_skips_completed_stages(spark, corner_dir, tmp_path, stop_at):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    export_dir = f"{tmp_path}/exports"
    args = (spark, corner_dir, warehouse.folder, export_dir, datetime(2025, 7, 1))
    for marker in ("reports/top_customers", "runs/.*/export"):
        stop_at(marker)
        with pytest.raises(InterruptedError):
            refresh_all_stages(*args)
    assert refresh_all_stages(*args) == ["export"]
    assert refresh_all_stages(*args) == []
    assert warehouse.build_number() == warehouse.segments.latest() == 0
    exported_df = read_export(spark, export_path(export_dir, args[-1]))
    assert to_sorted_rows(exported_df) == to_sorted_rows(
        warehouse.suggestions.read(), *exported_df.columns
    )


def test_full_refresh_recommends_from_newly_fitted_segments(spark, odd_dir):
    result_df = clustering.refresh_all_stages(spark, odd_dir)
    fitted_labels = sorted(
        set(
            to_sorted_rows(
                result_df.where("segment IS NOT NULL"), "customer_id", "segment"
            )
        )
    )
    sql = f"""
        WITH fitted (customer_id, segment) AS (VALUES {", ".join(map(str, fitted_labels))}),
        {recommendations_sql("suggested", labels="fitted")}
        SELECT customer_id, coalesce(rank, 0) AS rank, fitted.segment, product_id, score, method
        FROM customers LEFT JOIN fitted USING (customer_id) LEFT JOIN suggested USING (customer_id)
    """
    assert_same_rows(result_df, run_duckdb_query(odd_dir, sql))


def test_audit_stores_failed_rows(spark, corner, tmp_path):
    summary_df = intake.audit_sources(corner, str(tmp_path))
    assert to_sorted_rows(summary_df.where("failed_rows > 0")) == [
        ("hidden_namesake", 5, 1)
    ]
    (failure,) = StoredTable(spark, str(tmp_path)).read().collect()
    assert failure.check_name == "hidden_namesake"
    assert failure.record.startswith(
        '{"customer_id":3,"customer_name":"Ana","email":null'
    )


def test_pos_dump_ingestion_is_idempotent(spark, odd, tmp_path):
    for _ in range(2):
        ingested_df = intake.ingest_dump(odd.table("purchase_dump"), str(tmp_path))
    expected = [
        (i, "till.csv", raw_line, status)
        for i, (raw_line, status) in enumerate(shops.POS_LINE_CASES)
    ]
    assert (
        to_sorted_rows(ingested_df, "line_id", "file_name", "raw_line", "status")
        == expected
    )

    loaded_df = StoredTable(spark, f"{tmp_path}/purchases").read()
    assert loaded_df.schema == SOURCE_SCHEMAS["purchases"]
    assert to_sorted_rows(loaded_df, "purchase_id") == [(1,), (2,), (10**18 - 1,)]
    quarantined = to_sorted_rows(StoredTable(spark, f"{tmp_path}/quarantine").read())
    assert quarantined == [
        row for row in expected if row[3] not in ("ok", "blank", "header")
    ]
