"""Tests against hand-computed results for a dataset of ten purchase rows."""

from decimal import Decimal

import pytest

from tests import shops
from tests.compare import to_sorted_rows
from tillwise.operators import reports as report_operators
from tillwise.operators.dashboard import build_customer_profiles
from tillwise.operators.matrix import interactions, pivot_to_wide
from tillwise.operators.purchases import customer_totals, product_popularity
from tillwise.operators.suggestions import suggest
from tillwise.queries import dashboard, reports, segments, warehouse


def suggested(recommendations_df) -> dict:
    products_by_key = {}
    for customer_id, _, method, product_id in to_sorted_rows(
        recommendations_df, "customer_id", "rank", "method", "product_id"
    ):
        products_by_key.setdefault((customer_id, method), []).append(product_id)
    return products_by_key


def test_wide_matrix_contains_mean_quantities_and_fills_missing_with_zero(corner):
    wide_df = pivot_to_wide(interactions(corner.purchases))
    assert wide_df.columns == ["customer_id", "0", "1", "2", "3", "4"]
    assert to_sorted_rows(wide_df) == [
        (1, 2.5, 2, 0, 0, 0),
        (2, 1, 1, 1, 2, 0),
        (3, 0, 0, 0, 0, 5),
        (4, 0, 1, 0, 1, 0),
    ]


def test_average_ticket_rounds_half_up(spark, corner_dir):
    top_customers_df = reports.top_customers(spark, corner_dir)
    assert to_sorted_rows(
        top_customers_df,
        "rank",
        "customer_id",
        "total_spend",
        "purchase_count",
        "avg_ticket",
    ) == [
        (1, 2, 549.97, 4, 137.49),
        (2, 1, 349.95, 3, 116.65),
        (3, 4, 199.99, 2, 100.00),
        (4, 3, 50.00, 1, 50.00),
    ]


def test_popularity_counts_purchases_and_excludes_unsold_products(spark, corner_dir):
    ranking_df = warehouse.popularity_ranking(spark, corner_dir)
    expected = [(1, 0, 3), (2, 1, 3), (3, 3, 2), (4, 2, 1), (5, 4, 1)]
    assert (
        to_sorted_rows(ranking_df, "rank", "product_id", "purchase_count") == expected
    )


def test_categories_include_unsold_products(spark, corner_dir):
    assert to_sorted_rows(reports.category_summary(spark, corner_dir)) == [
        (1, "Home", 2, 4, pytest.approx(99.995)),
        (2, "Sport", 1, 3, 50),
        (3, "Toys", 2, 2, pytest.approx(84.995)),
        (4, "Books", 1, 1, 10),
    ]


def test_boundary_price_falls_in_higher_band(corner):
    popularity_df = product_popularity(corner.purchases)
    default_bands_df = report_operators.price_band_popularity(
        popularity_df, corner.catalogue
    )
    custom_bands_df = report_operators.price_band_popularity(
        popularity_df, corner.catalogue, 10, 50
    )
    assert to_sorted_rows(default_bands_df.drop("rank")) == [
        ("high", 1, 1),
        ("low", 2, 4),
        ("medium", 2, 5),
    ]
    assert to_sorted_rows(custom_bands_df.drop("rank")) == [
        ("high", 3, 6),
        ("medium", 2, 4),
    ]


def test_duplicate_name_resolves_to_lowest_customer_id(spark, corner_dir):
    assert to_sorted_rows(dashboard.customer_by_name(spark, corner_dir))[0] == (
        "Ana",
        1,
        2,
    )


def test_history_ranks_later_same_day_purchase_first(spark, corner_dir):
    history_df = dashboard.purchase_history(spark, corner_dir).filter("customer_id = 1")
    assert to_sorted_rows(history_df, "rank", "purchase_id") == [(1, 3), (2, 2), (3, 1)]


def test_segment_member_purchases_filters_by_requested_segment(spark, corner_dir):
    purchases_df = segments.segment_member_purchases(spark, corner_dir, segment=1)
    assert to_sorted_rows(purchases_df, "segment", "purchase_id") == [(1, 8)]


def test_customer_profiles_do_not_require_segment_table(corner):
    profiles_df = build_customer_profiles(
        corner.customers, customer_totals(corner.purchases), None
    )
    assert to_sorted_rows(profiles_df, "customer_id", "total_spend", "spend_text")[
        3:
    ] == [
        (4, Decimal("199.99"), "$199.99"),
        (5, 0, "$0.00"),
    ]
    segment_columns = [
        name for name in profiles_df.columns if name.startswith("segment")
    ]
    assert set(to_sorted_rows(profiles_df, *segment_columns)) == {(None,) * 4}


def test_recommendations_fall_back_to_global_only_without_segment_candidates(corner):
    result_df = suggest(
        corner.customers, corner.catalogue, corner.purchases, corner.segment_labels
    )
    assert suggested(result_df) == {
        (1, "segment"): [3, 2],
        (2, "global"): [4, 5],
        (3, "global"): [0, 1, 3, 2, 5],
        (4, "segment"): [0, 2],
        (5, "global"): [0, 1, 3, 2, 4],
    }


def test_customer_who_bought_every_product_gets_no_recommendations(spark, corner):
    extra_purchases_df = shops.create_source_df(
        spark, "purchases", shops.make_purchase_rows([(2, 4), (2, 5)])
    )
    purchases_df = corner.purchases.union(extra_purchases_df)
    result_df = suggest(
        corner.customers, corner.catalogue, purchases_df, corner.segment_labels, k=1
    )
    assert suggested(result_df) == {
        (1, "segment"): [3],
        (3, "global"): [0],
        (4, "segment"): [0],
        (5, "global"): [0],
    }
