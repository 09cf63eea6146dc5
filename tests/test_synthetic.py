"""Tests for synthetic shop data generation."""

from datetime import date, timedelta

import pytest

from tests.compare import assert_same_rows, to_sorted_rows
from tillwise.sources import synthetic
from tillwise.sources.schemas import SOURCE_SCHEMAS

AS_OF = date(2025, 6, 30)


def get_field_types(schema) -> list:
    return [(field.name, field.dataType) for field in schema]


def test_generate_products(spark):
    products_df = synthetic.generate_products(spark, 600)
    pdf = products_df.toArrow().to_pandas()
    assert get_field_types(products_df.schema) == get_field_types(
        SOURCE_SCHEMAS["products"]
    )
    assert list(pdf.id) == list(range(1, 601))
    assert set(pdf.category) == set(synthetic.CATEGORIES)
    assert 10 <= pdf.price.min() < 20 and 490 < pdf.price.max() <= 500
    assert pdf.product_name.str.fullmatch("[A-Z][a-z]+").all()


def test_generate_customers(spark):
    customers_df = synthetic.generate_customers(spark, AS_OF, 5000)
    pdf = customers_df.toArrow().to_pandas()
    assert get_field_types(customers_df.schema) == get_field_types(
        SOURCE_SCHEMAS["customers"]
    )
    assert set(pdf.city) == set(synthetic.CITIES) and pdf.email.is_unique
    assert (pdf.signup_date.min(), pdf.signup_date.max()) == (
        AS_OF - timedelta(365),
        AS_OF,
    )


def test_purchases_are_uniform_over_non_contiguous_ids(odd):
    purchases_df = synthetic.generate_purchases(
        odd.customers, odd.catalogue, AS_OF, 30_000
    )
    pdf = purchases_df.toArrow().to_pandas()
    assert get_field_types(purchases_df.schema) == get_field_types(
        SOURCE_SCHEMAS["purchases"]
    )
    assert sorted(pdf.purchase_id) == list(range(1, 30_001))
    assert (pdf.purchase_date.min(), pdf.purchase_date.max()) == (
        AS_OF - timedelta(180),
        AS_OF,
    )
    assert set(pdf.quantity) == {1, 2, 3, 4, 5}
    for column, cardinality in {
        "customer_id": 60,
        "product_id": 22,
        "quantity": 5,
    }.items():
        uniform_counts = pytest.approx([30_000 / cardinality] * cardinality, rel=0.2)
        assert list(pdf[column].value_counts()) == uniform_counts
    assert set(zip(pdf.product_id, pdf.unit_price)) == set(
        to_sorted_rows(odd.products, "id", "price")
    )


def test_purchases_depend_on_seed_but_not_partitioning(odd, configure):
    baseline = synthetic.generate_purchases(
        odd.customers, odd.catalogue, AS_OF, 500
    ).toArrow()
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.leafNodeDefaultParallelism", "3")
    args = odd.customers.repartition(5), odd.catalogue, AS_OF, 500
    same_seed_df, other_seed_df = (
        synthetic.generate_purchases(*args, seed=seed) for seed in (42, 43)
    )
    assert_same_rows(same_seed_df, baseline)
    assert to_sorted_rows(same_seed_df) != to_sorted_rows(other_seed_df)
