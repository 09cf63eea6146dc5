"""Tests for source tables, file formats, exports and the scratch directory."""

import csv
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests import shops
from tests.compare import assert_same_rows, to_sorted_rows
from tillwise.sources.exports import EXPORT_SCHEMA, read_export, write_export
from tillwise.sources.files import MissingTableError
from tillwise.sources.formats import FileFormat, SchemaMismatchError
from tillwise.sources.scratch import materialize, scratch_scope, get_scratch_root
from tillwise.sources.shop import Shop, conform_to_schema

FORMATS = [FileFormat(name) for name in ("parquet", "csv", "json", "orc")]
parametrize_formats = pytest.mark.parametrize(
    "file_format", FORMATS, ids=lambda fmt: fmt.name
)


@parametrize_formats
def test_loading_is_idempotent(spark, odd, tmp_path, file_format):
    for _ in range(2):
        shop = Shop.write(spark, str(tmp_path), file_format, **odd.operational_tables())
    for name, expected_df in odd.operational_tables().items():
        assert_same_rows(shop.table(name), expected_df)


@parametrize_formats
def test_special_characters_round_trip(spark, tmp_path, file_format):
    alphabet = ",\"\\\r\n\t #'﻿\x00 aé"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    texts += shops.EDGE_CASE_TEXTS
    rows = [(i, text, texts[i - 1], None) for i, text in enumerate(texts)]
    products_df = shops.create_source_df(spark, "products", rows)
    shop = Shop.write(spark, str(tmp_path), file_format, products=products_df)
    assert to_sorted_rows(shop.products) == rows


def test_format_options_apply_to_writer_and_reader(spark, odd, tmp_path):
    gzip_csv = FileFormat("csv", {"sep": ";", "compression": "gzip"})
    shop = Shop.write(spark, str(tmp_path), gzip_csv, products=odd.products)
    assert list(tmp_path.rglob("*.csv.gz"))
    assert_same_rows(shop.products, odd.products)


@pytest.mark.parametrize("name", ["csv", "json"])
def test_text_formats_preserve_timestamp_microseconds(spark, odd, tmp_path, name):
    shop = Shop.write(
        spark, str(tmp_path), FileFormat(name), purchase_feed=odd.purchase_feed
    )
    assert_same_rows(shop.purchase_feed, odd.purchase_feed)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    shop = Shop(spark, str(tmp_path))
    assert shop.find("segment_labels") is None
    with pytest.raises(MissingTableError, match="purchases"):
        shop.table("purchases")


@parametrize_formats
def test_missing_column_error_includes_column_name(
    spark, corner, tmp_path, file_format
):
    file_format.write(
        corner.products.drop("price"), f"{tmp_path}/products.{file_format.name}"
    )
    with pytest.raises(SchemaMismatchError, match="price"):
        Shop(spark, str(tmp_path), file_format).table("products")


@parametrize_formats
def test_columns_are_resolved_by_name(spark, corner, tmp_path, file_format):
    select_exprs = "price", "'x' AS note", "category", "int(id)", "product_name"
    reordered_df = corner.products.selectExpr(*select_exprs)
    file_format.write(reordered_df, f"{tmp_path}/products.{file_format.name}")
    assert_same_rows(Shop(spark, str(tmp_path), file_format).products, corner.products)


def test_json_may_omit_null_fields(spark, tmp_path):
    records = '{"customer_id":1}\n{"customer_id":2,"segment":3}\n'
    (tmp_path / "segment_labels.json").write_text(records)
    labels_df = Shop(spark, str(tmp_path), FileFormat("json")).segment_labels
    assert to_sorted_rows(labels_df) == [(1, None), (2, 3)]


def test_conforms_external_data_to_schema(spark):
    external_df = spark.sql(
        "SELECT 0 idx, 1 line, 2 customer_id, 3 item, '2025-01-31' day, 4L quantity, 19.99D paid"
    )
    column_mapping = dict(
        line="purchase_id", item="product_id", day="purchase_date", paid="unit_price"
    )
    expected = [(1, 2, 3, date(2025, 1, 31), 4, Decimal("19.99"))]
    assert (
        to_sorted_rows(conform_to_schema(external_df, "purchases", column_mapping))
        == expected
    )
    with pytest.raises(SchemaMismatchError, match="purchase_id"):
        conform_to_schema(external_df, "purchases")


def test_rejects_incompatible_column_type(spark, corner, tmp_path):
    string_price_df = corner.products.withColumn(
        "price", corner.products.price.cast("string")
    )
    string_price_df.write.parquet(f"{tmp_path}/products.parquet")
    with pytest.raises(SchemaMismatchError, match="price .* is string"):
        Shop(spark, str(tmp_path)).table("products")


def test_exports_are_plain_csv_and_never_overwritten(spark, tmp_path):
    rows = [
        (i, 1, 7, text, None, Decimal("1.50"), 3, "global")
        for i, text in enumerate(shops.EDGE_CASE_TEXTS)
    ]
    recommendations_df = spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1)
    export_path = write_export(
        recommendations_df, str(tmp_path), datetime(2025, 7, 1, 18, 30, 5)
    )
    write_export(recommendations_df.limit(1), str(tmp_path), datetime(2025, 7, 2))
    with pytest.raises(FileExistsError):
        write_export(recommendations_df, str(tmp_path), datetime(2025, 7, 2))

    assert Path(export_path).name == "recommendations_20250701_183005.csv"
    (part_file,) = Path(export_path).glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == EXPORT_SCHEMA.names
    assert [record[3] for record in records] == [
        text or "" for text in shops.EDGE_CASE_TEXTS
    ]
    assert to_sorted_rows(read_export(spark, export_path)) == [
        (*r[:3], r[3] or None, *r[4:]) for r in rows
    ]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert scoped_file.is_relative_to(urlparse(get_scratch_root(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
