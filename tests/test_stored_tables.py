"""Tests for versioned tables: atomic writes, upserts and version cleanup."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.compare import to_sorted_rows
from tillwise.sources import stored, versions
from tillwise.sources.files import MissingTableError
from tillwise.sources.key_ranges import build_key_range_filter
from tillwise.sources.stored import UpsertTable, StoredTable, SumTable


@pytest.fixture
def pairs(spark):
    def create_df(*rows):
        columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(2)]
        return spark.createDataFrame(pa.table(columns, ["key", "amount"])).coalesce(1)

    return create_df


def test_unwritten_table_is_reported_missing(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert table.find() is None
    with pytest.raises(MissingTableError):
        table.read()


def test_failed_write_preserves_existing_rows(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    table.replace(pairs((1, 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            spark.range(8).selectExpr("id AS key", "1 div (id - 7) AS amount")
        )
    assert to_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [(1, 1)]
    table.replace(pairs((2, 2)))
    assert to_sorted_rows(table.read()) == [(2, 2)]
    assert to_sorted_rows(table.read(as_of=0)) == [(1, 1)]


def test_append_is_idempotent_per_version(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    for version in (1, 2, 2, 1):
        table.append(pairs((version, 0)), version)
    assert to_sorted_rows(table.read()) == [(1, 0), (2, 0)]


def test_upserts_match_dict_semantics_across_compactions(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_PATCHES", 3)
    table, reference, rng = (
        UpsertTable(spark, str(tmp_path), ["key"]),
        {},
        random.Random(5),
    )
    for step in range(1, 11):
        updates = {
            key: rng.choice([[0], [step], [step, step]])
            for key in rng.sample(range(6), 3)
        }
        rows = [(key, amount) for key, amounts in updates.items() for amount in amounts]
        table.upsert(pairs(*rows), delete_if=col("amount") == 0)
        reference |= updates
        expected = sorted(
            (key, amount) for key in reference for amount in reference[key] if amount
        )
        assert to_sorted_rows(table.read()) == expected
    keys_df = pairs((1, 0), (2, 0)).select("key")
    assert to_sorted_rows(table.find(among=keys_df)) == [
        row for row in expected if row[0] in (1, 2)
    ]


@pytest.mark.parametrize("max_patches", [1, 16])
def test_add_applies_deltas_and_compare_reports_changes(
    spark, tmp_path, pairs, monkeypatch, max_patches
):
    monkeypatch.setattr(stored, "MAX_PATCHES", max_patches)
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.add(pairs((1, 5), (2, 5), (3, 5)), 0, "amount")
    table.add(pairs((1, -5), (2, 1)), 1, "amount")
    table.add(pairs((2, 1), (4, 1)), 2, "amount")
    assert to_sorted_rows(table.read()) == [(2, 7), (3, 5), (4, 1)]
    changed_df = table.compare(since=0).filter("old IS DISTINCT FROM new")
    expected = [(1, 5, None), (2, 5, 7), (4, None, 1)]
    assert to_sorted_rows(changed_df, "key", "old.amount", "new.amount") == expected


def test_compaction_preserves_sums(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PATCHES", 2)
    table = SumTable(spark, str(tmp_path), ["key"])
    expected_sums = Counter()
    for step in range(1, 6):
        increments = {step % 2: step, 9: 1}
        table.append(pairs(*increments.items()))
        expected_sums.update(increments)
        assert to_sorted_rows(table.read()) == sorted(expected_sums.items())
    assert len(table.chain()) == 2


@pytest.mark.parametrize(
    "keys", [[], [None], [7], [-(2**63), 5, 2**63 - 1], range(-999, 999, 7)]
)
def test_key_range_filter_matches_all_non_null_keys(pairs, keys):
    df = pairs(*((key, 0) for key in keys))
    range_filter = build_key_range_filter(df, "key")
    assert to_sorted_rows(df.filter(range_filter), "key") == [
        (key,) for key in keys if key is not None
    ]
    assert pairs((10**9, 0)).filter(range_filter).isEmpty()


def test_only_versions_written_in_this_run_are_removed(
    spark, tmp_path, pairs, monkeypatch
):
    StoredTable(spark, str(tmp_path)).replace(pairs((0, 0)))
    monkeypatch.setattr(versions, "_written_in_this_run", set())
    table = StoredTable(spark, str(tmp_path))
    for number in (1, 2, 3):
        table.replace(pairs((number, 0)))
    previous_run_version, current_run_version = table.superseded()
    table.drop_own_superseded()
    assert [version.number for version in table.versions()] == [0, 2, 3]
    assert (
        Path(previous_run_version.path).exists()
        and not Path(current_run_version.path).exists()
    )
