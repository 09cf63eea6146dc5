"""Stored tables under feeds that overlap, come out of order and are interrupted."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests import shops
from tests.compare import assert_same_rows, run_duckdb_query, to_sorted_rows
from tillwise.operators.changes import compute_mean_quantities
from tillwise.operators.matrix import interactions
from tillwise.operators.pairs import co_purchase_pairs
from tillwise.operators.purchases import customer_totals
from tillwise.plans import refresh, upserts
from tillwise.queries.common import MERGED_CTE
from tillwise.queries.incremental import (
    REFRESH_RECOMMENDATIONS_SQL,
    UPSERT_CUSTOMERS_SQL,
)
from tillwise.sources import stored
from tillwise.sources.schemas import CUSTOMER_COLUMNS, LINE_COLUMNS
from tillwise.sources.shop import Shop
from tillwise.sources.snapshots import ChangedSnapshotError

# Each job, how to read its table, and how to rebuild that table from lines.
JOBS = [
    (refresh.refresh_customer_spend, lambda table: table.read(), customer_totals),
    (
        refresh.refresh_interactions,
        lambda table: compute_mean_quantities(table.read()),
        interactions,
    ),
    (refresh.refresh_co_purchase_pairs, lambda table: table.read(), co_purchase_pairs),
    (refresh.backfill_days, lambda table: table.read(), lambda lines: lines),
    (
        upserts.upsert_purchases,
        lambda lines: lines.select(*LINE_COLUMNS),
        lambda lines: lines,
    ),
]


@pytest.mark.parametrize(
    "job, read, rebuild", JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_updates_equal_a_rebuild(
    spark, odd, odd_dir, tmp_path, stop_at, monkeypatch, job, read, rebuild
):
    monkeypatch.setattr(stored, "MAX_PATCHES", 1)

    def run(feed):
        return job(odd.purchases, feed, str(tmp_path))

    run(odd.purchase_feed.filter("change_id % 2 = 0"))
    stop_at(r"(?<!change_log)(?<!baskets)/_published/000002")
    with pytest.raises(InterruptedError):
        run(odd.purchase_feed.filter("change_id % 2 = 1"))
    run(odd.purchase_feed.filter("change_id % 2 = 1"))
    updated = run(odd.purchase_feed.filter("change_id < 100"))

    lines = run_duckdb_query(
        odd_dir, f"WITH {MERGED_CTE} SELECT * EXCLUDE change_id FROM merged"
    )
    assert_same_rows(read(updated), rebuild(spark.createDataFrame(lines)))


@pytest.mark.parametrize(
    "job", [refresh.refresh_customer_spend, upserts.upsert_purchases]
)
def test_a_changed_snapshot_is_refused(odd, tmp_path, job):
    job(odd.purchases.filter("purchase_id % 2 = 0"), odd.purchase_feed, str(tmp_path))
    with pytest.raises(ChangedSnapshotError):
        job(odd.purchases, odd.purchase_feed, str(tmp_path))


@pytest.mark.parametrize(
    "job", [refresh.refresh_customer_spend, upserts.upsert_purchases]
)
def test_two_far_apart_changes_read_a_fraction_of_what_is_stored(
    spark, tmp_path, rows_read, job
):
    count = 1_000_000
    day = date(2025, 1, 1)
    now = datetime(2025, 7, 1)
    lines = spark.range(count, numPartitions=2).selectExpr(
        "id", "id", "1", f"'{day}'", "1", "2"
    )
    purchases = Shop.write(
        spark, f"{tmp_path}/shop", purchases=lines.toDF(*LINE_COLUMNS)
    ).purchases
    changes = [(i, now, False, i, i, 1, day, 3, Decimal(2)) for i in (5, count - 5)]
    feed = shops.create_source_df(spark, "purchase_feed", changes)
    job(purchases, feed.limit(0), f"{tmp_path}/job")
    rows_read()
    job(purchases, feed, f"{tmp_path}/job")
    # Counting the snapshot to recognise it reads only footers, though its rows are reported.
    assert rows_read() - count < count / 2


def test_older_customer_edits_never_override_newer_ones(odd, odd_dir, tmp_path):
    updates = odd.table("customer_updates")
    for part in (
        updates.filter("update_id % 2 = 0"),
        updates,
        updates.filter("update_id < 9"),
    ):
        merged = upserts.upsert_customers(odd.customers, part, str(tmp_path))
    expected = run_duckdb_query(odd_dir, UPSERT_CUSTOMERS_SQL).drop_columns("outcome")
    assert_same_rows(merged.select(*CUSTOMER_COLUMNS), expected)


def test_suggestion_changes_survive_a_stop_and_then_cease(
    odd, odd_dir, tmp_path, stop_at
):
    run = (
        odd.customers,
        odd.catalogue,
        odd.purchases,
        odd.segment_labels,
        odd.purchase_feed,
    )
    stop_at("recommendations/_published/000001")
    with pytest.raises(InterruptedError):
        refresh.refresh_recommendations(*run, str(tmp_path))
    changes = refresh.refresh_recommendations(*run, str(tmp_path))
    assert_same_rows(changes, run_duckdb_query(odd_dir, REFRESH_RECOMMENDATIONS_SQL))
    assert refresh.refresh_recommendations(*run, str(tmp_path)).isEmpty()


def test_a_backfill_empties_and_moves_days_but_touches_no_other(spark, tmp_path):
    first, second, third, fourth = (date(2025, 1, day) for day in (1, 2, 3, 4))
    lines = [
        (i, 1, 1, day, 1, Decimal(2))
        for i, day in enumerate([first, second, third, None])
    ]
    now = datetime(2025, 7, 1)
    changes = [
        (1, now, True, 1, None, None, None, None, None),
        (2, now, False, 3, 1, 1, fourth, 5, Decimal(2)),
    ]
    purchases = shops.create_source_df(spark, "purchases", lines)
    feed = shops.create_source_df(spark, "purchase_feed", changes)

    def stored_files():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("*/*/day=*/*.parquet")
        }

    refresh.backfill_days(purchases, feed.limit(0), str(tmp_path))
    before = stored_files()
    for _ in range(2):
        table = refresh.backfill_days(purchases, feed, str(tmp_path))

    touched = sorted(
        path.parent.name for path, _ in stored_files().items() ^ before.items()
    )
    assert touched == [f"day={second}", f"day={fourth}", "day=undated"]
    on_disk = [
        (p.parent.name, *pq.ParquetFile(p).read()[0].to_pylist())
        for p in stored_files()
    ]
    assert sorted(on_disk) == [
        (f"day={first}", 0),
        (f"day={third}", 2),
        (f"day={fourth}", 3),
    ]
    assert table.read(days=[second, None]).isEmpty()
    assert to_sorted_rows(refresh.summarize_daily_changes(purchases, table)) == [
        (first, 1, 1, 2, False),
        (second, 1, 0, 0, True),
        (third, 1, 1, 2, False),
        (fourth, 0, 1, 10, True),
        (None, 1, 0, 0, True),
    ]
