"""Upsert change feeds into the stored purchases and customers tables.

Each stored row records the change that last wrote it. Duplicate and out-of-order changes are
therefore detected and ignored, even across runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise.operators.changes import unapplied_changes
from tillwise.operators.joins import bloom_filter_join
from tillwise.sources.scratch import split_if_oversized
from tillwise.sources.snapshots import require_same_snapshot
from tillwise.sources.stored import UpsertTable


class _PurchaseMergeTarget(UpsertTable):
    """Upsert table that matches rows with a Bloom filter join.

    A change feed affects few stored rows, but may contain any number of records per key.
    """

    def match(
        self, target: DataFrame, source: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        return bloom_filter_join(target, source, *on, how)


def upsert_purchases(
    purchases: DataFrame, change_feed: DataFrame, folder: str
) -> DataFrame:
    """Merge a change feed into the table at `folder` and return its non-cancelled line items.

    The table is initialised from `purchases` on the first run. Cancelled line items are kept as
    tombstones so that an older change cannot reinsert them.
    """
    snapshot = purchases.withColumn("cancelled", lit(False))
    table = _PurchaseMergeTarget(change_feed.sparkSession, folder, ["purchase_id"])
    return (
        _merge(table, snapshot, change_feed, "change_id")
        .filter("NOT cancelled")
        .drop("cancelled")
    )


def upsert_customers(
    customers: DataFrame, updates: DataFrame, folder: str
) -> DataFrame:
    """Merge new and updated customers into the table at `folder`, initialised from `customers`."""
    table = UpsertTable(updates.sparkSession, folder, ["customer_id"])
    return _merge(table, customers, updates, "update_id")


def _merge(
    table: UpsertTable, snapshot: DataFrame, change_feed: DataFrame, sequence_col: str
) -> DataFrame:
    require_same_snapshot(snapshot, table.path)
    if not table.exists():
        initial_rows = split_if_oversized(snapshot)
        table.replace(
            initial_rows.unionByName(change_feed.limit(0), allowMissingColumns=True),
            version=0,
        )
    existing_rows = table.find(among=change_feed.select(table.key).distinct())
    table.upsert(
        unapplied_changes(change_feed, existing_rows, table.key[0], sequence_col)
    )
    return table.read()
