"""Incrementally refresh derived tables from the change feed.

Every job takes the purchases snapshot, a feed and a dedicated folder. The first run stores the
table derived from the snapshot as version 0. Each run then applies only new changes, so feeds may
overlap, arrive out of order or be replayed after a failure. Each snapshot needs its own folder.
"""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tillwise.functions.money import line_total, sum_amounts
from tillwise.operators.changes import (
    apply_changes,
    to_insert_deltas,
    compute_frequency_deltas,
    compute_quantity_deltas,
    compute_spend_deltas,
)
from tillwise.operators.pairs import (
    PAIR_KEY,
    sum_pairwise_products,
    compute_pair_weight_deltas,
)
from tillwise.operators.purchases import (
    CELL_KEY,
    customer_totals,
    compute_product_frequency,
)
from tillwise.operators.suggestions import (
    RECOMMENDATIONS_PER_CUSTOMER,
    find_rank_changes,
    suggest,
)
from tillwise.plans.change_log import ChangeLog
from tillwise.sources.by_day import DailyPurchases
from tillwise.sources.scratch import materialize
from tillwise.sources.stored import UpsertTable, StoredTable, SumTable

DAILY_TABLE = "purchases_by_day"


def refresh_customer_spend(
    purchases: DataFrame, feed: DataFrame, folder: str
) -> UpsertTable:
    """Update `total_spend` and `purchase_count` per customer, deleting those with no lines left."""
    change_log, version = _record_feed(purchases, feed, folder)
    table = UpsertTable(feed.sparkSession, f"{folder}/customer_spend", ["customer_id"])
    table.replace(customer_totals(purchases), version=0)
    table.add(
        compute_spend_deltas(change_log.movements(table.latest())),
        version,
        "purchase_count",
    )
    return table


def refresh_interactions(
    purchases: DataFrame, feed: DataFrame, folder: str
) -> UpsertTable:
    """Update the interaction matrix. Means are not additive, so cells store `units` and `lines`."""
    change_log, version = _record_feed(purchases, feed, folder)
    table = UpsertTable(feed.sparkSession, f"{folder}/interactions", CELL_KEY)
    table.replace(compute_quantity_deltas(to_insert_deltas(purchases)), version=0)
    table.add(
        compute_quantity_deltas(change_log.movements(table.latest())), version, "lines"
    )
    return table


def find_changed_means(matrix: UpsertTable, since: int) -> DataFrame:
    """Return cells whose `old_mean` at version `since` and `new_mean` differ as exact fractions."""
    means_equal = "CAST(old.units AS DECIMAL(19)) * new.lines = CAST(new.units AS DECIMAL(19)) * old.lines"
    changed = matrix.compare(since).filter(f"({means_equal}) IS NOT TRUE")
    return changed.selectExpr(
        *CELL_KEY,
        "old.units / old.lines AS old_mean",
        "new.units / new.lines AS new_mean",
    )


def refresh_co_purchase_pairs(
    purchases: DataFrame, feed: DataFrame, folder: str
) -> UpsertTable:
    """Update `times_together`, reprocessing only the baskets affected by the feed."""
    change_log, version = _record_feed(purchases, feed, folder)
    table = UpsertTable(feed.sparkSession, f"{folder}/co_purchase_pairs", PAIR_KEY)
    baskets = SumTable(feed.sparkSession, f"{folder}/baskets", CELL_KEY)
    baskets.replace(compute_product_frequency(purchases), version=0)
    if not table.exists():
        table.replace(
            sum_pairwise_products(
                baskets.read(0), col("times_bought"), "times_together"
            )
        )

    @cache
    def get_basket_deltas(since: int) -> DataFrame:
        return materialize(compute_frequency_deltas(change_log.movements(since)))

    # A failure can leave the baskets ahead of the weights, so each resumes from its own version.
    baskets.append(get_basket_deltas(baskets.latest()), version)
    since = table.latest()
    old_baskets = baskets.find(
        since, among=get_basket_deltas(since).select("customer_id").distinct()
    )
    weight_deltas = compute_pair_weight_deltas(
        materialize(old_baskets), get_basket_deltas(since)
    )
    table.add(materialize(weight_deltas), version, "times_together")
    return table


def find_changed_weights(pairs: UpsertTable, since: int) -> DataFrame:
    """Return pairs whose `old_weight` at version `since` and `new_weight` differ (0 if absent)."""
    weights = pairs.compare(since).selectExpr(
        *PAIR_KEY,
        "coalesce(old.times_together, 0) AS old_weight",
        "coalesce(new.times_together, 0) AS new_weight",
    )
    return weights.filter("old_weight <> new_weight")


def refresh_recommendations(
    customers: DataFrame,
    catalogue: DataFrame,
    purchases: DataFrame,
    labels: DataFrame | None,
    feed: DataFrame,
    folder: str,
    k: int = RECOMMENDATIONS_PER_CUSTOMER,
) -> DataFrame:
    """Republish the recommendations; store and return those that were added, dropped or re-ranked.

    A single purchase line can reorder a shared ranking, so all recommendations are recomputed. The
    changes are published first for at-least-once delivery: a failure may repeat them, but never
    loses them.
    """
    change_log, version = _record_feed(purchases, feed, folder)
    published = StoredTable(feed.sparkSession, f"{folder}/recommendations")
    changes = StoredTable(feed.sparkSession, f"{folder}/recommendation_changes")
    if not published.exists():
        published.replace(suggest(customers, catalogue, purchases, labels, k))
    current = materialize(suggest(customers, catalogue, change_log.lines(), labels, k))
    changes.replace(find_rank_changes(published.read(), current), version)
    published.replace(current, version)
    return changes.read()


def backfill_days(
    purchases: DataFrame, feed: DataFrame, folder: str, drop_superseded: bool = True
) -> DailyPurchases:
    """Update the daily purchases table, rewriting only the date partitions affected by the feed.

    With `drop_superseded`, superseded partition folders written by this run are deleted.
    """
    change_log, version = _record_feed(purchases, feed, folder)
    table = DailyPurchases(feed.sparkSession, f"{folder}/{DAILY_TABLE}")
    table.replace(purchases, version=0)
    since = table.latest()
    days = [
        row[0]
        for row in change_log.movements(since)
        .select("purchase_date")
        .distinct()
        .collect()
    ]
    if days:
        table.replace_days(
            days,
            apply_changes(table.read(days=days), change_log.winners(since)),
            version,
        )
    if drop_superseded:
        table.drop_own_superseded()
    return table


def summarize_daily_changes(purchases: DataFrame, table: DailyPurchases) -> DataFrame:
    """Return each day's snapshot and current line counts, current revenue and `rewritten` flag."""
    snapshot = purchases.withColumn("current", lit(False))
    is_current = col("current")
    replaced_days = table.replaced_days()
    is_rewritten = when(col("purchase_date").isNull(), None in replaced_days).otherwise(
        col("purchase_date")
        .cast("string")
        .isin([str(day) for day in replaced_days - {None}])
    )
    return (
        snapshot.unionByName(table.read().withColumn("current", lit(True)))
        .groupBy("purchase_date")
        .agg(
            count_if(~is_current).alias("lines_before"),
            count_if(is_current).alias("lines_after"),
            sum_amounts(when(is_current, line_total())).alias("revenue_after"),
        )
        .withColumn("rewritten", is_rewritten)
    )


def _record_feed(
    purchases: DataFrame, feed: DataFrame, folder: str
) -> tuple[ChangeLog, int]:
    change_log = ChangeLog(purchases, f"{folder}/change_log")
    return change_log, change_log.record(feed)
