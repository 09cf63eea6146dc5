"""Change data capture (CDC): feeds of upserts and deletes that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from tillwise.functions.money import line_total, sum_amounts
from tillwise.operators.joins import salted_join, bloom_filter_join
from tillwise.operators.matrix import filter_complete_lines
from tillwise.operators.purchases import CELL_KEY
from tillwise.operators.ranking import top_k_per_group
from tillwise.sources.schemas import CUSTOMER_COLUMNS, LINE_COLUMNS


def latest_changes(
    feed: DataFrame, key: str = "purchase_id", sequence_col: str = "change_id"
) -> DataFrame:
    """Return the latest change per key by `changed_at`, breaking ties by highest `sequence_col`."""
    return top_k_per_group(feed, key, [desc("changed_at"), desc(sequence_col)], 1).drop(
        "rank"
    )


def unapplied_changes(
    feed: DataFrame,
    applied: DataFrame | None,
    key: str = "purchase_id",
    sequence_col: str = "change_id",
) -> DataFrame:
    """Return each key's latest change if it is newer than all `applied` changes for that key.

    Duplicates and stale late-arriving changes are dropped.
    """
    latest = latest_changes(feed, key, sequence_col)
    if applied is None:
        return latest
    version = struct("changed_at", sequence_col)
    applied_versions = (
        applied.filter("changed_at IS NOT NULL")
        .select(key, version)
        .toDF("_key", "_stamp")
    )
    is_stale = (col(key) == col("_key")) & (version <= col("_stamp"))
    return latest.join(applied_versions, is_stale, "left_anti")


def get_upserted_lines(changes: DataFrame) -> DataFrame:
    """Return the purchase lines upserted by the latest changes, excluding cancellations."""
    return changes.filter("NOT cancelled").select(*LINE_COLUMNS)


def apply_changes(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest changes, each replacing or deleting all rows with its `purchase_id`."""
    changed_ids = changes.select("purchase_id")
    unchanged = bloom_filter_join(purchases, changed_ids, "purchase_id", "left_anti")
    return unchanged.select(*LINE_COLUMNS).unionByName(get_upserted_lines(changes))


def movements(
    purchases: DataFrame, changes: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Return the lines that `changes` retract (`sign` -1) and insert (`sign` 1) after `applied`.

    Both `changes` and `applied` hold the latest change per key. Any sum over lines changes by the
    signed sum over these deltas, so stored aggregates can be updated incrementally.
    """
    changed_ids = changes.select("purchase_id")
    newly_changed_ids = (
        changed_ids
        if applied is None
        else changed_ids.join(applied, "purchase_id", "anti")
    )
    retracted = salted_join(purchases, newly_changed_ids, "purchase_id", "left_semi")
    retracted = retracted.select(*LINE_COLUMNS)
    if applied is not None:
        retracted = retracted.unionByName(
            get_upserted_lines(applied).join(changed_ids, "purchase_id")
        )
    return retracted.withColumn("sign", lit(-1)).unionByName(
        to_insert_deltas(get_upserted_lines(changes))
    )


def to_insert_deltas(lines: DataFrame) -> DataFrame:
    """Convert purchase lines to insert deltas (`sign` 1)."""
    return lines.withColumn("sign", lit(1))


def compute_spend_deltas(deltas: DataFrame) -> DataFrame:
    """Compute the net change in each customer's `total_spend` and `purchase_count`."""
    spend = sum_amounts(line_total() * col("sign")).alias("total_spend")
    valid_deltas = deltas.filter("customer_id IS NOT NULL")
    return valid_deltas.groupBy("customer_id").agg(
        spend, F.sum("sign").alias("purchase_count")
    )


def compute_popularity_deltas(deltas: DataFrame) -> DataFrame:
    """Compute the net change in each product's `purchase_count`."""
    valid_deltas = deltas.filter("product_id IS NOT NULL")
    return valid_deltas.groupBy("product_id").agg(F.sum("sign").alias("purchase_count"))


def compute_frequency_deltas(deltas: DataFrame) -> DataFrame:
    """Compute the net change in each cell's `times_bought`, omitting unchanged cells."""
    valid_deltas = deltas.filter("customer_id IS NOT NULL AND product_id IS NOT NULL")
    increments = valid_deltas.groupBy(CELL_KEY).agg(F.sum("sign").alias("times_bought"))
    return increments.filter("times_bought <> 0")


def compute_quantity_deltas(deltas: DataFrame) -> DataFrame:
    """Compute the net change in each cell's `units` and `lines`, used for its mean quantity."""
    units = F.sum(col("quantity").cast("long") * col("sign")).alias("units")
    return (
        filter_complete_lines(deltas)
        .groupBy(CELL_KEY)
        .agg(units, F.sum("sign").alias("lines"))
    )


def compute_mean_quantities(totals: DataFrame) -> DataFrame:
    """Compute each cell's `mean_quantity` from its stored `units` and `lines`."""
    return totals.select(
        *CELL_KEY, (col("units") / col("lines")).alias("mean_quantity")
    )


def classify_customer_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each customer in `after` with an `outcome`: inserted, updated or unchanged."""
    record = struct(*CUSTOMER_COLUMNS)
    previous = before.select("customer_id", record.alias("_earlier"))
    outcome = (
        when(col("_earlier").isNull(), "inserted")
        .when(col("_earlier").eqNullSafe(record), "unchanged")
        .otherwise("updated")
    )
    joined = after.select(*CUSTOMER_COLUMNS).join(previous, "customer_id", "left")
    return joined.select(*CUSTOMER_COLUMNS, outcome.alias("outcome"))
