"""Reconcile the stored warehouse against the operational tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    explode,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillwise.operators.purchases import CELL_KEY
from tillwise.plans.etl import derive_tables
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import SourceTables
from tillwise.sources.stored import StoredTable
from tillwise.sources.warehouse import Warehouse

RECONCILIATION_STATUSES = ("equal", "stale", "missing", "surplus")
TABLE_KEYS = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "enriched_purchases": ["purchase_id"],
    "interactions": CELL_KEY,
    "customer_spend": ["customer_id"],
    "customer_purchase_count": ["customer_id"],
    "customer_top_products": CELL_KEY,
    "product_popularity": ["product_id"],
}


def reconcile_warehouse(
    sources: SourceTables, warehouse_folder: str, findings_folder: str
) -> DataFrame:
    """Count each table's keys by reconciliation status, and write mismatches to `findings_folder`.

    The stored tables are compared with tables freshly derived from `sources`; neither is modified.
    """
    spark = sources.purchases.sparkSession
    stored = Warehouse(spark, warehouse_folder).read()
    current = derive_tables(sources)

    def reconcile_table(name: str) -> DataFrame:
        key = TABLE_KEYS[name]
        mismatch_key = when(col("finding") != "equal", to_json(struct(*key)))
        table_pair = stored[name].drop("rank"), current[name].drop("rank")
        comparison = compare_by_key(
            *table_pair, key, by_digest=name == "enriched_purchases"
        )
        table_name = lit(name).alias("table_name")
        return comparison.groupBy(
            table_name, mismatch_key.alias("key"), "finding"
        ).count()

    findings = materialize(reduce(DataFrame.union, map(reconcile_table, TABLE_KEYS)))
    StoredTable(spark, findings_folder).replace(
        findings.filter("finding != 'equal'").drop("count")
    )
    table_names = spark.range(1).select(
        explode(lit(list(TABLE_KEYS))).alias("table_name")
    )
    counts = [
        expr(f"sum(if(finding = '{status}', count, 0)) AS {status}_count")
        for status in RECONCILIATION_STATUSES
    ]
    padded_findings = findings.unionByName(table_names, allowMissingColumns=True)
    return padded_findings.groupBy("table_name").agg(*counts)


def compare_by_key(
    stored: DataFrame, current: DataFrame, key: Sequence[str], by_digest: bool = False
) -> DataFrame:
    """Return a `finding` per key from a null-safe comparison of two tables with the same columns.

    A key is 'missing' if only `current` has it, 'surplus' if only `stored` has it, 'equal' if both
    have the same multiset of rows for it, and otherwise 'stale'. No join is used: the rows are
    shuffled once, and duplicates are only counted, so they cannot cause fan-out.

    With `by_digest`, only each row's key and a 64-bit hash of its exact values are shuffled. Hashes
    are compared only within a key, so a collision hides a changed row with probability 1 in 2^64.
    """
    is_stored = col("is_stored")
    stored_count = col("in_stored")
    current_count = col("in_current")
    finding = (
        when(F.sum(stored_count) == 0, "missing")
        .when(F.sum(current_count) == 0, "surplus")
        .when(every(stored_count == current_count), "equal")
        .otherwise("stale")
    )
    combined = stored.withColumn("is_stored", lit(True)).unionByName(
        current.withColumn("is_stored", lit(False))
    )
    value_cols = [name for name in stored.columns if name not in key]
    if by_digest:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        digest = xxhash64(*value_cols, *map(isnull, value_cols)).alias("digest")
        combined = combined.select(*key, digest, is_stored)
        value_cols = ["digest"]
    return (
        combined.repartition(*key)
        .groupBy(*key, *value_cols)
        .agg(
            count_if(is_stored).alias("in_stored"),
            count_if(~is_stored).alias("in_current"),
        )
        .groupBy(*key)
        .agg(finding.alias("finding"))
    )
