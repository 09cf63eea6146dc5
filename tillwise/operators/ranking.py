"""Ranking without moving all rows to a single partition. Sort orders must break all ties."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
)

from tillwise.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each task emits only its local top `k`."""
    top_rows = df.orderBy(*order_by).limit(k).sortWithinPartitions(*order_by)
    # The limit produces a single partition, so the generated ids are consecutive from 0.
    return top_rows.withColumn("rank", (monotonically_increasing_id() + 1).cast("int"))


def top_k_per_group(
    df: DataFrame, group_key: str, order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`.

    Spark also applies the limit before the shuffle (for `k` up to 1,000), so even a skewed group
    shuffles at most `k` rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def rank_all(
    df: DataFrame,
    order_by: SortOrder,
    name: str = "rank",
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a global 1-based row number and optional running sums.

    `running` maps output column names to the non-null columns to sum. Rows are range-partitioned
    by the sort order, numbered within each partition, then offset by the totals of the preceding
    partitions. Only those totals, one row per partition, are collected to the driver.
    """
    increments = {
        name: lit(1),
        **{alias: col(column) for alias, column in (running or {}).items()},
    }
    # Range boundaries are sampled, so materialize the partition ids before relying on them.
    repartitioned = df.repartitionByRange(*order_by)
    with_partition_id = materialize(
        repartitioned.withColumn("_range", spark_partition_id())
    )
    sum_exprs = [F.sum(expr).alias(alias) for alias, expr in increments.items()]
    totals = (
        with_partition_id.groupBy("_range").agg(*sum_exprs).toArrow().sort_by("_range")
    )
    offsets = {"_range": totals["_range"]}
    for alias in increments:
        prefix_sums = list(accumulate(totals[alias].to_pylist(), initial=0))[:-1]
        offsets[alias] = pa.array(prefix_sums, totals[alias].type)

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        alias: col(alias) + F.sum(expr).over(window)
        for alias, expr in increments.items()
    }
    return (
        with_partition_id.repartitionById(max(len(totals), 1), "_range")
        .join(broadcast(df.sparkSession.createDataFrame(pa.table(offsets))), "_range")
        .withColumns(running_sums)
        .drop("_range")
    )


def find_first_open_positions(
    occupied: DataFrame, group_key: str, k: int, *extra_columns: str
) -> DataFrame:
    """Return the `k` lowest unoccupied positions of each group as `open_positions`.

    `occupied` has one row per group and 1-based `position`; `extra_columns` must be constant within
    a group. This finds the top items of a shared ranking that a group does not already have,
    without a cross join. A group's j-th occupied position p has p - j open positions before it, so
    it shifts the r-th open position by one if and only if p - j < r.
    """
    open_before = col("position") - row_number().over(
        Window.partitionBy(group_key).orderBy("position")
    )
    positions = [count_if(col("open_before") < r) + r for r in range(1, k + 1)]
    return (
        occupied.withColumn("open_before", open_before)
        .groupBy(group_key, *extra_columns)
        .agg(array(*positions).alias("open_positions"))
    )


def explode_open_positions(df: DataFrame, k: int) -> DataFrame:
    """Explode `open_positions` into `rank` and `position` rows; null defaults to 1 through `k`."""
    positions = coalesce("open_positions", sequence(lit(1), lit(k)))
    exploded = df.select("*", posexplode(positions).alias("rank", "position"))
    return exploded.withColumn("rank", col("rank") + 1).drop("open_positions")
