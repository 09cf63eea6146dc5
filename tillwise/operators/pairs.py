"""Co-purchase counts for pairs of products bought by the same customer.

Pair weights are the Gram matrix X'X of the customer-product matrix X. Each task accumulates its
customers into one fixed-size tile of X'X and emits only the tile's partial sums, so a customer's
pairs are never exploded into rows, regardless of basket size.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillwise.operators.purchases import (
    CELL_KEY,
    filter_to_catalogue,
    compute_product_frequency,
)
from tillwise.operators.ranking import top_k
from tillwise.operators.sparse import SparseRows, collect_entries
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize

PAIR_KEY = ["product_a", "product_b"]
TILE_PRODUCTS = 2048


def sum_pairwise_products(
    cells: DataFrame,
    value: Column,
    output_col: str,
    is_settled: Column | None = None,
    max_products: int | None = None,
) -> DataFrame:
    """For each pair `product_a < product_b`, multiply their values and sum over customers.

    `cells` has one row per customer, product and `is_settled` value. Pairs of two settled cells are
    skipped because they were already counted. Pairs that sum to 0 are dropped. Integer values give
    exact integer sums. Omitting `max_products` triggers a count, so materialize `cells` first.

    Above `TILE_PRODUCTS`, products are hashed into blocks, baskets are split by block, and each
    pair of blocks forms one tile, so row and task sizes do not grow with the catalogue.
    """
    is_settled = lit(False) if is_settled is None else is_settled
    cells = cells.select(*CELL_KEY, value.alias("value"), is_settled.alias("settled"))
    value_type = (
        "bigint"
        if isinstance(cells.schema["value"].dataType, IntegralType)
        else "double"
    )
    value = col("value").cast(value_type)
    schema = f"product_a bigint, product_b bigint, partial {value_type}"
    if max_products is None:
        max_products = cells.select("product_id").distinct().count()
    num_blocks = ceil(max_products / TILE_PRODUCTS)
    if num_blocks <= 1:
        baskets = collect_entries(cells, value, extra=["settled"]).drop("customer_id")
        partial_sums = baskets.mapInArrow(_multiply_tile, schema)
    else:
        partial_sums = _group_by_tile(cells, value, num_blocks).applyInArrow(
            _multiply_tile, schema
        )
    return (
        partial_sums.groupBy(PAIR_KEY)
        .agg(F.sum("partial").alias(output_col))
        .where(col(output_col) != 0)
    )


def co_purchase_pairs(purchases: DataFrame) -> DataFrame:
    """Compute `times_together` per pair: two lines of one product and three of the other give 6."""
    cells = materialize(compute_product_frequency(purchases))
    return sum_pairwise_products(cells, col("times_bought"), "times_together")


def compute_pair_weight_deltas(existing: DataFrame, increments: DataFrame) -> DataFrame:
    """Compute the change in `times_together` from adding `increments` to existing `times_bought`.

    `existing` only needs to contain the cells of customers who appear in `increments`.
    """
    old = existing.withColumn("old", lit(True))
    new = increments.withColumn("old", lit(False))
    return sum_pairwise_products(
        old.unionByName(new), col("times_bought"), "times_together", col("old")
    )


def get_top_pairs(purchases: DataFrame, catalogue: DataFrame, k: int) -> DataFrame:
    """Return the top `k` pairs of catalogue products by `times_together`, with their `rank`."""
    cells = compute_product_frequency(
        filter_to_catalogue(purchases.select(CELL_KEY), catalogue)
    )
    pairs = sum_pairwise_products(
        cells, col("times_bought"), "times_together", None, catalogue.count()
    )
    return top_k(pairs, [desc("times_together"), *PAIR_KEY], k)


def count_shared_baskets(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing both products of each pair, as `both_count`."""
    return sum_pairwise_products(baskets, lit(1), "both_count")


def count_baskets_per_product(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each product, as `baskets`."""
    return baskets.groupBy("product_id").agg(count("*").alias("baskets"))


def attach_to_both_sides(
    pairs: DataFrame, product_lookup: DataFrame, column: str
) -> DataFrame:
    """Join a per-product column onto both sides of each pair, as `<column>_a` and `<column>_b`."""
    for side in "ab":
        side_lookup = product_lookup.select("product_id", column).toDF(
            f"product_{side}", f"{column}_{side}"
        )
        pairs = pairs.join(side_lookup, f"product_{side}")
    return pairs


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair as both (a, b) and (b, a), in a single pass over `pairs`."""
    swapped = struct(
        col("product_b").alias("product_a"), col("product_a").alias("product_b")
    )
    non_key_columns = [column for column in pairs.columns if column not in PAIR_KEY]
    return pairs.select(inline(array(struct(*PAIR_KEY), swapped)), *non_key_columns)


def _group_by_tile(cells: DataFrame, value: Column, num_blocks: int) -> GroupedData:
    """Group basket blocks by tile, sharding each tile by customer for parallelism."""
    blocked = cells.withColumn("block", pmod(xxhash64("product_id"), lit(num_blocks)))
    basket_blocks = collect_entries(blocked, value, "block", extra=["settled"])
    partner_blocks = basket_blocks.withColumnsRenamed(
        {"block": "partner_block", "entries": "partners"}
    )
    num_partitions = get_shuffle_partitions(cells.sparkSession)
    # A hot product skews every tile of its block, so one block's tiles must span the whole cluster.
    shard = pmod(xxhash64("customer_id"), lit(ceil(num_partitions / num_blocks)))
    off_diagonal = when(col("block") < col("partner_block"), col("partners"))
    return (
        basket_blocks.join(partner_blocks, "customer_id")
        .where("block <= partner_block")
        .withColumns({"shard": shard, "partners": off_diagonal})
        .drop("customer_id")
        .groupBy("block", "partner_block", "shard")
    )


def _multiply_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a tile's partial sums. Diagonal tiles (no `partners`) pair entries with each other."""
    row_products = col_products = pd.Index([], dtype="int64")
    tile, upper_bound = None, 0.0
    for batch in batches:
        is_diagonal = (
            "partners" not in batch.schema.names or batch["partners"].null_count > 0
        )
        row_products = _extend_product_index(row_products, batch["entries"])
        col_products = (
            row_products
            if is_diagonal
            else _extend_product_index(col_products, batch["partners"])
        )
        left = SparseRows.of(batch["entries"], row_products)
        right = left if is_diagonal else SparseRows.of(batch["partners"], col_products)
        if tile is None:
            tile = np.zeros((0, 0), left.values.dtype)
        if tile.shape != (len(row_products), len(col_products)):
            tile = np.pad(
                tile,
                [
                    (0, len(row_products) - len(tile)),
                    (0, len(col_products) - tile.shape[1]),
                ],
            )
        new_entries, settled_entries = _split_by_settled(left, batch["entries"])
        if is_diagonal:
            new_entries.add_products(tile)
            new_entries.add_products(tile, settled_entries)
        else:
            new_entries.add_products(tile, right)
            settled_entries.add_products(
                tile, _split_by_settled(right, batch["partners"])[0]
            )
        # By Cauchy-Schwarz, no sum exceeds the product of its two columns' norms.
        upper_bound += (
            _sorted_column_norms(left)[-1]
            * _sorted_column_norms(right)[-2 if is_diagonal else -1]
        )
        if tile.dtype.kind == "i" and upper_bound >= 2.0**62:
            raise OverflowError("a pair's weight may not fit a bigint")
    if tile is None:
        return
    if is_diagonal:
        tile = np.triu(tile + tile.T, 1)
    rows, columns = np.nonzero(tile)
    left_ids = row_products.to_numpy()[rows]
    right_ids = col_products.to_numpy()[columns]
    yield pa.record_batch(
        [
            np.minimum(left_ids, right_ids),
            np.maximum(left_ids, right_ids),
            tile[rows, columns],
        ],
        [*PAIR_KEY, "partial"],
    )


def _extend_product_index(products: pd.Index, entries: pa.ListArray) -> pd.Index:
    batch_products = pd.Index(entries.flatten().field("product_id").unique().to_numpy())
    return products.append(batch_products.difference(products))


def _split_by_settled(
    rows: SparseRows, entries: pa.ListArray
) -> tuple[SparseRows, SparseRows]:
    is_settled = entries.flatten().field("settled").to_numpy(zero_copy_only=False)
    return rows.keep(~is_settled), rows.keep(is_settled)


def _sorted_column_norms(rows: SparseRows) -> np.ndarray:
    return np.sort(
        np.sqrt(np.bincount(rows.slots, np.square(rows.values, dtype=float), 2))
    )
