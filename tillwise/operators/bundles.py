"""Market basket analysis: association rules for cross-selling and frequent itemsets (bundles)."""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    element_at,
    lit,
    pmod,
    xxhash64,
)

from tillwise.operators.pairs import (
    attach_to_both_sides,
    count_baskets_per_product,
    symmetrize_pairs,
    count_shared_baskets,
)
from tillwise.operators.sparse import (
    STEP_VALUES,
    SparseRows,
    broadcast_model,
    collect_entries,
    iter_bounded_slices,
)
from tillwise.sources.scratch import materialize

MIN_BASKETS = 5
MIN_SUPPORT = Fraction(1, 100)
MIN_CONFIDENCE = Fraction(1, 5)
LARGEST_BUNDLE = 4
CANDIDATES_PER_PASS = 1_000_000


def association_rules(
    baskets: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules from `if_product_id` to `then_product_id`, with support, confidence and lift."""
    cells, counts, total_baskets, min_count = _frequent_products(
        baskets, min_baskets, min_support
    )
    pairs = count_shared_baskets(cells).where(col("both_count") >= min_count)
    pair_count = col("both_count")
    antecedent_count = col("baskets_a")
    return (
        attach_to_both_sides(symmetrize_pairs(pairs), counts, "baskets")
        .where(
            pair_count * min_confidence.denominator
            >= antecedent_count * min_confidence.numerator
        )
        .select(
            col("product_a").alias("if_product_id"),
            col("product_b").alias("then_product_id"),
            "both_count",
            (pair_count / total_baskets).alias("support"),
            (pair_count / antecedent_count).alias("confidence"),
            (pair_count / antecedent_count / (col("baskets_b") / total_baskets)).alias(
                "lift"
            ),
        )
    )


def frequent_bundles(
    baskets: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
    max_size: int = LARGEST_BUNDLE,
) -> DataFrame:
    """Mine frequent itemsets of two to `max_size` `products`, with `basket_count` and `support`.

    Itemsets are generated level by level, as in Apriori, and counted only if all their subsets are
    frequent. FP-growth has no maximum itemset size, so a few baskets containing the whole catalogue
    would make it enumerate every subset.
    """
    cells, _, total_baskets, min_count = _frequent_products(
        baskets, min_baskets, min_support
    )
    is_frequent = col("basket_count") >= min_count
    pairs = count_shared_baskets(cells).selectExpr(
        "array(product_a, product_b) AS products", "both_count AS basket_count"
    )
    levels = [materialize(pairs.where(is_frequent))]
    vectors = materialize(collect_entries(cells, lit(1)))
    for size in range(3, max_size + 1):
        candidates = materialize(_candidates(levels[-1], levels[0], size))
        num_passes = ceil(candidates.count() / CANDIDATES_PER_PASS)
        if not num_passes:
            break
        bucket = pmod(xxhash64("products"), lit(num_passes))
        pass_results = [
            materialize(
                _count(vectors, candidates.where(bucket == i), size).where(is_frequent)
            )
            for i in range(num_passes)
        ]
        levels.append(reduce(DataFrame.unionByName, pass_results))
    bundles = reduce(DataFrame.unionByName, levels)
    return bundles.withColumn("support", col("basket_count") / total_baskets)


def _frequent_products(
    baskets: DataFrame, min_baskets: int, min_support: Fraction
) -> tuple[DataFrame, DataFrame, int, int]:
    """Return frequent products' cells and basket counts, the basket total and the count threshold.

    The number of frequent products is at most the mean basket size divided by `min_support`.
    """
    baskets = materialize(baskets)
    total_baskets = baskets.select("customer_id").distinct().count()
    min_count = max(min_baskets, ceil(total_baskets * min_support))
    counts = materialize(
        count_baskets_per_product(baskets).where(col("baskets") >= min_count)
    )
    return (
        baskets.join(counts, "product_id", "left_semi"),
        counts,
        total_baskets,
        min_count,
    )


def _candidates(prev_itemsets: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Extend frequent itemsets using frequent pairs, pruning any with an infrequent subset."""
    extensions = pairs.selectExpr("products[0] AS last", "products[1] AS next")
    candidates = (
        prev_itemsets.withColumn("last", element_at("products", -1))
        .join(extensions, "last")
        .select(concat("products", array("next")).alias("products"))
    )
    subsets = prev_itemsets.select(col("products").alias("subset"))
    for drop_index in range(size - 1):
        subset = array_remove("products", col("products")[drop_index])
        candidates = candidates.join(subsets, subset == col("subset"), "left_semi")
    return candidates


def _count(vectors: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """Count the baskets containing each candidate by intersecting per-product basket bitmaps."""
    flat_ids = candidates.toArrow()["products"].combine_chunks().flatten().to_numpy()
    product_ids, indices = np.unique(flat_ids, return_inverse=True)
    model = broadcast_model(vectors, pd.Index(product_ids), indices.reshape(-1, size))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, bundles = model.value
        totals = np.zeros(len(bundles), np.int64)
        for batch in batches:
            rows = SparseRows.of(batch["entries"], products)
            word, bit = np.divmod(rows.owners(), 64)
            bitmaps = np.zeros((len(products), ceil(rows.height / 64)), np.uint64)
            np.bitwise_or.at(
                bitmaps, (rows.slots, word), np.uint64(1) << bit.astype(np.uint64)
            )
            for chunk in iter_bounded_slices(
                np.full(len(bundles), bitmaps.shape[1] * size), STEP_VALUES
            ):
                intersection = np.bitwise_and.reduce(bitmaps[bundles[chunk]], axis=1)
                totals[chunk] += np.bitwise_count(intersection).sum(
                    axis=1, dtype=np.int64
                )
        items = products.to_numpy()[bundles[totals > 0]].ravel()
        itemsets = pa.ListArray.from_arrays(
            np.arange(0, len(items) + 1, size, np.int32), items
        )
        yield pa.record_batch({"products": itemsets, "partial": totals[totals > 0]})

    partial_counts = vectors.mapInArrow(
        count_partition, "products array<bigint>, partial bigint"
    )
    return partial_counts.groupBy("products").agg(
        F.sum("partial").alias("basket_count")
    )
