"""Product families: connected components of products with strongly overlapping buyers."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, posexplode

from tillwise.functions.money import zero_if_null
from tillwise.operators.pairs import (
    PAIR_KEY,
    attach_to_both_sides,
    count_baskets_per_product,
    count_shared_baskets,
)
from tillwise.sources.scratch import materialize

MIN_SHARED_BASKETS = 5
MIN_OVERLAP = Fraction(1, 10)


def assign_product_families(
    baskets: DataFrame,
    catalogue: DataFrame,
    min_baskets: int = MIN_SHARED_BASKETS,
    min_overlap: Fraction = MIN_OVERLAP,
) -> DataFrame:
    """Assign each catalogue product to its connected component in the buyer overlap graph.

    Two products are linked if they share at least `min_baskets` baskets and the Jaccard similarity
    of their basket sets is at least `min_overlap`. `family_id` is the family's lowest product id.
    """
    baskets = materialize(baskets)
    shared_count = col("both_count")
    union_count = col("baskets_a") + col("baskets_b") - shared_count
    frequent_pairs = count_shared_baskets(baskets).filter(shared_count >= min_baskets)
    edges = materialize(
        attach_to_both_sides(
            frequent_pairs, count_baskets_per_product(baskets), "baskets"
        )
        .filter(
            shared_count * min_overlap.denominator
            >= union_count * min_overlap.numerator
        )
        .select(PAIR_KEY)
    )
    endpoints = edges.select(explode(array(*PAIR_KEY)).alias("product_id"))
    degrees = endpoints.groupBy("product_id").count()
    members = (
        catalogue.join(connected_components(edges), "product_id", "left")
        .join(degrees, "product_id", "left")
        .select(
            "product_id",
            coalesce("family_id", "product_id").alias("family_id"),
            zero_if_null("count").alias("link_count"),
        )
    )
    sizes = members.groupBy("family_id").agg(count("*").alias("family_size"))
    return members.join(sizes, "family_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked `product_id` to its `family_id`, omitting each component's root (lowest id).

    `edges` holds distinct pairs with `product_a < product_b`. They are rewired into stars in a
    logarithmic number of iterations, regardless of graph diameter (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014).
    """
    while not _is_star_forest(edges):
        # Connect each product's higher neighbours, then its lower ones, to its minimum neighbour.
        min_neighbours = _get_min_neighbours(edges).withColumnRenamed(
            "product_b", "product_a"
        )
        edges = edges.join(min_neighbours, "product_a", "left").selectExpr(
            "coalesce(lowest, product_a) AS product_a", "product_b"
        )
        edges = materialize(
            edges.join(_get_min_neighbours(edges), "product_b")
            .selectExpr("lowest", "if(product_a = lowest, product_b, product_a)")
            .toDF(*PAIR_KEY)
            .distinct()
        )
    return edges.selectExpr("product_b AS product_id", "product_a AS family_id")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("product_b").agg(F.min("product_a").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every product with a lower-id neighbour has exactly one edge."""
    endpoints = edges.select(
        posexplode(array(*PAIR_KEY)).alias("is_higher", "product_id")
    )
    vertices = endpoints.groupBy("product_id").agg(
        expr("max(is_higher) = 1 AND count(*) > 1 AS loose")
    )
    return vertices.filter("loose").isEmpty()
