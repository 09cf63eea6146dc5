"""Recommend the most popular products that a customer has not purchased.

Products are ranked once globally and once per segment. Each customer gets the top unpurchased
products in their ranking, so the cost scales with the number of purchases and no cross join of
customers and products is needed.
"""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    row_number,
    try_divide,
    when,
)

from tillwise.functions.money import zero_if_null
from tillwise.operators.joins import (
    broadcast_if_small,
    salted_join,
    salts_by_key,
    salts_by_rank,
)
from tillwise.operators.purchases import CELL_KEY, get_basket_items, filter_to_catalogue
from tillwise.operators.ranking import (
    explode_open_positions,
    find_first_open_positions,
    rank_all,
)
from tillwise.operators.segments import attach_segments
from tillwise.sources.scratch import materialize

RECOMMENDATIONS_PER_CUSTOMER = 5
METHOD_SEGMENT = "segment"
METHOD_GLOBAL = "global"

# Segment ids are 32-bit, so the global ranking's id cannot collide with them.
_GLOBAL_RANKING_ID = 2**32


def suggest(
    customers: DataFrame,
    catalogue: DataFrame,
    purchases: DataFrame,
    labels: DataFrame | None = None,
    k: int = RECOMMENDATIONS_PER_CUSTOMER,
) -> DataFrame:
    """Recommend up to `k` unpurchased catalogue products per customer, each with a `rank`.

    With method 'segment', `score` is the product's purchase line count in the customer's segment,
    and lists shorter than `k` are not padded. Customers with no segment candidates or no label fall
    back to method 'global', which counts all lines and includes unsold products with a score of 0.
    """
    lines = filter_to_catalogue(purchases.select(CELL_KEY), catalogue)
    line_counts = lines.groupBy(CELL_KEY).agg(count("*").alias("lines"))
    return Popularity.of(line_counts, catalogue, labels).suggest(customers, k)


@dataclass(frozen=True)
class Popularity:
    """Customer-product purchase counts with global and per-segment product rankings.

    `cells` includes each customer's `segment` and `basket_size`. `rankings` holds the `score` and
    `position` of the products in each `ranking`; no ranking is longer than the catalogue.
    """

    labels: DataFrame | None
    cells: DataFrame
    rankings: DataFrame

    @classmethod
    def of(
        cls, line_counts: DataFrame, catalogue: DataFrame, labels: DataFrame | None
    ) -> "Popularity":
        """Build the rankings from the `lines` count per customer and catalogue product.

        Lines with a null customer id count only towards the global ranking.
        """
        basket_size = count("*").over(Window.partitionBy("customer_id"))
        line_counts = materialize(
            attach_segments(line_counts.withColumn("basket_size", basket_size), labels)
        )
        ranking_expr = f"explode(array(segment, {_GLOBAL_RANKING_ID})) AS ranking"
        sales = line_counts.selectExpr(ranking_expr, "product_id", "lines")
        zero_counts = catalogue.selectExpr(
            f"{_GLOBAL_RANKING_ID} AS ranking", "product_id", "0 AS lines"
        )
        score_window = Window.partitionBy("ranking").orderBy(
            desc("score"), "product_id"
        )
        rankings = (
            sales.filter("ranking IS NOT NULL")
            .unionByName(zero_counts)
            .groupBy("ranking", "product_id")
            .agg(F.sum("lines").alias("score"))
            .withColumn("position", row_number().over(score_window))
            .withColumn("length", count("*").over(Window.partitionBy("ranking")))
        )
        return cls(labels, line_counts, materialize(rankings))

    def without_segments(self) -> "Popularity":
        """Return a copy with the same purchases and no segment labels."""
        return Popularity(None, attach_segments(self.cells, None), self.rankings)

    def suggest(
        self, customers: DataFrame, k: int = RECOMMENDATIONS_PER_CUSTOMER
    ) -> DataFrame:
        """Return the top `k` unpurchased products in each customer's ranking."""
        within_cutoff = col("position") <= col("basket_size") + k
        is_fallback = col("ranking") != col("segment")
        purchased = self._with_ranking(self.cells, col("basket_size"), "ranking")
        product_salts = partial(salts_by_key, self.cells, "product_id")
        excluded = salted_join(
            purchased, self.rankings, ["ranking", "product_id"], salts=product_salts
        )
        excluded = excluded.filter(within_cutoff | is_fallback)
        labelled_customers = attach_segments(
            customers.select("customer_id"), self.labels
        )
        customer_rankings = (
            self._with_ranking(labelled_customers, lit(0), "usual_ranking")
            .join(
                find_first_open_positions(excluded, "customer_id", k, "ranking"),
                "customer_id",
                "left",
            )
            .withColumn("ranking", coalesce("ranking", "usual_ranking"))
        )
        method = when(col("ranking") == _GLOBAL_RANKING_ID, METHOD_GLOBAL).otherwise(
            METHOD_SEGMENT
        )
        # The join is skewed: nearly all customers need the top k positions, and few need later ones.
        position_salts = partial(salts_by_rank, customer_rankings, col("position") - k)
        open_positions = explode_open_positions(customer_rankings, k)
        return salted_join(
            open_positions, self.rankings, ["ranking", "position"], salts=position_salts
        ).select(
            "customer_id",
            "rank",
            "segment",
            "product_id",
            "score",
            method.alias("method"),
        )

    def _with_ranking(
        self, df: DataFrame, basket_size: Column, output_col: str
    ) -> DataFrame:
        """Add the id of the ranking to recommend from, falling back to the global ranking.

        Every product a customer purchased appears in their segment's ranking, so a basket as large
        as that ranking means the segment has no unpurchased products left to recommend.
        """
        ranking_id = when(basket_size < col("length"), col("segment")).otherwise(
            _GLOBAL_RANKING_ID
        )
        return (
            df.join(self._lengths, "segment", "left")
            .withColumn(output_col, ranking_id)
            .drop("length")
        )

    @cached_property
    def _lengths(self) -> DataFrame:
        top_ranked = self.rankings.filter("position = 1")
        return broadcast_if_small(top_ranked.selectExpr("ranking AS segment", "length"))


def unpurchased_products(
    customers: DataFrame, catalogue: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return every catalogue product that each of `customers` has never purchased.

    The catalogue is indexed, and only the gaps between a customer's purchased positions are
    exploded.
    """
    indexed_catalogue = materialize(
        rank_all(catalogue, ["product_id"], name="position")
    )
    customers = customers.select("customer_id")
    purchased_positions = (
        get_basket_items(purchases, catalogue)
        .join(customers, "customer_id")
        .join(indexed_catalogue, "product_id")
        .select("customer_id", "position")
    )
    end_sentinels = customers.withColumn("position", lit(indexed_catalogue.count() + 1))
    position_window = Window.partitionBy("customer_id").orderBy("position")
    previous_position = lag("position", default=0).over(position_window)
    return (
        purchased_positions.unionByName(end_sentinels)
        .withColumn("gap_start", previous_position + 1)
        .filter("gap_start < position")
        .selectExpr(
            "customer_id", "explode(sequence(gap_start, position - 1)) AS position"
        )
        .join(indexed_catalogue, "position")
        .drop("position")
    )


def compute_exposure(
    recommendations: DataFrame, catalogue: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count how often each catalogue product is recommended, per method and at rank 1.

    `reach` is the fraction of all customers who are recommended the product.
    """
    count_conditions = {
        "segment_count": col("method") == METHOD_SEGMENT,
        "global_count": col("method") == METHOD_GLOBAL,
        "first_count": col("rank") == 1,
    }
    exposure_counts = recommendations.groupBy("product_id").agg(
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    customer_count = customers.agg(count("*")).scalar()
    return (
        catalogue.join(exposure_counts, "product_id", "left")
        .select(
            "product_id", *[zero_if_null(name).alias(name) for name in count_conditions]
        )
        .withColumn(
            "reach",
            try_divide(col("segment_count") + col("global_count"), customer_count),
        )
    )


def find_rank_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, dropped and re-ranked recommendations with their `old_rank` and `new_rank`."""
    old_ranks = old.select(*CELL_KEY, col("rank").alias("old_rank"))
    new_ranks = new.select(*CELL_KEY, col("rank").alias("new_rank"))
    return old_ranks.join(new_ranks, CELL_KEY, "full").filter(
        "old_rank IS DISTINCT FROM new_rank"
    )
