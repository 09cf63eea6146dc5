"""The recommendation jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.backtest import Holdout
from tillwise.operators.collaborative import suggest_by_factors
from tillwise.operators.purchases import CELL_KEY, attach_product_details
from tillwise.operators.suggestions import RECOMMENDATIONS_PER_CUSTOMER, suggest
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RECOMMENDATION_INPUTS = ("customers", "products", "enriched_purchases")


@dataclass(frozen=True)
class FactorBacktestResult:
    """Factor model recommendations, with holdout hit counts for the model and the baseline."""

    suggestions: DataFrame
    hits: int
    popularity_hits: int


def recommend_products(
    spark: SparkSession,
    warehouse_folder: str,
    segment_table: str = "customer_segments",
    k: int = RECOMMENDATIONS_PER_CUSTOMER,
) -> DataFrame:
    """Replace the warehouse's recommendations for all customers, and return the stored result.

    If the segment table does not exist, all customers get method 'global'. If it exists but is
    unreadable, the job fails rather than silently serving degraded recommendations.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    customers, catalogue, purchases = warehouse.read(*RECOMMENDATION_INPUTS).values()
    labels = warehouse.output(segment_table).find()
    if labels is None:
        log.warning(
            "No %s table in %s; using overall popularity",
            segment_table,
            warehouse_folder,
        )
    recommendations = suggest(customers, catalogue, purchases, labels, k).drop(
        "segment"
    )
    warehouse.suggestions.replace(attach_product_details(recommendations, catalogue))
    return warehouse.suggestions.read()


def backtest_factor_model(
    purchases: DataFrame, catalogue: DataFrame, seed: int = 42
) -> FactorBacktestResult:
    """Backtest a latent factor model against a popularity baseline, holding out the last 30 days."""
    holdout = Holdout.split(purchases, catalogue)
    factor_recommendations = materialize(suggest_by_factors(holdout.baskets, seed=seed))
    hits, popularity_hits = run_concurrently(
        purchases.sparkSession,
        lambda recommendations: recommendations.join(holdout.targets, CELL_KEY).count(),
        [factor_recommendations, holdout.baseline()],
    )
    log.info("Held-back hits: %d by factors, %d by popularity", hits, popularity_hits)
    return FactorBacktestResult(factor_recommendations, hits, popularity_hits)
