"""PageRank on the product co-purchase graph, with edges weighted by shared basket count.

A linked product's score is `jump + damping * inflow`, where `jump` is the teleport term. Both
solvers stop once every residual of that equation is within `tolerance * jump`, which guarantees a
relative error within `tolerance` for every product.
"""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillwise.functions.money import zero_if_null
from tillwise.operators.pairs import PAIR_KEY, symmetrize_pairs, count_shared_baskets
from tillwise.operators.sparse import is_within_model_limit, sum_over_batches
from tillwise.sources.scratch import materialize

DAMPING = 0.85
_STEPS_PER_WRITE = 8


@dataclass(frozen=True)
class _RandomWalk:
    damping: float
    jump: float
    allowed_miss: float

    @property
    def enough_steps(self) -> int:
        """Number of power iterations that guarantees convergence on any graph."""
        return ceil(log(self.allowed_miss / 2) / log(self.damping))


def product_centrality(
    baskets: DataFrame,
    catalogue: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute each catalogue product's degree (`link_count`) and PageRank (`centrality`)."""
    pairs = materialize(count_shared_baskets(baskets))
    vertices = materialize(
        symmetrize_pairs(pairs)
        .groupBy(col("product_a").alias("product_id"))
        .agg(
            count("*").alias("link_count"),
            F.sum("both_count").cast("double").alias("strength"),
        )
    )
    vertex_count = vertices.count()
    product_count = max(catalogue.count(), 1)
    # Edges are undirected, so only teleports reach an isolated product. This gives a closed form.
    teleport = (1 - damping) / (
        product_count - damping * (product_count - vertex_count)
    )
    solve = (
        _pagerank_conjugate_gradient
        if is_within_model_limit(vertex_count)
        else _pagerank_power_iteration
    )
    scores = vertices.join(
        solve(pairs, vertices, _RandomWalk(damping, teleport, tolerance * teleport)),
        "product_id",
    )
    return catalogue.join(scores, "product_id", "left").select(
        "product_id",
        zero_if_null("link_count").alias("link_count"),
        coalesce("share", lit(teleport)).alias("centrality"),
    )


def _pagerank_conjugate_gradient(
    pairs: DataFrame, vertices: DataFrame, walk: _RandomWalk
) -> DataFrame:
    """Solve PageRank by preconditioned conjugate gradient, in few passes and without a shuffle.

    Requires broadcasting one value per product. The system is symmetric in `solution`, each
    product's score divided by its strength (weighted degree).
    """
    table = vertices.toArrow()
    products = pd.Index(table["product_id"].to_numpy())
    strength = table["strength"].to_numpy()
    solution = np.zeros(len(products))
    residual = np.full(len(products), walk.jump)
    direction = residual / strength
    for _ in range(walk.enough_steps):
        if (np.abs(residual) <= walk.allowed_miss).all():
            break
        inflow = sum_over_batches(
            pairs, _compute_inflow, len(products), products, direction
        )
        matvec = strength * direction - walk.damping * inflow
        residual_norm_sq = residual @ (residual / strength)
        step_size = residual_norm_sq / (direction @ matvec)
        solution += step_size * direction
        residual -= step_size * matvec
        direction = residual / strength + direction * (
            residual @ (residual / strength) / residual_norm_sq
        )
    scores = pa.table({"product_id": products, "share": solution * strength})
    return pairs.sparkSession.createDataFrame(scores)


def _compute_inflow(
    batch: pa.RecordBatch, products: pd.Index, vector: np.ndarray
) -> np.ndarray:
    src, dst = (products.get_indexer(batch[side].to_numpy()) for side in PAIR_KEY)
    weight = batch["both_count"].to_numpy()
    contributions = np.concatenate([weight * vector[dst], weight * vector[src]])
    return np.bincount(np.concatenate([src, dst]), contributions, len(products))


def _pagerank_power_iteration(
    pairs: DataFrame, vertices: DataFrame, walk: _RandomWalk
) -> DataFrame:
    """Solve PageRank by power iteration, which scales to any number of products."""
    edges = symmetrize_pairs(pairs).withColumnRenamed("product_a", "product_id")
    probability = (walk.damping * col("both_count") / col("strength")).alias("chance")
    transitions = materialize(
        edges.join(vertices, "product_id").select(
            "product_id", "product_b", probability
        )
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        new_score = walk.jump + F.sum(col("share") * col("chance"))
        updated = (
            transitions.join(scores, "product_id").groupBy("product_b").agg(new_score)
        )
        return updated.toDF("product_id", "share")

    scores = vertices.select(
        "product_id", lit(walk.jump / (1 - walk.damping)).alias("share")
    )
    for _ in range(ceil(walk.enough_steps / _STEPS_PER_WRITE)):
        for _ in range(_STEPS_PER_WRITE):
            scores = update_scores(scores)
        scores = materialize(scores)
        compared = scores.join(
            update_scores(scores).withColumnRenamed("share", "next"), "product_id"
        )
        if compared.where(
            F.abs(col("next") - col("share")) > walk.allowed_miss
        ).isEmpty():
            break
    return scores
