"""Evaluation and interpretation of segments based on purchase behaviour."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tillwise.operators.features import Features, fit_scaler, z_score
from tillwise.operators.kmeans import squared_distances
from tillwise.operators.ranking import (
    explode_open_positions,
    find_first_open_positions,
    rank_all,
    top_k_per_group,
)
from tillwise.operators.segment_model import SegmentModel, get_labelled_vectors
from tillwise.operators.segments import attach_segments
from tillwise.operators.sparse import SparseRows, sum_over_batches
from tillwise.sources.scratch import materialize

SIGNATURE_PRODUCTS_PER_SEGMENT = 10


def compute_silhouette_scores(features: Features, labels: DataFrame) -> DataFrame:
    """Compute each segment's `buyer_count`, mean `silhouette` and `inertia`.

    Both metrics use squared distances. The mean squared distance to a segment's buyers equals the
    squared distance to their centroid plus their mean inertia, so the exact silhouette does not
    require pairwise distances.
    """
    model = SegmentModel.from_labels(features, labels)
    num_segments = len(model.segments)
    vectors = materialize(get_labelled_vectors(features, labels))
    model_arrays = (
        model.scaler.products,
        model.scaler.factors**2,
        model.segments,
        model.centres,
    )
    sizes, inertia = sum_over_batches(
        vectors, _inertia_sums, 2 * num_segments, *model_arrays
    ).reshape(2, num_segments)
    totals = sum_over_batches(
        vectors, _silhouette_sums, num_segments, sizes, inertia, *model_arrays
    )
    result = {
        "segment": model.segments,
        "buyer_count": sizes.astype(np.int64),
        "silhouette": totals / sizes,
        "inertia": inertia,
    }
    return vectors.sparkSession.createDataFrame(pa.table(result))


def get_signature_products(
    cells: DataFrame, labels: DataFrame, k: int = SIGNATURE_PRODUCTS_PER_SEGMENT
) -> DataFrame:
    """Return each segment's top `k` products by mean z-score (`mean_z`) across its buyers.

    Products a segment never bought are also candidates. Their scores do not depend on the segment,
    so only the top `k` of them are looked up for each segment.
    """
    cells = materialize(attach_segments(cells, labels))
    sizes = materialize(
        cells.groupBy("segment").agg(count_distinct("customer_id").alias("size"))
    )
    scaler = fit_scaler(cells, sizes.agg(F.sum("size")).first()[0])
    unpurchased_order = [F.round(z_score(lit(0.0)), 9).desc(), "product_id"]
    scaler = materialize(rank_all(scaler, unpurchased_order, name="position"))
    purchased = materialize(
        cells.groupBy("segment", "product_id")
        .agg(F.sum("mean_quantity").alias("total"))
        .join(sizes, "segment")
        .join(scaler, "product_id")
        .withColumn("mean_z", z_score(col("total") / col("size")))
    )
    unpurchased = (
        explode_open_positions(find_first_open_positions(purchased, "segment", k), k)
        .join(scaler, "position")
        .select("segment", "product_id", z_score(lit(0.0)).alias("mean_z"))
    )
    candidates = purchased.select(unpurchased.columns).unionByName(unpurchased)
    return top_k_per_group(
        candidates, "segment", [F.round("mean_z", 9).desc(), "product_id"], k
    )


def _iter_member_distances(
    batch: pa.RecordBatch,
    products: pd.Index,
    weights: np.ndarray,
    segments: np.ndarray,
    centroids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield segment indices and squared distances to all centroids for each chunk of buyers."""
    assignments = np.searchsorted(segments, batch["segment"].to_numpy())
    for row_slice, chunk in SparseRows.of(batch["entries"], products).parts(
        len(centroids)
    ):
        yield assignments[row_slice], squared_distances(chunk, weights, centroids)


def _inertia_sums(batch: pa.RecordBatch, *model_arrays) -> np.ndarray:
    sums = 0
    for assignments, distances in _iter_member_distances(batch, *model_arrays):
        assigned_distances = distances[assignments, np.arange(len(assignments))]
        k = len(distances)
        sums += np.concatenate(
            [
                np.bincount(assignments, minlength=k),
                np.bincount(assignments, assigned_distances, k),
            ]
        )
    return sums


def _silhouette_sums(
    batch: pa.RecordBatch, sizes: np.ndarray, inertia: np.ndarray, *model_arrays
) -> np.ndarray:
    sums = np.zeros(len(sizes))
    if len(sizes) == 1:
        return sums
    for assignments, distances in _iter_member_distances(batch, *model_arrays):
        assigned_index = assignments, np.arange(len(assignments))
        mean_distances = distances + (inertia / sizes)[:, None]
        intra_dist = (
            mean_distances[assigned_index]
            * sizes[assignments]
            / np.maximum(sizes[assignments] - 1, 1)
        )
        mean_distances[assigned_index] = np.inf
        inter_dist = mean_distances.min(axis=0)
        max_dist = np.maximum(intra_dist, inter_dist)
        is_defined = (sizes[assignments] > 1) & (max_dist > 0)
        scores = np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros(len(assignments)),
            where=is_defined,
        )
        sums += np.bincount(assignments, scores, len(sizes))
    return sums
