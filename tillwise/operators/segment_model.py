"""A persistable segmentation model consisting of a scaler and one centroid per segment."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillwise.operators.features import (
    Features,
    Scaler,
    build_buyer_vectors,
    explode_vectors,
)
from tillwise.operators.joins import salted_join
from tillwise.operators.kmeans import (
    SEGMENT_COUNT,
    KMeansConfig,
    assign,
    fit_best_per_k,
    run_lloyd,
)
from tillwise.operators.segments import filter_labelled
from tillwise.operators.sparse import check_model_size
from tillwise.sources.versions import VersionedDirectory

# A centroid shift this small is floating-point noise: one buyer in 100 billion causes a larger one.
FULL_CONVERGENCE_CONFIG = KMeansConfig(tolerance=1e-24)


def get_labelled_vectors(features: Features, labels: DataFrame) -> DataFrame:
    """Return the feature vectors of labelled buyers with their `segment`."""
    # Force a sort-merge join: labels compress so well that Spark would broadcast millions of them.
    return features.vectors.join(filter_labelled(labels).hint("merge"), "customer_id")


@dataclass(frozen=True)
class SegmentModel:
    """A fitted segmentation model.

    `centres` holds the centroids as mean quantities, one row per id in `segments` (ascending).
    """

    scaler: Scaler
    segments: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        k: int = SEGMENT_COUNT,
        search: KMeansConfig = KMeansConfig(),
    ) -> "SegmentModel":
        """Fit `k` segments, capped at the number of distinct buyers.

        Segments are numbered from 0 by their lowest customer id, so equivalent fits produce the
        same labels.
        """
        if not features.buyers:
            return cls(features.scaler, np.arange(0), np.zeros((0, 0)))
        centroids = fit_best_per_k(features, [k], search)[k].centres
        assignments = assign(features.vectors, features.scaler, centroids)
        min_ids = (
            assignments.groupBy("segment")
            .agg(F.min("customer_id").alias("founder"))
            .collect()
        )
        order = [row.segment for row in sorted(min_ids, key=lambda row: row.founder)]
        return cls(features.scaler, np.arange(len(order)), centroids[order])

    @classmethod
    def from_labels(cls, features: Features, labels: DataFrame) -> "SegmentModel":
        """Build a model whose centroids are the mean vectors of labelled segments with buyers."""
        vectors = get_labelled_vectors(features, labels)
        sizes = vectors.groupBy("segment").count()
        totals = (
            explode_vectors(vectors, "segment")
            .groupBy("segment", "product_id")
            .agg(F.sum("mean_quantity").alias("total"))
        )
        centroids = totals.join(sizes, "segment").withColumn(
            "centre", expr("total / count")
        )
        return cls.from_table(
            features.scaler, centroids, labels.select("segment").distinct().count()
        )

    @classmethod
    def from_table(
        cls, scaler: Scaler, centroids: DataFrame, max_segments: int
    ) -> "SegmentModel":
        """Collect `segment`, `product_id` and `centre` into a model; missing coordinates are 0."""
        check_model_size(max_segments * len(scaler.products), "the centres")
        table = centroids.select("segment", "product_id", "centre").toArrow()
        segments, row_indices = np.unique(
            table["segment"].to_numpy(), return_inverse=True
        )
        matrix = np.zeros((len(segments), len(scaler.products)))
        column_indices = scaler.products.get_indexer(table["product_id"].to_numpy())
        matrix[row_indices, column_indices] = table["centre"].to_numpy()
        return cls(scaler, segments, matrix)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, as_of: int | None = None
    ) -> "SegmentModel":
        """Load the latest model from `model_dir`, at or before version `as_of` if given."""
        path = VersionedDirectory(spark, model_dir).required_chain(as_of)[0].path
        centroids = spark.read.parquet(f"{path}/centres")
        scaler = Scaler.from_table(spark.read.parquet(f"{path}/scaler"))
        return cls.from_table(
            scaler, centroids, centroids.select("segment").distinct().count()
        )

    def save(
        self, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> None:
        """Publish the scaler and centroids as two plain Parquet tables in a single version."""
        centroids = {
            "segment": np.repeat(self.segments, len(self.scaler.products)).astype(
                np.int32
            ),
            "product_id": np.tile(self.scaler.products, len(self.segments)),
            "centre": self.centres.ravel(),
        }

        def write_tables(path: str) -> None:
            self.scaler.to_table(spark).coalesce(1).write.parquet(f"{path}/scaler")
            spark.createDataFrame(pa.table(centroids)).coalesce(1).write.parquet(
                f"{path}/centres"
            )

        VersionedDirectory(spark, model_dir).publish(write_tables, version)

    def assign(self, vectors: DataFrame, *kept: str) -> DataFrame:
        """Return each buyer's nearest `segment`, squared `distance` and the `kept` columns.

        Products that are not in the model are ignored.
        """
        return assign(vectors, self.scaler, self.centres, self.segments, kept=kept)

    def label(self, cells: DataFrame) -> DataFrame:
        """Run `assign` on matrix cells, collecting only the model's products for each buyer."""
        model_products = self.scaler.to_table(cells.sparkSession).select(
            "product_id", "mean"
        )
        joined = salted_join(cells, model_products, "product_id", "left")
        return self.assign(build_buyer_vectors(joined, only=col("mean").isNotNull()))

    def refit(
        self, features: Features, search: KMeansConfig = KMeansConfig()
    ) -> "SegmentModel":
        """Fit K-Means on new data, warm-started from these centroids with new products set to 0."""
        initial_centroids = pd.DataFrame(self.centres, columns=self.scaler.products)
        initial_centroids = initial_centroids.reindex(
            columns=features.scaler.products, fill_value=0.0
        )
        (result,) = run_lloyd(features, [initial_centroids.to_numpy()], search)
        return SegmentModel(
            features.scaler, np.arange(len(result.centres)), result.centres
        )

    def refine(
        self, features: Features, search: KMeansConfig = FULL_CONVERGENCE_CONFIG
    ) -> DataFrame:
        """Label buyers using K-Means warm-started from these centroids, preserving segment ids."""
        if not len(self.segments):
            return self.assign(features.vectors)
        (result,) = run_lloyd(features, [self.centres], search, refill=False)
        return assign(
            features.vectors, self.scaler, result.centres, self.segments, result.means
        )
