"""Online training of the customer segmentation model from the purchase stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, when

from tillwise.operators.changes import (
    to_insert_deltas,
    compute_mean_quantities,
    compute_quantity_deltas,
)
from tillwise.operators.features import (
    Scaler,
    build_buyer_vectors,
    build_customer_features,
    explode_vectors,
)
from tillwise.operators.kmeans import SEGMENT_COUNT, KMeansConfig
from tillwise.operators.purchases import CELL_KEY
from tillwise.operators.segment_model import SegmentModel
from tillwise.sources.scratch import materialize
from tillwise.sources.stored import UpsertTable, StoredTable, SumTable, sum_by_key
from tillwise.sources.versions import VersionedDirectory
from tillwise.streaming.job import MicroBatchJob

_HISTOGRAM_KEY = ["segment", "product_id", "mean_quantity"]


class OnlineKMeansSegments(MicroBatchJob):
    """Online K-Means: each batch reassigns its customers and updates the scaler and centroids.

    The job stores a histogram of customer counts by segment, product and mean quantity. A returning
    customer's previous interactions are retracted from their previous segment, and the updated ones
    are added to the nearest segment. After every batch, the scaler therefore reflects all customers
    seen so far, and each centroid is the mean of its members. A model is fitted from scratch only
    on the first batch or while there are fewer than `k` segments. Use `SegmentModel.load` to read
    the model from `model_folder`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = SEGMENT_COUNT,
        search: KMeansConfig = KMeansConfig(),
    ):
        super().__init__(spark, folder)
        self.k = k
        self.search = search
        self.model_folder = f"{folder}/segment_model"
        self.cells = SumTable(spark, f"{folder}/interactions", CELL_KEY)
        self.members = UpsertTable(spark, f"{folder}/segment_members", ["customer_id"])
        self.histogram = StoredTable(spark, f"{folder}/segment_histogram")

    def condense(self, batch: DataFrame) -> DataFrame:
        return compute_quantity_deltas(to_insert_deltas(batch))

    def apply(self, batch: DataFrame, version: int) -> None:
        previous_version = version - 1
        self.cells.append(batch, version)
        model = (
            SegmentModel.load(self.spark, self.model_folder, previous_version)
            if previous_version
            else None
        )
        needs_full_fit = model is None or len(model.segments) < self.k
        customer_ids = (
            None
            if needs_full_fit
            else materialize(batch.select("customer_id").distinct())
        )
        interactions = compute_mean_quantities(
            self.cells.find(version, among=customer_ids)
        )
        vectors = build_buyer_vectors(interactions)
        if needs_full_fit:
            features = build_customer_features(interactions)
            model = SegmentModel.fit(features, self.k, self.search)
            vectors = features.vectors
        # Keep the vector entries with each label to avoid a join when building the histogram.
        labels = materialize(model.assign(vectors, "entries").drop("distance"))
        self.members.upsert(labels.drop("entries"), version)

        counts = _build_histogram(explode_vectors(labels, "segment"), labels, 1)
        if not needs_full_fit:
            old_labels = materialize(
                self.members.find(previous_version, among=customer_ids)
            )
            old_interactions = compute_mean_quantities(
                self.cells.find(previous_version, among=customer_ids)
            )
            retractions = _build_histogram(
                old_interactions.join(old_labels, "customer_id"), old_labels, -1
            )
            counts = counts.unionByName(retractions).unionByName(
                self.histogram.read(previous_version)
            )
        self.histogram.replace(
            sum_by_key(counts, _HISTOGRAM_KEY).filter("holders > 0"), version
        )
        self._model_of(self.histogram.read(version)).save(
            self.spark, self.model_folder, version
        )
        self.histogram.drop_own_superseded()

    def result(self) -> DataFrame:
        """Return each customer's nearest `segment` and squared `distance` under the latest model.

        Centroids drift while a customer is inactive, so this may differ from the stored assignment.
        """
        version = VersionedDirectory(self.spark, self.model_folder).latest()
        model = SegmentModel.load(self.spark, self.model_folder, version)
        return model.label(compute_mean_quantities(self.cells.read(version)))

    def _model_of(self, histogram: DataFrame) -> SegmentModel:
        customer_count_expr = F.sum(when(col("product_id").isNull(), col("holders")))
        (num_customers,) = histogram.agg(customer_count_expr).first()
        segment_sizes = histogram.filter("product_id IS NULL").selectExpr(
            "segment", "holders AS size"
        )
        bins = histogram.filter("product_id IS NOT NULL")

        value = col("mean_quantity")
        weight = col("holders")
        mean = F.sum(weight * value) / lit(num_customers)
        variance = F.sum(weight * value**2) / lit(num_customers) - mean**2
        has_variance = (F.min(value) < F.max(value)) | (
            F.sum(weight) < lit(num_customers)
        )
        stddev = when(has_variance & (variance > 0), sqrt(variance)).otherwise(0.0)
        scaler_stats = bins.groupBy("product_id").agg(
            mean.alias("mean"), stddev.alias("deviation")
        )
        centroids = (
            bins.join(segment_sizes, "segment")
            .groupBy("segment", "product_id")
            .agg((F.sum(weight * value) / F.max("size")).alias("centre"))
        )
        return SegmentModel.from_table(
            Scaler.from_table(scaler_stats), centroids, self.k
        )


def _build_histogram(
    labelled_interactions: DataFrame, labels: DataFrame, sign: int
) -> DataFrame:
    """Return signed `holders` deltas: one per interaction and one per customer (null product)."""
    product_rows = labelled_interactions.select(_HISTOGRAM_KEY)
    customer_rows = labels.select("segment")
    histogram_rows = product_rows.unionByName(customer_rows, allowMissingColumns=True)
    return histogram_rows.withColumn("holders", lit(sign).cast("long"))
