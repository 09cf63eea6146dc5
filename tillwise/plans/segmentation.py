"""The segmentation job: fit segments on the interaction matrix, then store and profile them."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.features import build_customer_features, fit_scaler, standardize
from tillwise.operators.kmeans import SEGMENT_COUNT, KMeansConfig, elbow_curve
from tillwise.operators.matrix import interactions
from tillwise.operators.projection import project_onto_principal_components
from tillwise.operators.segment_model import SegmentModel
from tillwise.operators.segments import attach_segments, segment_profiles
from tillwise.sources.scratch import materialize
from tillwise.sources.stored import StoredTable
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEGMENTATION_INPUTS = ("interactions", "customers", "customer_spend")


@dataclass(frozen=True)
class SegmentationResult:
    """A run's stored outputs. `labels` covers all buyers, including those without an account."""

    model: SegmentModel
    labels: DataFrame
    profiles: DataFrame
    elbow_curve: DataFrame | None
    buyer_map: DataFrame | None


def segment_customers(
    spark: SparkSession,
    warehouse_folder: str,
    k: int = SEGMENT_COUNT,
    search: KMeansConfig = KMeansConfig(),
    with_elbow_curve: bool = False,
    with_map: bool = False,
) -> SegmentationResult:
    """Fit `k` segments, save the scaler and centroids, and replace the `customer_segments` table.

    Labels are assigned by the reloaded model, which guarantees consistency with later scoring.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    matrix, customers, spend = warehouse.read(*SEGMENTATION_INPUTS).values()

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        table = warehouse.output(name)
        table.replace(df)
        return table.read()

    features = build_customer_features(matrix)
    SegmentModel.fit(features, k, search).save(spark, warehouse.model_folder)
    model = SegmentModel.load(spark, warehouse.model_folder)
    labels = write_and_reload("buyer_segments", model.assign(features.vectors))
    labelled_customers = store_segments(warehouse, customers, labels)
    profiles = write_and_reload(
        "segment_profiles", segment_profiles(labelled_customers, spend)
    )
    for profile in sorted(profiles.collect()):
        log.info("Segment profile: %s", profile.asDict(recursive=True))

    curve = buyer_map = None
    if with_elbow_curve:
        curve = write_and_reload("elbow_curve", elbow_curve(features, search=search))
    if with_map:
        buyer_map = write_and_reload(
            "buyer_map",
            attach_segments(project_onto_principal_components(features), labels),
        )
    return SegmentationResult(model, labels, profiles, curve, buyer_map)


def assign_saved_segments(
    spark: SparkSession, warehouse_folder: str, purchases: DataFrame
) -> DataFrame:
    """Label all buyers in `purchases` with the warehouse's saved model, and store the labels."""
    warehouse = Warehouse(spark, warehouse_folder)
    labels = warehouse.output("buyer_segments")
    labels.replace(
        SegmentModel.load(spark, warehouse.model_folder).label(interactions(purchases))
    )
    return labels.read()


def store_segments(
    warehouse: Warehouse, customers: DataFrame, labels: DataFrame
) -> DataFrame:
    """Replace the table of all customers and their segments, and return the stored result."""
    warehouse.segments.replace(attach_segments(customers, labels))
    return warehouse.segments.read()


def standardize_and_save(matrix: DataFrame, scaler_folder: str) -> DataFrame:
    """Save each product's mean and standard deviation, and scale `matrix` with the saved values."""
    matrix = materialize(matrix)
    scaler = StoredTable(matrix.sparkSession, scaler_folder)
    scaler.replace(fit_scaler(matrix))
    return standardize(matrix, scaler.read())
