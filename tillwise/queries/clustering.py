"""Queries that fit, apply and evaluate behavioural segmentation models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.functions.money import zero_if_null
from tillwise.operators import drift, kmeans
from tillwise.operators.changes import apply_changes, latest_changes
from tillwise.operators.features import Features, build_customer_features
from tillwise.operators.matrix import interactions
from tillwise.operators.projection import project_onto_principal_components
from tillwise.operators.purchases import attach_product_details
from tillwise.operators.segment_analysis import (
    get_signature_products,
    compute_silhouette_scores,
)
from tillwise.operators.segment_model import SegmentModel
from tillwise.operators.segments import TOP_CITIES_PER_SEGMENT, attach_segments
from tillwise.plans import all_stages, segmentation
from tillwise.plans.etl import derive_tables
from tillwise.queries.common import CELLS_CTE, MERGED_CTE, conform_to_schema
from tillwise.queries.recommendations import EXAMPLE_RUN_TIME
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.shop import Shop
from tillwise.sources.warehouse import Warehouse

_Z_SCORES_CTE = f"""
    {CELLS_CTE},
    filled AS (
        SELECT customer_id, product_id, coalesce(mean_quantity, 0) AS x
        FROM (SELECT DISTINCT customer_id FROM cells)
        CROSS JOIN (SELECT DISTINCT product_id FROM cells)
        LEFT JOIN cells USING (customer_id, product_id)
    ),
    scaler AS (
        SELECT product_id, avg(x) AS mean, if(min(x) < max(x), 1 / stddev_pop(x), 0) AS factor
        FROM filled GROUP BY product_id
    ),
    scaled AS (
        SELECT customer_id, segment, product_id, (x - mean) * factor AS z
        FROM filled JOIN scaler USING (product_id) JOIN segment_labels USING (customer_id)
        WHERE segment IS NOT NULL
    ),
    centres AS (
        SELECT segment, product_id, avg(z) AS mean_z, avg(z * z) AS mean_square, count(*) AS size
        FROM scaled GROUP BY ALL
    )"""


def _build_features(shop: Shop) -> Features:
    return build_customer_features(interactions(shop.split_purchases))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the interaction matrix to z-score features for segmentation and save the scaler."""
    interaction_matrix = interactions(Shop(spark, data_dir).split_purchases)
    return segmentation.standardize_and_save(
        interaction_matrix, new_scratch_path(spark, "scaler")
    )


STANDARDIZE_FEATURES_SQL = f"""
    WITH {_Z_SCORES_CTE}
    SELECT cells.*, (mean_quantity - mean) * factor AS z_score, -mean * factor AS unbought_z
    FROM cells JOIN scaler USING (product_id)
"""


def _run_segmentation(
    shop: Shop, with_map: bool = False
) -> segmentation.SegmentationResult:
    warehouse = Warehouse(shop.spark, new_scratch_path(shop.spark, "warehouse"))
    warehouse.replace(derive_tables(shop.sources, segmentation.SEGMENTATION_INPUTS))
    return segmentation.segment_customers(
        shop.spark, warehouse.folder, with_map=with_map
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and return every customer and buyer with their fitted segment."""
    shop = Shop(spark, data_dir)
    labels = _run_segmentation(shop).labels
    known_customers = shop.customers.select("customer_id", lit(True).alias("known"))
    return known_customers.join(labels, "customer_id", "full").selectExpr(
        "customer_id",
        "known IS NOT NULL AS known",
        "segment IS NOT NULL AS is_buyer",
        "segment",
        "distance",
    )


def fitted_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and return each segment's size, mean spend and top cities."""
    return _run_segmentation(Shop(spark, data_dir)).profiles.selectExpr(
        "segment",
        "customer_count",
        "avg_spend",
        *[
            f"get(main_cities, {i}).city AS city_{i + 1}"
            for i in range(TOP_CITIES_PER_SEGMENT)
        ],
    )


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest inertia across ten K-Means initialisations for each k from 1 to 10."""
    return kmeans.elbow_curve(_build_features(Shop(spark, data_dir)))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2D PCA projection of each buyer's purchase features, with their segment."""
    shop = Shop(spark, data_dir)
    return attach_segments(
        project_onto_principal_components(_build_features(shop)), shop.segment_labels
    )


def fitted_segment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and return each buyer's PCA coordinates and newly fitted segment."""
    return _run_segmentation(Shop(spark, data_dir), with_map=True).buyer_map


def assign_saved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model built from the existing segment labels, then reload it to label all buyers.

    Buyers are labelled after the change feed is applied to their purchases.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    model = SegmentModel.from_labels(_build_features(shop), shop.segment_labels)
    model.save(spark, warehouse.model_folder)
    updated_purchases = apply_changes(
        shop.split_purchases, latest_changes(shop.purchase_feed)
    )
    return segmentation.assign_saved_segments(
        spark, warehouse.folder, updated_purchases
    )


ASSIGN_SAVED_SEGMENTS_SQL = f"""
    WITH {_Z_SCORES_CTE}, {MERGED_CTE},
    later AS (
        SELECT customer_id, product_id, avg(quantity) AS x FROM merged
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
        GROUP BY ALL
    ),
    buyers AS (SELECT DISTINCT customer_id FROM later),
    nearest AS (
        SELECT customer_id, segment,
               sum(((coalesce(x, 0) - mean) * factor - mean_z) ** 2) AS distance
        FROM buyers CROSS JOIN scaler
        LEFT JOIN later USING (customer_id, product_id)
        JOIN centres USING (product_id)
        GROUP BY customer_id, segment
        QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY round(distance, 9), segment) = 1
    )
    FROM buyers LEFT JOIN nearest USING (customer_id)
"""


def refine_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting from existing labels, reassign buyers to the nearest centroid until convergence."""
    shop = Shop(spark, data_dir)
    features = _build_features(shop)
    refined_labels = SegmentModel.from_labels(features, shop.segment_labels).refine(
        features
    )
    previous_labels = shop.segment_labels.withColumnRenamed(
        "segment", "previous_segment"
    )
    return conform_to_schema(
        refined_labels.join(previous_labels, "customer_id", "left"),
        "customer_id bigint, previous_segment int, segment int, distance double",
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silhouette score and inertia of each existing segment on purchase features."""
    shop = Shop(spark, data_dir)
    return compute_silhouette_scores(_build_features(shop), shop.segment_labels)


SEGMENT_SILHOUETTE_SQL = f"""
    WITH {_Z_SCORES_CTE},
    gaps AS (
        SELECT customer_id, s.segment, s.segment = c.segment AS home, size,
               sum(z * z - 2 * z * mean_z + mean_square) AS to_buyers,
               sum((z - mean_z) ** 2) AS to_centre
        FROM scaled s JOIN centres c USING (product_id)
        GROUP BY customer_id, s.segment, c.segment, size
    ),
    buyers AS (
        SELECT segment, min(to_buyers * size / nullif(size - 1, 0)) FILTER (home) AS a,
               min(to_buyers) FILTER (NOT home) AS b, min(to_centre) FILTER (home) AS own
        FROM gaps GROUP BY customer_id, segment
    )
    SELECT segment, count(*) AS buyer_count,
           avg(if(a + b > 1e-9, (b - a) / greatest(a, b), 0)) AS silhouette, sum(own) AS inertia
    FROM buyers GROUP BY segment
"""


def segment_signature_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's ten most distinctive products, ranked by mean z-score."""
    shop = Shop(spark, data_dir)
    signature_products = get_signature_products(
        interactions(shop.split_purchases), shop.segment_labels
    )
    return conform_to_schema(
        attach_product_details(signature_products, shop.catalogue),
        "segment int, rank int, product_id bigint, product_name string, mean_z double",
    )


SEGMENT_SIGNATURE_PRODUCTS_SQL = f"""
    WITH {_Z_SCORES_CTE}
    SELECT segment,
           row_number() OVER (
               PARTITION BY segment ORDER BY round(mean_z, 9) DESC, product_id
           )::INT AS rank,
           product_id, product_name, mean_z
    FROM centres LEFT JOIN products ON id = product_id QUALIFY rank <= 10
"""


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the segments for each month and count retained, migrated, new and lapsed buyers."""
    return drift.compute_segment_drift(Shop(spark, data_dir).split_purchases)


def refresh_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return each customer's fitted segment and recommendations.

    Customers without recommendations get a single row with rank 0.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    export_dir = f"{warehouse.folder}/exports"
    all_stages.refresh_all_stages(
        spark, data_dir, warehouse.folder, export_dir, EXAMPLE_RUN_TIME
    )
    # Force a sort-merge join: recommendations compress so well that millions of rows can fall
    # below the broadcast threshold on disk.
    recommendations = warehouse.suggestions.read().hint("merge")
    joined = warehouse.segments.read().join(recommendations, "customer_id", "left")
    return conform_to_schema(
        joined.withColumn("rank", zero_if_null("rank")),
        "customer_id bigint, rank int, segment int, product_id bigint, score bigint, method string",
    )
