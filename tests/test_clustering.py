"""Tests for K-Means, PCA and segment drift using dense references and synthetic clusters."""

import random
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from tests import dense, shops
from tests.compare import assert_same_rows, run_duckdb_query, to_sorted_rows
from tillwise.operators import drift, kmeans, projection
from tillwise.operators.features import build_customer_features
from tillwise.operators.kmeans import KMeansConfig
from tillwise.operators.matrix import interactions
from tillwise.operators.segment_analysis import compute_silhouette_scores
from tillwise.operators.segment_model import FULL_CONVERGENCE_CONFIG, SegmentModel
from tillwise.queries import clustering


def build_features(spark, entries):
    return build_customer_features(
        interactions(
            shops.create_source_df(
                spark, "purchases", shops.make_purchase_rows(entries)
            )
        )
    )


def collect_by_customer(df):
    return df.toArrow().to_pandas().set_index("customer_id").sort_index()


def read_segment_labels(data_dir, customer_ids) -> np.ndarray:
    labels = (
        run_duckdb_query(data_dir, "FROM segment_labels")
        .to_pandas()
        .set_index("customer_id")
    )
    return labels.segment.reindex(customer_ids).to_numpy()


@pytest.fixture(scope="module")
def planted(spark):
    return build_features(spark, shops.make_clustered_interactions())


@pytest.fixture(scope="module")
def odd_features(odd):
    return build_customer_features(interactions(odd.purchases))


def test_fit_recovers_synthetic_clusters_numbered_by_lowest_customer_id(planted):
    labels_df = SegmentModel.fit(planted).assign(planted.vectors)
    assert to_sorted_rows(labels_df, "customer_id", "segment") == [
        (c, c % 4) for c in range(200)
    ]


def test_elbow_matches_true_cluster_count(planted):
    inertia_by_k = dict(to_sorted_rows(kmeans.elbow_curve(planted, largest_k=5)))
    assert inertia_by_k[1] == pytest.approx(200 * 20)
    assert (
        inertia_by_k[4] < inertia_by_k[3] / 10
        and inertia_by_k[5] > inertia_by_k[4] * 0.8
    )


def test_reloaded_model_assigns_same_labels(spark, odd, odd_features, tmp_path):
    model = SegmentModel.fit(odd_features)
    model.save(spark, str(tmp_path))
    reloaded_labels_df = SegmentModel.load(spark, str(tmp_path)).label(
        interactions(odd.purchases)
    )
    assert_same_rows(reloaded_labels_df, model.assign(odd_features.vectors))


def test_fit_is_independent_of_partitioning(odd, odd_features, as_on_a_cluster):
    repartitioned = build_customer_features(interactions(odd.purchases.repartition(5)))
    expected = SegmentModel.fit(odd_features).centres
    np.testing.assert_allclose(
        SegmentModel.fit(repartitioned).centres, expected, atol=1e-12
    )


def test_segment_count_is_capped_by_distinct_feature_vectors(spark):
    features = build_features(spark, [(1, 1, 2), (2, 1, 2), (2, 5, 0), (3, 2, 1)])
    labels_df = SegmentModel.fit(features).assign(features.vectors)
    assert to_sorted_rows(labels_df) == [(1, 0, 0), (2, 0, 0), (3, 1, 0)]
    assert to_sorted_rows(kmeans.elbow_curve(features)) == [
        (1, pytest.approx(6)),
        (2, 0),
        (3, 0),
    ]


def test_rare_vectors_among_duplicates_get_separate_segments(spark):
    features = build_features(spark, [(c, 1) for c in range(60)] + [(60, 2), (61, 3)])
    labels_df = SegmentModel.fit(features, search=KMeansConfig(starts=1)).assign(
        features.vectors
    )
    assert to_sorted_rows(labels_df) == [(c, max(0, c - 59), 0) for c in range(62)]


def test_centroid_initialization_captures_outlier(spark):
    outlier_entries = [(5000, product_id, 9) for product_id in range(100, 130)]
    features = build_features(
        spark, shops.make_clustered_interactions(size=500) + outlier_entries
    )
    labels_df = SegmentModel.fit(features, k=5).assign(features.vectors)
    assert to_sorted_rows(labels_df.groupBy("segment").count()) == [
        *((s, 500) for s in range(4)),
        (4, 1),
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset of 20,000 buyers in six overlapping, imbalanced clusters."""
    rng = random.Random(3)
    product_offsets = enumerate(
        rng.choices(range(0, 36, 6), [9, 6, 4, 2, 1, 0.1], k=20_000)
    )
    entries = [
        (c, offset + rng.randrange(9), rng.randint(1, 5))
        for c, offset in product_offsets
        for _ in range(4)
    ]
    return shops.write_source_tables(
        tmp_path_factory.mktemp("many"),
        {"purchases": shops.make_purchase_rows(entries)},
    )


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write random purchases of 2,100 products, giving nearly equal leading eigenvalues."""
    rng = random.Random(4)
    entries = [
        tuple(rng.randint(1, upper) for upper in (4000, 2100, 5)) for _ in range(80_000)
    ]
    return shops.write_source_tables(
        tmp_path_factory.mktemp("wide"),
        {"purchases": shops.make_purchase_rows(entries)},
    )


@pytest.mark.parametrize("folder", ["odd_dir", "larger_dir", "crowded_dir"])
def test_fit_converges_to_low_inertia_fixed_point(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = collect_by_customer(clustering.segment_customers(spark, data_dir))
    z = dense.z_scores(data_dir)
    customer_ids = run_duckdb_query(data_dir, "FROM customers")[
        "customer_id"
    ].to_pylist()
    buyers = result[result.is_buyer]
    assert list(result.index[result.known]) == sorted(customer_ids)
    assert list(buyers.index) == list(z.index)
    assert result[~result.is_buyer][["segment", "distance"]].isna().all(axis=None)
    assert list(buyers.segment.drop_duplicates()) == [0, 1, 2, 3]

    distances = dense.squared_distances(
        z.to_numpy(), z.groupby(buyers.segment).mean().to_numpy()
    )
    assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.99
    assert buyers.distance.sum() == pytest.approx(distances.min(axis=1).sum(), rel=1e-4)
    assert buyers.distance.sum() <= 1.03 * dense.best_inertia(z.to_numpy(), 4)


def test_fitted_segment_profiles_include_only_known_customers(spark, tmp_path):
    entries = shops.make_clustered_interactions(size=6)
    cities = ["Cali", "Pasto", "Pasto", "", None]
    tables = {
        "purchases": shops.make_purchase_rows(entries + [(None, 3, 1)]),
        "customers": [
            (c, None, None, cities[c // 4 % 5], None) for c in [*range(20), 500]
        ],
    }
    profiles_df = clustering.fitted_segment_profiles(
        spark, shops.write_source_tables(tmp_path, tables)
    )
    spend = [
        sum(quantity for c, _, quantity in entries if c < 20 and c % 4 == segment)
        for segment in range(4)
    ]
    assert to_sorted_rows(profiles_df) == [
        (s, 5, spend[s] / 5, "Pasto", "", "Cali") for s in range(4)
    ]


def test_elbow_curve_approximates_independent_fits(spark, larger_dir):
    inertia_by_k = dict(to_sorted_rows(clustering.elbow_curve(spark, larger_dir)))
    z = dense.z_scores(larger_dir)
    assert list(inertia_by_k) == list(range(1, 11))
    assert (
        inertia_by_k[1]
        == pytest.approx(len(z) * z.any().sum())
        == max(inertia_by_k.values())
    )
    for k in (2, 5, 10):
        assert inertia_by_k[k] == pytest.approx(
            dense.best_inertia(z.to_numpy(), k), rel=0.03
        )


@pytest.mark.parametrize("iterations", [1, 300])
def test_refine_matches_dense_lloyd_kmeans(odd, odd_dir, odd_features, iterations):
    z = dense.z_scores(odd_dir)
    centroids = z.groupby(read_segment_labels(odd_dir, z.index)).mean()
    labels, distances = dense.run_lloyd_kmeans(
        z.to_numpy(), centroids.to_numpy(), iterations
    )
    model = SegmentModel.from_labels(odd_features, odd.segment_labels)
    config = replace(FULL_CONVERGENCE_CONFIG, max_iterations=iterations)
    refined = collect_by_customer(model.refine(odd_features, config))
    assert list(refined.segment) == list(centroids.index[labels])
    np.testing.assert_allclose(refined.distance, distances, atol=1e-8)


def test_refine_segments_returns_stored_and_refined_labels(spark, sample_dir):
    z = dense.z_scores(sample_dir)
    refined = collect_by_customer(clustering.refine_segments(spark, sample_dir))
    stored_labels = read_segment_labels(sample_dir, z.index)
    centroids = z.groupby(stored_labels).mean()
    labels, _ = dense.run_lloyd_kmeans(z.to_numpy(), centroids.to_numpy())
    np.testing.assert_array_equal(refined.previous_segment, stored_labels)
    assert list(refined.segment) == list(centroids.index[labels])


def test_identical_centroids_resolve_to_lowest_segment_id(spark):
    features = build_features(spark, [(1, 1), (2, 1), (3, 2)])
    labels_df = shops.create_source_df(
        spark, "segment_labels", [(1, 8), (2, 3), (3, 5)]
    )
    refined_df = SegmentModel.from_labels(features, labels_df).refine(features)
    assert to_sorted_rows(refined_df) == [(1, 3, 0), (2, 3, 0), (3, 5, 0)]


def test_refine_returns_nulls_without_labelled_buyers(spark):
    features = build_features(spark, [(1, 1), (2, 2)])
    labels_df = shops.create_source_df(spark, "segment_labels", [(1, None), (9, 3)])
    refined_df = SegmentModel.from_labels(features, labels_df).refine(features)
    assert to_sorted_rows(refined_df) == [(1, None, None), (2, None, None)]


def test_silhouette_scores_match_pairwise_reference(odd, odd_dir, odd_features):
    z = dense.z_scores(odd_dir)
    labels = read_segment_labels(odd_dir, z.index)
    points, labels = z.to_numpy()[~np.isnan(labels)], labels[~np.isnan(labels)]
    scores = np.zeros(len(points))
    for i, distances in enumerate(dense.squared_distances(points, points)):
        if (peer_count := (labels == labels[i]).sum() - 1) > 0:
            intra_cluster = distances[labels == labels[i]].sum() / peer_count
            inter_cluster = min(
                distances[labels == other].mean() for other in set(labels) - {labels[i]}
            )
            scores[i] = (inter_cluster - intra_cluster) / max(
                intra_cluster, inter_cluster
            )
    actual = dict(
        to_sorted_rows(
            compute_silhouette_scores(odd_features, odd.segment_labels),
            "segment",
            "silhouette",
        )
    )
    assert actual == pytest.approx(
        {segment: scores[labels == segment].mean() for segment in set(labels)}
    )


@pytest.mark.parametrize("folder", ["odd_dir", "larger_dir", "wide_dir"])
def test_pca_projection_matches_dense_decomposition(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = collect_by_customer(clustering.pca_projection(spark, data_dir))
    z = dense.z_scores(data_dir)
    np.testing.assert_allclose(
        actual[["pc1", "pc2"]], dense.project_pca(z.to_numpy()), atol=1e-6
    )
    np.testing.assert_array_equal(
        actual.segment, read_segment_labels(data_dir, z.index)
    )


def test_eigensolver_raises_when_not_converged(planted, monkeypatch):
    monkeypatch.setattr(projection, "BLOCK_AXES", 4)
    scaler = planted.scaler
    args = (
        planted.vectors,
        scaler.products,
        scaler.factors,
        np.zeros_like(scaler.mean),
        2,
    )
    with pytest.raises(projection.NotConvergedError):
        projection.compute_top_eigenvectors(*args, max_passes=2)


def test_fitted_segment_map_matches_pca_and_fitted_labels(spark, odd_dir):
    actual = collect_by_customer(clustering.fitted_segment_map(spark, odd_dir))
    fitted = collect_by_customer(
        clustering.segment_customers(spark, odd_dir).where("is_buyer")
    )
    expected_coords = dense.project_pca(dense.z_scores(odd_dir).to_numpy())
    np.testing.assert_allclose(actual[["pc1", "pc2"]], expected_coords, atol=1e-6)
    assert actual.segment.equals(fitted.segment)


def test_pca_zeroes_components_without_variance_and_breaks_sign_ties_by_lowest_product_id(
    spark,
):
    projected_df = projection.project_onto_principal_components(
        build_features(spark, [(1, 4), (2, 9)])
    )
    assert to_sorted_rows(projected_df) == [
        (1, pytest.approx(2**0.5), 0),
        (2, pytest.approx(-(2**0.5)), 0),
    ]
    assert to_sorted_rows(
        projection.project_onto_principal_components(build_features(spark, [(1, 4)]))
    ) == [(1, 0, 0)]


def test_drift_counts_segment_transitions(spark):
    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    entries = shops.make_clustered_interactions(size=10)
    # In March, customers 0 and 3 swap purchase patterns, and a new customer replaces customer 5.
    id_mapping = {0: 3, 3: 0, 5: 99}
    march_entries = [
        (id_mapping.get(customer_id, customer_id), *rest)
        for customer_id, *rest in entries
    ]
    incomplete_rows = shops.make_purchase_rows(
        [(None, 1), (7, None)], march
    ) + shops.make_purchase_rows([(7, 1)], None)
    rows = (
        shops.make_purchase_rows(entries, january)
        + shops.make_purchase_rows(march_entries, date(2025, 3, 31))
        + incomplete_rows
    )

    drift_df = drift.compute_segment_drift(
        shops.create_source_df(spark, "purchases", rows)
    )
    assert set(to_sorted_rows(drift_df, "previous_month", "month_start")) == {
        (january, march)
    }
    assert to_sorted_rows(
        drift_df, "from_segment", "to_segment", "movement", "buyer_count"
    ) == [
        (0, 0, "stayed", 9),
        (0, 3, "moved", 1),
        (1, 1, "stayed", 9),
        (1, None, "lapsed", 1),
        (2, 2, "stayed", 10),
        (3, 0, "moved", 1),
        (3, 3, "stayed", 9),
        (None, 1, "arrived", 1),
    ]


def test_appending_month_leaves_earlier_drift_unchanged(odd):
    days = to_sorted_rows(odd.purchases.dropna(), "purchase_date")
    months = sorted({day.replace(day=1) for (day,) in days})
    earlier, later = (
        to_sorted_rows(
            drift.compute_segment_drift(
                odd.purchases.where(f"trunc(purchase_date, 'MM') <= '{cutoff}'")
            )
        )
        for cutoff in months[1:3]
    )
    assert earlier and earlier == later[: len(earlier)] != later


def test_drift_treats_mistyped_year_as_separate_month(spark):
    rows = shops.make_purchase_rows(
        [(1, 1)], date(25, 1, 9)
    ) + shops.make_purchase_rows([(1, 1), (2, 2)])
    drift_df = drift.compute_segment_drift(
        shops.create_source_df(spark, "purchases", rows)
    )
    months = date(2025, 1, 1), date(25, 1, 1)
    assert to_sorted_rows(drift_df) == [
        (*months, 0, 0, "stayed", 1),
        (*months, None, 1, "arrived", 1),
    ]


def test_unmatched_segments_get_unused_ids():
    transition_counts = {(2, 0): 9, (2, 1): 5, (0, None): 4, (None, 2): 3}
    assert drift.match_segments(transition_counts, 3) == {0: 2, 1: 0, 2: 1}
