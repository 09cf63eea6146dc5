"""Tests for embedding deduplication against exact pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.brute_force import find_connected_components
from tillwise.llm import embeddings, queries
from tillwise.llm.quantiser import ProbeSelector, Quantiser, l2_normalize

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def create_embeddings_df(spark, ids, vectors):
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    return spark.createDataFrame(
        pa.table(columns, ["vec_id", "embedding"])
    ).repartition(3)


def vectors_at_cosine(rng, vectors, cosines):
    """Generate a random vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def exact_adjacency_matrix(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def search(spark, vectors, **options):
    result = embeddings.near_duplicates(
        create_embeddings_df(spark, range(len(vectors)), list(vectors)), **options
    )
    return result.select(RESULT_COLUMNS).toArrow().sort_by("vec_id").to_pandas()


def test_finds_all_pairs_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((2000, 64))).astype(float)
    vectors = np.vstack(
        [
            base_vectors,
            vectors_at_cosine(
                rng, base_vectors, rng.uniform(0.895, 0.91, len(base_vectors))
            ),
        ]
    )
    vectors *= rng.uniform(0.1, 10, (len(vectors), 1))
    result = search(spark, vectors, sample_values=64 * 1000)
    adjacency = exact_adjacency_matrix(vectors)
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert result.n_links.sum() == adjacency.sum() > 2100


def loose_group(rng):
    """Generate vectors, a third of which have cosine similarity 0.96 to one centre.

    These match each other but are too spread out to be treated as a dense cluster.
    """
    base_vectors = l2_normalize(rng.standard_normal((13_334, 64))).astype(float)
    return np.vstack(
        [
            base_vectors,
            vectors_at_cosine(rng, base_vectors[[0] * 6666], np.full(6666, 0.96)),
        ]
    )


def anisotropic(rng):
    return rng.standard_normal((6000, 64)) * 0.8 ** np.arange(64)


@pytest.mark.parametrize("draw", [loose_group, anisotropic])
def test_finds_all_pairs_in_skewed_data(spark, draw):
    vectors = draw(np.random.default_rng(5))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = np.hstack(
        [
            (batch @ normalized.T >= 0.9).sum(axis=1) - 1
            for batch in np.split(normalized, 20)
        ]
    )
    actual = search(spark, vectors).n_links
    assert int(actual.sum()) == int(expected.sum())
    assert actual.tolist() == expected.tolist()


def test_counts_edges_once_when_dense_clusters_and_duplicates_span_tiles(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((100, 10))).astype(float)
    cluster = vectors_at_cosine(rng, base_vectors[[0] * 200], rng.uniform(0.85, 1, 200))
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, cluster[[0] * 150], base_vectors[[5, 5]]])
    )
    result = search(spark, vectors, block_values=12 * 25)
    adjacency = exact_adjacency_matrix(vectors)
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert result.n_links.sum() == adjacency.sum()
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert list(result.component_id) == list(components.values())
    assert list(result.kept) == list(result.vec_id == result.component_id)


def test_skips_pairwise_comparisons_within_large_dense_cluster(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.standard_normal((2000, 64))).astype(float)
    cosines = np.append(rng.uniform(0.98, 1, 1000), [0.9, 0.91, 0.95])
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, vectors_at_cosine(rng, base_vectors[[0] * 1003], cosines)]
        )
    )
    edge_count = spark.sparkContext.accumulator(0)
    original_unite = embeddings._unite

    def counting_unite(components, src, dst):
        edge_count.add(len(src))
        original_unite(components, src, dst)

    monkeypatch.setattr(embeddings, "_unite", counting_unite)
    assert (
        list(search(spark, vectors).n_links)
        == exact_adjacency_matrix(vectors).sum(axis=1).tolist()
    )
    assert 0 < edge_count.value <= 3 * 1004


def test_approximate_cosines_are_within_stored_error_bound():
    vectors = l2_normalize(np.random.default_rng(3).standard_normal((600, 16)))
    quantiser = Quantiser.fit(vectors, len(vectors))
    assignments, codes, errors = quantiser.encode(vectors)
    mask = assignments == 0
    diffs = (
        quantiser.approximate_cosines(0, codes[mask], vectors)
        - vectors[mask] @ vectors.T
    )
    assert (np.abs(diffs) <= errors[mask, None] + 1e-5).all()
    assert errors.mean() < 0.5


@pytest.mark.parametrize("threshold", [0.7, 0.9, 0.99])
@pytest.mark.parametrize("width", [4, 16])
def test_probes_cover_all_neighbours_and_prune_most_lists_for_clustered_vectors(
    threshold, width
):
    rng = np.random.default_rng(6)
    centroids = l2_normalize(rng.standard_normal((20, width))).astype(float)
    sampled_centroids = centroids[rng.integers(20, size=2000)]
    vectors = l2_normalize(
        vectors_at_cosine(rng, sampled_centroids, rng.uniform(0.9, 1, 2000))
    )
    quantiser = Quantiser.fit(vectors[:400], len(vectors))
    assignments = quantiser.encode(vectors)[0]
    list_ids = np.arange(len(quantiser.centres))
    radii = np.full(len(list_ids), -1.0)
    np.maximum.at(
        radii,
        assignments,
        np.linalg.norm(vectors - quantiser.centres[assignments], axis=1),
    )
    probe_mask = ProbeSelector(quantiser.centres, radii, threshold).needed(
        vectors, assignments, list_ids
    )
    src, dst = np.nonzero(
        (vectors @ vectors.T >= threshold) & (assignments[:, None] <= assignments)
    )
    assert probe_mask[src, assignments[dst]].all()
    assert 1 < probe_mask.sum(axis=1).mean() < len(list_ids) / 4


def test_handles_edge_case_vectors_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, np.nan],
        [np.inf, 1],
        [1, -np.inf],
    ] * 2
    similar_rows = [(20, [1, 0, 0]), (20, [1, 0, 0]), (21, [1e300]), (22, [1e-300, 0])]
    rows = [
        *enumerate(invalid_vectors),
        *similar_rows,
        (23, [-1, 0]),
        (None, [1, 0, 0]),
    ]
    result = embeddings.near_duplicates(
        corpora.with_clashing_columns(create_embeddings_df(spark, *zip(*rows)))
    )
    assert result.select(*RESULT_COLUMNS).orderBy("vec_id").collect() == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        *[(vec_id, 2, 20, vec_id == 20) for vec_id, _ in similar_rows],
        (23, 0, 23, True),
    ]


def test_handles_empty_input_and_single_vector(spark):
    assert embeddings.near_duplicates(create_embeddings_df(spark, [], [])).count() == 0
    assert search(spark, np.ones((1, 1))).values.tolist() == [[0, 0, 0, True]]


def test_query_matches_brute_force(spark, sample_dir):
    table = (
        queries.read_table(spark, sample_dir, "embeddings").toArrow().sort_by("vec_id")
    )
    adjacency = exact_adjacency_matrix(np.array(table["embedding"].to_pylist()))
    result = queries.embedding_dedup(spark, sample_dir).toArrow().sort_by("vec_id")
    assert result.column_names == RESULT_COLUMNS
    assert result["n_links"].to_pylist() == adjacency.sum(axis=1).tolist()
