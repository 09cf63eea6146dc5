"""Tests for MinHash deduplication against exact pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.brute_force import find_connected_components, get_shingles, similar_pairs
from tillwise.llm import linking, minhash, queries
from tillwise.llm.arrays import matrix_from_lists


def expected_rows(corpus, threshold) -> list[tuple]:
    components = find_connected_components(corpus, similar_pairs(corpus, threshold))
    return sorted(
        (i, len(get_shingles(corpus[i])), components[i], components[i] == i)
        for i in corpus
    )


def assert_equals_brute_force(spark, corpus, threshold, **options):
    result = minhash.near_duplicates(
        corpora.create_documents_df(spark, corpus), threshold, **options
    )
    rows = result.select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(rows) == expected_rows(corpus, threshold)


@pytest.mark.parametrize("edits", [2, 20, 2000])
def test_b_bit_minhash_estimate_is_unbiased(edits):
    rng, errors = random.Random(edits), []
    for _ in range(60):
        original = corpora.generate_text(rng, 200)
        edited = corpora.replace_random_words(rng, original, edits)
        signatures = matrix_from_lists(
            minhash.sketch(pa.array([original, edited]))["signature"]
        )
        a = get_shingles(original)
        b = get_shingles(edited)
        estimate = minhash.estimate_similarity(signatures[0], signatures[1:])[0]
        errors.append(estimate - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    rng = random.Random(1)
    long_text = corpora.generate_text(rng, 170_000)
    texts = [
        long_text,
        corpora.replace_random_words(rng, long_text, 500),
        *corpora.EDGE_CASE_TEXTS * 2,
    ]
    for overlap in (84, 85, 86) * 5:
        words = corpora.generate_text(rng, 104).split()
        texts += [" ".join(words), "\n".join(words[: overlap + 4]).title()]
    chain_words = corpora.generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 7)]
    assert_equals_brute_force(spark, corpora.assign_doc_ids(texts), Fraction(85, 100))


def test_groups_exceeding_block_size_match_brute_force(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng = random.Random(2)
    tight_cluster_text = corpora.generate_text(rng, 150)
    loose_cluster_text = corpora.generate_text(rng, 100)
    texts = [
        corpora.replace_random_words(
            rng, tight_cluster_text, rng.choice([0, 1, 1, 3, 4])
        )
        for _ in range(120)
    ]
    texts += [
        corpora.replace_random_words(rng, loose_cluster_text, 2) for _ in range(100)
    ]
    assert_equals_brute_force(
        spark, corpora.assign_doc_ids(texts), Fraction(4, 5), block_documents=30
    )


def test_comparison_count_is_linear_for_fully_connected_group(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(tile):
        def match_all(row, candidates):
            comparisons.add(len(candidates))
            return candidates

        return match_all

    members = spark.range(3000).selectExpr("7L AS group", "id", "1 AS weight")
    edges = linking.link_within_groups(members, make_matcher, block_weight=100)
    assert (
        linking.connected_components(edges).filter("component_id = 0").count() == 2999
    )
    assert comparisons.value < 2 * 3000


def test_each_long_chain_forms_one_connected_component(spark):
    ids = random.Random(3).sample(range(-500, 500), 120)
    chains = ids[:100], ids[100:118], ids[118:]
    edges = [sorted(edge) for chain in chains for edge in pairwise(chain)]
    result = linking.connected_components(
        spark.createDataFrame(edges, "lowest long, id long")
    )
    assert sorted(result.collect()) == sorted(
        (i, min(c)) for c in chains for i in c if i != min(c)
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = corpora.generate_text(random.Random(4), 100)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs = corpora.with_clashing_columns(corpora.create_documents_df(spark, rows))
    deduplicated = minhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    result = [
        (row["doc_id"], row["kept"]) for row in corpora.collect_records(deduplicated)
    ]
    assert sorted(result, key=str) == [(doc_id, "mine") for doc_id in (1, 3, 4, None)]


def test_handles_empty_input(spark):
    assert minhash.near_duplicates(corpora.create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir, sample_corpus):
    result = queries.minhash_dedup(spark, sample_dir).collect()
    assert sorted(result) == expected_rows(sample_corpus, Fraction(85, 100))
