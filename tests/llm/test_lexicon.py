"""Tests for learning a lexicon from labels. The documents and toxic words are synthetic."""

import random

import pytest

from tests.llm import corpora
from tillwise.llm import queries
from tillwise.llm.lexicon import find_discriminative_words
from tillwise.llm.weak_labels import INSULTS

TOXIC_WORDS = ["grawlix", "jarn", "nittlé", "quimp"]
TOXIC_IDS = range(0, 400, 10)


@pytest.fixture(scope="module")
def corpus() -> dict[int, str]:
    rng = random.Random(1)
    texts = {doc_id: corpora.generate_text(rng, 80) for doc_id in range(400)}
    for doc_id in TOXIC_IDS:
        first, second, third = rng.sample(TOXIC_WORDS, 3)
        texts[doc_id] += f" {first.capitalize()}, {second}\t{third}!"
    return texts


def create_labels_df(spark, doc_ids, *extra_rows):
    rows = [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id in doc_ids]
    return spark.createDataFrame([*rows, *extra_rows], "doc_id long, toxic int")


def test_finds_only_toxic_words_despite_duplicates_and_edge_cases(spark, corpus):
    rng = random.Random(2)
    base_text = f"{corpus[0]} {corpora.generate_text(rng, 200)} an innocent rarity"
    near_duplicates = [
        (1000 + i, corpora.replace_random_words(rng, base_text, 1)) for i in range(30)
    ]
    edge_cases = [
        *enumerate(
            [*corpora.EDGE_CASE_TEXTS, corpora.generate_text(rng, 170_000)], 2000
        )
    ]
    rows = [
        *corpus.items(),
        *near_duplicates,
        *edge_cases,
        *[near_duplicates[0], (None, base_text)] * 10,
    ]
    extra_labels = [(doc_id, 1) for doc_id, _ in near_duplicates] + [
        (None, 1),
        (1, None),
        (0, 0),
        (-5, 1),
    ]
    labels = create_labels_df(spark, [*corpus, *dict(edge_cases)], *extra_labels)
    tables = map(
        corpora.with_clashing_columns,
        (corpora.create_documents_df(spark, rows), labels),
    )
    assert sorted(find_discriminative_words(*tables)) == TOXIC_WORDS


def test_returns_no_words_with_insufficient_evidence(spark, corpus):
    docs = corpora.create_documents_df(spark, corpus)
    uncorrelated_labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in corpus]
    assert (
        find_discriminative_words(
            docs, create_labels_df(spark, [], *uncorrelated_labels)
        )
        == []
    )
    assert find_discriminative_words(docs, create_labels_df(spark, TOXIC_IDS)) == []
    assert (
        find_discriminative_words(
            docs, create_labels_df(spark, corpus), labelled_rows=5
        )
        == []
    )
    assert (
        find_discriminative_words(
            corpora.create_documents_df(spark, []), create_labels_df(spark, [])
        )
        == []
    )


def test_learned_lexicon_flags_unlabelled_documents(spark, corpus, tmp_path):
    docs = corpora.create_documents_df(spark, corpus)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.load_insult_lexicon(docs, str(tmp_path)) == INSULTS

    create_labels_df(spark, range(200)).write.parquet(f"{tmp_path}/labels.parquet")
    toxic_docs = queries.quality_classifier(spark, str(tmp_path)).filter("toxic")
    assert corpora.collect_by_id(toxic_docs).keys() == set(TOXIC_IDS)
