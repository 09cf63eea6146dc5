"""Test substring deduplication against a brute-force set of all word n-grams."""

import random
from hashlib import sha256

import pytest

from tests.llm import corpora
from tests.llm.brute_force import remove_repeated_words, split_words
from tillwise.llm import queries, substrings


def assert_equals_brute_force(spark, corpus, width):
    actual = corpora.collect_by_id(
        substrings.remove_repeats(corpora.create_documents_df(spark, corpus), width)
    )
    words = {doc_id: split_words(text) for doc_id, text in corpus.items()}
    for doc_id, kept_words in remove_repeated_words(corpus, width).items():
        row = actual[doc_id]
        assert split_words(row["kept_text"]) == kept_words
        assert (
            row["n_words"] == len(words[doc_id]) == len(kept_words) + row["n_removed"]
        )
        for start, length, source_id, source_start in map(dict.values, row["repeats"]):
            assert source_id < doc_id and length >= width
            assert (
                words[doc_id][start:][:length]
                == words[source_id][source_start:][:length]
            )


def test_deduplicates_passages_at_every_offset_copies_and_long_texts(spark):
    rng = random.Random(1)
    source_words = split_words(corpora.generate_text(rng, 900))
    long_text = corpora.generate_text(rng, 170_000)
    texts = [long_text, long_text[5000:90_000], *corpora.EDGE_CASE_TEXTS * 2]
    for offset in range(21):
        passage = "\t ".join(source_words[29 * offset :][: 12 + offset // 7])
        texts.append(f"{corpora.generate_text(rng, offset)} {passage}")
    assert_equals_brute_force(
        spark, {-(2**50): " ".join(source_words)} | corpora.assign_doc_ids(texts), 13
    )


def test_deduplicates_frequent_passage_and_many_exact_duplicates(spark):
    rng = random.Random(2)
    passage = corpora.generate_text(rng, 20)
    duplicate_text = corpora.generate_text(rng, 30)
    texts = [
        f"{corpora.generate_text(rng, n % 9)} {corpora.replace_random_words(rng, passage, 1)}"
        for n in range(200)
    ]
    assert_equals_brute_force(
        spark, corpora.assign_doc_ids(texts + [duplicate_text] * 100), 13
    )


@pytest.mark.parametrize("width", [1, 8])
def test_deduplicates_texts_with_two_word_vocabulary(spark, as_on_a_cluster, width):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(40)]
    assert_equals_brute_force(spark, corpora.assign_doc_ids(texts), width)


def test_reports_maximal_repeats_and_preserves_whitespace_on_edge_case_rows(spark):
    passage = " ".join(map(str, range(20)))
    first = f"a b c {passage} d"
    second = f"x\n\ny {passage}  z"
    rows = [(1, first), (1, first), (None, first), (2, second), (2, second), (2, None)]
    docs_df = corpora.with_clashing_columns(corpora.create_documents_df(spark, rows))
    actual = corpora.collect_records(substrings.remove_repeats(docs_df))
    expected = [(1, first), (1, first), (2, ""), *[(2, "x\n\ny z")] * 2, (None, first)]
    assert (
        sorted(((row["doc_id"], row["kept_text"]) for row in actual), key=str)
        == expected
    )
    expected_repeat = {"start": 2, "length": 20, "source_id": 1, "source_start": 3}
    assert all(
        row["repeats"] == [expected_repeat] * (row["doc_id"] == 2) for row in actual
    )
    assert {row["hash"] for row in actual} == {"mine"}


def test_handles_empty_input(spark):
    assert (
        substrings.remove_repeats(corpora.create_documents_df(spark, [])).count() == 0
    )


def test_query_returns_counts_and_hash_of_deduplicated_text(
    spark, sample_corpus, tmp_path
):
    corpus = sample_corpus | corpora.assign_doc_ids(corpora.EDGE_CASE_TEXTS)
    corpora.create_documents_df(spark, corpus).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, kept_words in remove_repeated_words(corpus, 13).items():
        word_count = len(split_words(corpus[doc_id]))
        digest = sha256(" ".join(kept_words).encode()).hexdigest()
        expected.append((doc_id, word_count, word_count - len(kept_words), digest))
    assert sorted(queries.substring_dedup(spark, str(tmp_path)).collect()) == expected
