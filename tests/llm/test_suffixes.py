"""Test the run-length index and suffix-array deduplication against brute-force references."""

import random
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.brute_force import remove_repeated_bytes
from tillwise.llm import queries, suffixes
from tillwise.llm.run_index import RunIndex, first_occurrences
from tillwise.llm.texts import Texts

REPETITIVE_PHRASES = st.lists(
    st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=8
)


def create_texts(phrases: list[bytes]) -> Texts:
    return Texts.of(pa.array(phrases, pa.binary()))


def assert_equals_brute_force(spark, corpus, width, **options):
    actual = corpora.collect_by_id(
        suffixes.remove_repeats(
            corpora.create_documents_df(spark, corpus), width, **options
        )
    )
    assert {
        doc_id: (
            [tuple(span.values()) for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for doc_id, row in actual.items()
    } == remove_repeated_bytes(corpus, width)


@given(REPETITIVE_PHRASES)
@settings(deadline=None)
def test_matching_statistics_agree_with_sorted_suffixes(phrases):
    sorted_suffixes = sorted(
        (text[i:], n) for n, text in enumerate(phrases) for i in range(len(text) + 1)
    )
    for length, phrase_ids, ranks, lcp_lengths in RunIndex(
        create_texts(phrases)
    ).matching_statistics():
        for phrase_id, rank, lcp_length in zip(phrase_ids, ranks, lcp_lengths):
            assert sorted_suffixes[rank] == (phrases[phrase_id][-length:], phrase_id)
            assert lcp_length == len(
                commonprefix([sorted_suffixes[rank][0], sorted_suffixes[rank - 1][0]])
            )


def test_repetitive_text_has_few_runs():
    text = corpora.generate_text(random.Random(0), 40).encode()
    assert RunIndex(create_texts([text * 50])).run_count <= len(text) + 2


@given(REPETITIVE_PHRASES, st.integers(1, 6))
@settings(deadline=None)
def test_first_occurrences(phrases, width):
    first_offsets, offset = {}, 0
    for text in phrases:
        for start in range(len(text) - width + 1):
            first_offsets.setdefault(text[start : start + width], offset + start)
        offset += len(text)
    assert first_occurrences(create_texts(phrases), width).tolist() == sorted(
        first_offsets.values()
    )


@given(REPETITIVE_PHRASES, st.integers(1, 5))
@settings(deadline=None)
def test_phrases_cover_each_window_once_and_equal_windows_share_anchor(
    phrases, num_candidates
):
    texts = create_texts(phrases)
    anchors = {}
    starts = []
    data = texts.data.tobytes()
    for _, first, count, anchor, periodic in zip(
        *suffixes.split_into_phrases(texts, 7, num_candidates)
    ):
        windows = {data[start : start + 7] for start in range(first, first + count)}
        starts += range(first, first + count)
        assert count <= num_candidates and (periodic or len(windows) == count)
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
    assert starts == [
        s for a, b in zip(texts.bounds, texts.bounds[1:]) for s in range(a, b - 6)
    ]


def test_deduplicates_copies_passages_and_long_texts(spark):
    rng = random.Random(1)
    base = corpora.generate_text(rng, 300)
    long_text = corpora.generate_text(rng, 170_000)
    ascii_only = base.encode("ascii", "ignore").decode()
    texts = [
        base,
        base,
        long_text,
        long_text[70_000:150_000],
        base + base,
        *corpora.EDGE_CASE_TEXTS * 2,
    ]
    texts += [corpora.replace_random_words(rng, base, edits) for edits in (1, 5, 30)]
    texts += [
        f"{n}{ascii_only[5 * size :][:size]}{n}"
        for size in (99, 100, 101)
        for n in (1, 2)
    ]
    assert_equals_brute_force(spark, corpora.assign_doc_ids(texts), 100)


def test_handles_oversized_shard_from_shared_boilerplate(spark, as_on_a_cluster):
    rng = random.Random(2)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(14)))

    texts = [
        f"{generate_noise()}a footer of all pages{generate_noise()}" for _ in range(150)
    ]
    assert_equals_brute_force(spark, corpora.assign_doc_ids(texts), 24, shard_bytes=400)


def test_kept_text_respects_utf8_character_boundaries(spark):
    corpus = {1: "é" + "0123456789" + "é", 2: "©" + "0123456789" + "è"}
    second_doc = corpora.collect_by_id(
        suffixes.remove_repeats(corpora.create_documents_df(spark, corpus), 10)
    )[2]
    assert (second_doc["kept_bytes"], second_doc["kept_text"]) == (b"\xc2\xa8", "©è")


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = corpora.generate_text(random.Random(3), 40)
    rows = [(1, text), (1, text), (None, text), (2, text), (2, text), (2, "short")]
    deduplicated_df = suffixes.remove_repeats(
        corpora.with_clashing_columns(corpora.create_documents_df(spark, rows))
    )
    actual = [
        (row["doc_id"], row["kept_text"], row["edges"])
        for row in corpora.collect_records(deduplicated_df)
    ]
    expected = [(1, text), (1, text), (2, ""), (2, ""), (2, ""), (None, text)]
    assert sorted(actual, key=str) == [(*row, "mine") for row in expected]


def test_handles_empty_input_and_rejects_invalid_width(spark):
    assert suffixes.remove_repeats(corpora.create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="width"):
        suffixes.remove_repeats(corpora.create_documents_df(spark, []), 1)


def test_query_returns_counts_and_hash_of_deduplicated_text(
    spark, sample_dir, sample_corpus
):
    expected = []
    for doc_id, (spans, kept_bytes) in remove_repeated_bytes(
        sample_corpus, 100
    ).items():
        byte_count = len(sample_corpus[doc_id].encode())
        expected.append(
            (
                doc_id,
                byte_count,
                byte_count - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(queries.suffix_dedup(spark, sample_dir).collect()) == expected
