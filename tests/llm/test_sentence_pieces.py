"""Test segmentation sampling against exhaustive enumeration, and lossless round trips."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm import corpora
from tillwise.llm import queries, sentence_pieces
from tillwise.llm.lattice import PieceVocabulary
from tillwise.llm.texts import Texts
from tillwise.llm.vocabularies import read_vocabulary


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return read_vocabulary(None, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(model_file) -> PieceVocabulary:
    return PieceVocabulary.of(model_file)


def segmentations(data: bytes, piece_to_id: dict[bytes, int]) -> list[tuple[int, ...]]:
    if not data:
        return [()]
    prefix_lengths = [
        size for size in range(1, len(data) + 1) if data[:size] in piece_to_id
    ]
    return [
        (piece_to_id[data[:n]], *rest)
        for n in prefix_lengths
        for rest in segmentations(data[n:], piece_to_id)
    ]


@pytest.mark.parametrize("text, alpha", [("then", 0), ("where", 0.1), ("été a", 0.15)])
def test_sampled_segmentations_match_exact_distribution(pieces, text, alpha):
    piece_bytes = pieces.spellings.to_list()
    piece_to_id = {
        piece_bytes[piece_id]: piece_id
        for piece_id in pieces.piece_at.tolist()
        if piece_id >= 0
    }
    candidates = segmentations(f" {text}".encode(), piece_to_id)
    weights = np.exp(
        [alpha * pieces.scores[list(candidate)].sum() for candidate in candidates]
    )
    expected = 40_000 * weights / weights.sum()

    texts = Texts.of(pa.array([text] * 40_000))
    keys = np.random.default_rng(1).integers(2**63, size=40_000)
    observed = Counter(
        map(tuple, sentence_pieces.sample_ids(pieces, texts, keys, alpha).to_pylist())
    )
    assert len(observed) > 5 and set(observed) <= set(candidates)
    assert (
        np.abs([observed[candidate] for candidate in candidates] - expected)
        < 5 * np.sqrt(expected) + 1
    ).all()


@given(texts=st.lists(st.text() | st.text(" ▁aé\n"), min_size=1, max_size=4))
@settings(deadline=None)
def test_round_trip_is_lossless(pieces, texts):
    ids = sentence_pieces.sample_ids(
        pieces, Texts.of(pa.array(texts)), np.arange(len(texts)), 0.1
    )
    assert sentence_pieces.decode_ids(pieces, ids).to_list() == [
        text.encode() for text in texts
    ]


def test_spark_encoding_round_trips_and_depends_only_on_seed_key_and_text(
    spark, configure
):
    rng = random.Random(2)
    text = corpora.generate_text(rng, 300)
    corpus = {None: text} | dict(
        enumerate([text, text, *corpora.EDGE_CASE_TEXTS, text * 900])
    )
    baseline = corpora.collect_by_id(
        sentence_pieces.encode(corpora.create_documents_df(spark, corpus, 1))
    )
    assert baseline[0]["ids"] != baseline[1]["ids"]
    reseeded_df = sentence_pieces.encode(
        corpora.create_documents_df(spark, {0: text}, 1), seed=1
    )
    assert reseeded_df.first().ids != baseline[0]["ids"]

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    duplicated_df = corpora.with_clashing_columns(
        corpora.create_documents_df(spark, [*corpus.items()] * 2)
    )
    decoded = corpora.collect_records(
        sentence_pieces.decode(sentence_pieces.encode(duplicated_df))
    )
    assert len(decoded) == 2 * len(corpus)
    for row in decoded:
        assert row["ids"] == baseline[row["doc_id"]]["ids"]
        assert row["lossless"] and row["text"] == (corpus[row["doc_id"]] or "")


def test_decode_handles_null_control_and_invalid_ids(spark, pieces):
    lead_byte_id = int(pieces.byte_pieces[0xC3])
    id_lists = [None, [], [1, None, -5, 10**6, 2], [lead_byte_id]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>")
    actual = corpora.collect_by_id(sentence_pieces.decode(df.coalesce(1)))
    assert [actual[doc_id]["text"] for doc_id in range(4)] == ["", "", "", "�"]


def test_handles_empty_input(spark):
    assert (
        sentence_pieces.decode(
            sentence_pieces.encode(corpora.create_documents_df(spark, []))
        ).count()
        == 0
    )


def test_query_output_decodes_with_sentencepiece(
    spark, sample_dir, sample_corpus, model_file
):
    model = SentencePieceProcessor(model_proto=model_file)
    actual = corpora.collect_by_id(queries.sampled_pieces(spark, sample_dir))
    assert {
        doc_id: model.decode(row["ids"]) for doc_id, row in actual.items()
    } == sample_corpus
