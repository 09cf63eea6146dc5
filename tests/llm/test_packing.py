"""Test tokenization against the reference tokenizer and packing against a naive best-fit."""

import random
import zlib
from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpora
from tillwise.llm import packing, queries
from tillwise.llm.byte_pairs import Encoder
from tillwise.llm.texts import Texts
from tillwise.llm.vocabularies import read_vocabulary

FRAGMENTS = [*" \n\t\r\x1c\x85  　.,'|<é東1", " ", "s", "ll", "The", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = read_vocabulary(None, request.param)
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json.decode())


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_vocabulary(None, "byte_bpe_50k.json").decode())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, bounds = encoder.encode(Texts.of(pa.array(texts)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_place_selects_best_fit_open_bin(lengths, max_open_bins):
    bins, free, used = packing.OpenBins(20, max_open_bins), [], defaultdict(int)
    for length in lengths:
        remaining = min(
            (remaining for remaining in free if remaining >= length), default=20
        )
        if remaining < 20 or len(free) == max_open_bins:
            free.remove(remaining if remaining < 20 else min(free))
        free += [remaining - length] * (remaining > length)
        bin_id, offset = bins.place(length)
        assert offset == 20 - remaining == used[bin_id]
        used[bin_id] += length


def test_place_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 20 tokens"):
        packing.OpenBins(20, 1).place(21)


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rng = random.Random(1)
    texts = [
        corpora.generate_text(rng, count) for count in (*range(60), 40_000)
    ] + corpora.EDGE_CASE_TEXTS
    corpus = corpora.assign_doc_ids(
        texts + [" a" * count for count in (126, 127, 128, 255)]
    )
    docs_df = corpora.with_clashing_columns(corpora.create_documents_df(spark, corpus))
    packed_df = packing.pack(
        packing.tokenize_and_chunk(docs_df, capacity=128), 3, capacity=128, open_bins=4
    )
    sequences = corpora.collect_by_id(
        packing.assemble_sequences(packed_df), "sequence_id"
    )
    restored = defaultdict(list)
    for chunk in corpora.collect_records(packed_df.orderBy("piece")):
        ids = np.frombuffer(sequences[chunk["sequence_id"]]["ids"], "<u4").tolist()
        assert len(ids) <= 128 and chunk["start"] == len(restored[chunk["doc_id"]])
        assert chunk["length"] == 128 or chunk["piece"] == 0
        restored[chunk["doc_id"]] += ids[chunk["offset"] :][: chunk["length"]]
    assert restored == {doc_id: ids_of(text) for doc_id, text in corpus.items()}


def test_packing_is_independent_of_partitioning_and_batch_size(spark, configure):
    rng = random.Random(2)
    rows = [
        (doc_id, corpora.generate_text(rng, rng.randrange(900))) for doc_id in range(60)
    ]
    rows += [(7, "again"), (7, "again"), (None, "nameless"), (None, None)]
    single_partition = packing.pack_documents(
        corpora.create_documents_df(spark, rows, 1)
    ).collect()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    multi_partition = packing.pack_documents(
        corpora.create_documents_df(spark, rows, 3)
    ).collect()
    assert sorted(single_partition, key=str) == sorted(multi_partition, key=str)
    assert sum(row.piece == 0 for row in single_partition) == len(rows)


def test_handles_empty_input(spark):
    assert packing.pack_documents(corpora.create_documents_df(spark, [])).count() == 0


def test_query_produces_near_optimal_packing(spark, sample_dir, sample_corpus, ids_of):
    ids = {i: ids_of(text) for i, text in sample_corpus.items()}
    used = defaultdict(int)
    for chunk in (
        queries.best_fit_packing(spark, sample_dir).orderBy("offset").collect()
    ):
        chunk_tokens = np.array(ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        assert (chunk.ids_crc32, chunk.offset) == (
            zlib.crc32(chunk_tokens),
            used[chunk.sequence_id],
        )
        used[chunk.sequence_id] += chunk.length
    total_tokens = sum(map(len, ids.values()))
    assert sum(used.values()) == total_tokens and max(used.values()) <= 2048
    assert len(used) <= ceil(total_tokens / 2048) + 1
