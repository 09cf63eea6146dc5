"""Reproducible SentencePiece subword sampling and lossless decoding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from tillwise.llm.arrays import lengths_to_offsets, from_lists, to_lists
from tillwise.llm.batches import (
    Batches,
    ColumnArrays,
    add_columns,
    map_batches,
    text_column,
    rebatch_by_text_size,
)
from tillwise.llm.lattice import Lattice, PieceVocabulary
from tillwise.llm.texts import Texts
from tillwise.llm.vocabularies import read_vocabulary

ALPHA = 0.5
_MODEL_NAME = "piece_bpe_32k.model"
_SLICE_BYTES = 3 << 19


def encode(
    docs: DataFrame, model_path: str | None = None, alpha: float = ALPHA, seed: int = 0
) -> DataFrame:
    """Tokenize each row, returning only `doc_id`, sampled `ids` and a `lossless` round-trip flag.

    At `alpha` 0 all segmentations are equally likely; larger values favour the most likely one.
    Sampling depends only on `seed`, `doc_id` and text, so it is deterministic across retries and
    repartitioning, and duplicate rows get identical ids. Use a different seed for each epoch.

    Texts are not normalised, and out-of-vocabulary characters fall back to byte pieces. A null or
    empty text yields no ids, and a null `doc_id` is treated like any other key.
    """
    vocab = PieceVocabulary.of(read_vocabulary(model_path, _MODEL_NAME))

    def encode_batches(batches: Batches) -> Iterator[ColumnArrays]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            texts = Texts.of(batch["text"])
            ids = sample_ids(vocab, texts, batch["key"].to_numpy(), alpha)
            lossless = pc.equal(decode_ids(vocab, ids).to_arrow(), texts.to_arrow())
            yield {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}

    doc_id = col("doc_id").cast("long")
    keyed_docs = docs.select(
        doc_id.alias("doc_id"),
        xxhash64(lit(seed), doc_id).alias("key"),
        text_column().alias("text"),
    )
    return map_batches(
        keyed_docs, "doc_id long, ids array<int>, lossless boolean", encode_batches
    )


def decode(rows: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add a `text` column decoded from each row's `ids`.

    Null lists and null, unknown or control ids produce no text. Byte pieces that are not valid
    UTF-8 become U+FFFD.
    """
    vocab = PieceVocabulary.of(read_vocabulary(model_path, _MODEL_NAME))

    def decode_batch(ids: pa.Array) -> ColumnArrays:
        return {"text": decode_ids(vocab, ids).to_arrow()}

    decoded = add_columns(rows, "text binary", decode_batch, "ids")
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def sample_ids(
    vocab: PieceVocabulary, texts: Texts, keys: np.ndarray, alpha: float
) -> pa.ListArray:
    """Sample one segmentation per text. Lattice filtering runs once per distinct word in a batch."""
    if not len(texts.data):
        return to_lists(np.zeros(0, np.int32), texts.bounds)
    if vocab.adds_blank:
        is_nonempty = texts.lengths > 0
        data = np.insert(texts.data, texts.bounds[:-1][is_nonempty], ord(" "))
        texts = Texts(data, lengths_to_offsets(texts.lengths + is_nonempty))
    word_offsets = vocab.cuts(texts)
    distinct_words, word_ids = Texts(texts.data, word_offsets).distinct()
    words_per_text = np.diff(np.searchsorted(word_offsets, texts.bounds))
    seeds = np.repeat(keys - texts.bounds[:-1], words_per_text) + word_offsets[:-1]
    sampled_ids = Lattice(vocab, distinct_words, alpha).sample(
        word_ids, word_offsets, seeds
    )
    positions = np.flatnonzero(sampled_ids >= 0)
    return to_lists(sampled_ids[positions], np.searchsorted(positions, texts.bounds))


def decode_ids(vocab: PieceVocabulary, id_lists: pa.Array) -> Texts:
    """Decode lists of token ids to bytes, stripping the leading space added during encoding."""
    ids, offsets = from_lists(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocab.spellings)))
    pieces = Texts.of(vocab.spellings.to_arrow().take(valid_ids))
    texts = Texts(pieces.data, pieces.bounds[offsets])
    if not vocab.adds_blank:
        return texts
    text_starts = texts.bounds[:-1][texts.lengths > 0]
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[text_starts] = texts.data[text_starts] != ord(" ")
    return texts.keep(keep_mask)
