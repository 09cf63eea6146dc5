"""Learn a lexicon from labelled documents, for languages the supplied word lists do not cover."""

import string
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    split,
    translate,
    when,
)

from tillwise.llm import minhash
from tillwise.llm.batches import add_columns, select_texts_with_id
from tillwise.llm.steps import materialize_compacted, deterministic_uniform
from tillwise.sources.scratch import scratch_scope

MAX_LABELLED_ROWS = 20_000
LEXICON_SIZE = 10_000
# Minimum ratio of a word's relative frequency in positive documents to that in negative ones.
MIN_LIFT = 16


def find_discriminative_words(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    labelled_rows: int = MAX_LABELLED_ROWS,
    max_words: int = LEXICON_SIZE,
) -> list[str]:
    """Return up to `max_words` words that best distinguish documents with `label_col` 1 from 0.

    At most `labelled_rows` documents are sampled by a hash of their `doc_id`. Words are lowercased
    and stripped of punctuation. A word is included only if its association with the label is
    significant after correcting for vocabulary size, so sparse, single-class or uncorrelated labels
    give an empty list.

    Duplicates and near-duplicates count once. Rows without an id or label are ignored, null text
    has no words, and an id with several labels is positive if any of them is.
    """
    with scratch_scope(docs.sparkSession):
        doc_freqs = _count_document_frequencies(
            _deduplicate_sample(
                _sample_labelled_docs(docs, labels, label_col, labelled_rows)
            )
        )
        vocab_size, positive_total, negative_total = doc_freqs.agg(
            count("*"), F.sum("marked"), F.sum("other")
        ).first()
        if not (positive_total and negative_total):
            return []
        positive_rate = positive_total / (positive_total + negative_total)
        # By the Chernoff bound, a ratio this high arises by chance with probability <= exp(-llr).
        llr = _log_likelihood_term("marked", positive_rate) + _log_likelihood_term(
            "other", 1 - positive_rate
        )
        has_min_lift = (
            col("marked") / positive_total >= MIN_LIFT * col("other") / negative_total
        )
        discriminative_words = doc_freqs.filter(has_min_lift & (llr > log(vocab_size)))
        return [
            row.word
            for row in discriminative_words.orderBy(llr.desc(), "word").take(max_words)
        ]


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `is_marked` for a sample of at most `max_rows` documents."""
    binary_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("boolean").alias("mark")
    )
    doc_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(bool_or("mark").alias("is_marked"))
    )
    sampled_labels = doc_labels.orderBy(
        deterministic_uniform("doc_id"), "doc_id"
    ).limit(max_rows)
    texts = select_texts_with_id(docs).join(broadcast(sampled_labels), "doc_id")
    return materialize_compacted(
        texts.groupBy("doc_id", "is_marked").agg(F.max("text").alias("text"))
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep the documents that have the lowest `doc_id` in all of their MinHash bands.

    Otherwise every rare word in a heavily duplicated positive document would look discriminative.
    The sample size bounds the number of ids broadcast.
    """
    sketched = add_columns(sample, "bands array<long>", minhash.sketch, "text")
    bands = sketched.select("doc_id", explode("bands").alias("band"))
    band_min_ids = bands.groupBy("band").agg(F.min("doc_id").alias("doc_id"))
    canonical_ids = (
        band_min_ids.groupBy("doc_id").count().filter(col("count") == minhash.BANDS)
    )
    return sample.join(broadcast(canonical_ids), "doc_id", "left_semi")


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the positive (`marked`) and negative (`other`) documents containing each `word`.

    Words that appear in fewer than two documents are dropped.
    """
    clean_text = translate(
        "text", string.ascii_uppercase + string.punctuation, string.ascii_lowercase
    )
    word = explode(array_distinct(split(clean_text, r"\s+"))).alias("word")
    is_positive = col("is_marked")
    return materialize_compacted(
        sample.select(word, is_positive)
        .groupBy("word")
        .agg(
            count_if(is_positive).alias("marked"), count_if(~is_positive).alias("other")
        )
        .filter("word != '' AND marked + other > 1")
    )


def _log_likelihood_term(count_col: str, base_rate: float) -> Column:
    """Return one class's term in the log-likelihood ratio of observed to expected word counts."""
    expected = base_rate * (col("marked") + col("other"))
    return when(
        col(count_col) > 0, col(count_col) * F.log(col(count_col) / expected)
    ).otherwise(0.0)
