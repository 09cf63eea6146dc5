"""Test quantile sketches and the quality rules that use them for adaptive thresholds."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.brute_force import signal_counts
from tillwise.llm import quantiles, queries, rules
from tillwise.llm.signals import count_signals
from tillwise.llm.texts import Texts, Words


def generate_text_with_symbols(rng: random.Random, symbol_rate: float) -> str:
    words = corpora.generate_text(rng, 200).split()
    return " ".join(word + "#" * (rng.random() < symbol_rate) for word in words)


@given(st.lists(st.none() | st.text("aé#  \n\r ", max_size=90), min_size=1, max_size=5))
@settings(deadline=None)
def test_signal_counts_match_brute_force(raw_texts):
    texts = Texts.of(pa.array(raw_texts, pa.string()))
    words = Words.of(texts)
    counts = count_signals(texts, words, words.spellings.distinct()[1])
    for row, text in enumerate(raw_texts):
        assert {
            name: counts[name][row] for name in signal_counts(text)
        } == signal_counts(text)


def test_merged_sketches_estimate_quantiles_within_one_percent(spark):
    values = np.random.default_rng(1).lognormal(0, 3, 5000)
    df = spark.createDataFrame(pa.table({"part": np.arange(5000) % 7, "value": values}))
    merged_df = quantiles.merge(quantiles.build_sketches(df, ["part"], "value"), [])
    probabilities = {"low": 0.01, "middle": 0.5, "high": 0.99}
    count, *estimates = quantiles.estimate_quantiles(
        merged_df, [], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 5000 and estimates == pytest.approx(exact, rel=0.0101)


def test_thresholds_adapt_per_source(spark, as_on_a_cluster):
    rng = random.Random(2)
    symbol_heavy_text = generate_text_with_symbols(rng, 0.5)
    texts = [
        (symbol_heavy_text, "en", source) for source in ("news", "code", "tiny", None)
    ]
    texts += [(symbol_heavy_text, None, None)]
    texts += [(generate_text_with_symbols(rng, 0), "en", "news") for _ in range(250)]
    texts += [
        (generate_text_with_symbols(rng, rng.uniform(0.3, 0.7)), "en", "code")
        for _ in range(60)
    ]
    docs_df = corpora.create_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(texts)]
    )
    actual = corpora.collect_by_id(rules.apply_rules(docs_df))
    rejected = {
        doc_id: row["failed_rules"] for doc_id, row in actual.items() if not row["kept"]
    }
    assert len(actual) == len(texts)
    assert rejected == dict.fromkeys([0, 2, 3], ["symbols"])


def test_base_rules_handle_edge_cases_with_and_without_prefitted_thresholds(spark):
    rng = random.Random(3)
    repeated = corpora.generate_text(rng, 15)
    passing = [corpora.generate_text(rng, count) for count in (20, 170_000)]
    passing += [f"{repeated} {corpora.generate_text(rng, 70)} {repeated}"]
    failing = [
        corpora.generate_text(rng, 19),
        f"{repeated} {corpora.generate_text(rng, 69)} {repeated}",
    ]
    rows = [
        (i, text)
        for text in passing + failing + corpora.EDGE_CASE_TEXTS
        for i in (1, None)
    ]
    docs_df = corpora.with_clashing_columns(corpora.create_documents_df(spark, rows))
    for thresholds in (None, rules.fit_thresholds(docs_df.limit(0))):
        actual = corpora.collect_records(rules.apply_rules(docs_df, thresholds))
        assert len(actual) == len(rows)
        for row in actual:
            assert row["kept"] == (row["text"] in passing) != row["base_failed"]
            assert row["size"] == row["odd.name"] == "mine"


def test_handles_empty_input(spark):
    assert rules.apply_rules(corpora.create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_counts_and_quality_labels(
    spark, sample_dir, sample_corpus
):
    actual = corpora.collect_by_id(queries.quality_rules(spark, sample_dir))
    for doc_id, text in sample_corpus.items():
        assert signal_counts(text).items() <= actual[doc_id].items()
    labels = corpora.collect_by_id(queries.read_table(spark, sample_dir, "labels"))
    eligible_ids = [
        doc_id for doc_id in labels if actual[doc_id]["n_words"] >= rules.MIN_WORDS
    ]
    assert (
        np.mean([actual[i]["kept"] == labels[i]["quality"] for i in eligible_ids])
        >= 0.97
    )
