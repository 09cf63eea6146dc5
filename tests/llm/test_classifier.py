"""Tests for the label model on simulated votes and the classifier on held-out data."""

import random

import numpy as np
import pytest

from tests.llm import corpora
from tillwise.llm import classifier, queries
from tillwise.llm.weak_labels import ABSTAINS, ACCEPTS, OBJECTS, LabelModel


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    sensitivities = np.array([0.95, 0.9, 0.9, 0.8, 0.7, 0.5])
    specificities = np.array([0.99, 0.97, 0.9, 0.99, 0.8, 0.5])
    is_faulty = rng.random((50_000, 1)) < 0.2
    is_flagged = rng.random((50_000, 6)) < np.where(
        is_faulty, sensitivities, 1 - specificities
    )
    votes = np.where(is_flagged, OBJECTS, ACCEPTS)
    votes[rng.random(votes.shape) < 0.1] = ABSTAINS

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.fault_share == pytest.approx(0.2, abs=0.01)
    assert model.sensitivities == pytest.approx(sensitivities, abs=0.02)
    assert model.specificities == pytest.approx(specificities, abs=0.02)
    errors = (model.posterior(votes) > 0.5) != is_faulty[:, 0]
    assert errors.sum() < 0.5 * ((votes.sum(axis=1) > 0) != is_faulty[:, 0]).sum()


def test_accuracy_on_held_out_documents(spark, larger_dir):
    docs = queries.read_table(spark, larger_dir, "documents")
    model = classifier.fit(docs.where("doc_id % 2 = 0"), training_rows=300)
    labels = queries.read_table(spark, larger_dir, "labels").toDF(
        "doc_id", "good", "abusive"
    )
    predictions = classifier.classify(docs.where("doc_id % 2 = 1"), model).join(
        labels, "doc_id"
    )
    predictions = predictions.toArrow().to_pandas()
    assert (predictions.low_quality == (predictions.good == 0)).mean() >= 0.97
    english = predictions[predictions.lang == "en"]
    assert (english.toxic == (english.abusive == 1)).mean() >= 0.97
    assert (
        predictions[(predictions.good == 1) & (predictions.abusive == 0)].kept.mean()
        >= 0.98
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(2)
    docs = corpora.create_documents_df(
        spark, enumerate(corpora.generate_text(rng, 20 + n) for n in range(200))
    )
    assert classifier.classify(docs).where("kept").count() == 200


def test_flags_abusive_passages_but_not_isolated_insults(spark):
    rng = random.Random(4)

    # The abusive text is synthetic test data.
    def generate_text_with_insults(insults: list[str], gap: int) -> str:
        return " ".join(
            f"{corpora.generate_text(rng, gap)} {insult}" for insult in [*insults, ""]
        )

    abusive = [
        generate_text_with_insults(["idiot", "Scum!", "moron", "loser"], 30)
        for _ in range(30)
    ]
    abusive += [
        generate_text_with_insults(["stupid worthless pathetic disgusting idiot"], 1500)
        for _ in range(3)
    ]
    harmless = [corpora.generate_text(rng, 150) for _ in range(200)]
    harmless += [generate_text_with_insults(["trash"], 40) for _ in range(10)]
    harmless += [generate_text_with_insults(["trash", "clown"], 1000) for _ in range(5)]
    docs = corpora.create_documents_df(spark, enumerate(abusive + harmless))
    assert corpora.collect_by_id(classifier.classify(docs).where("toxic")).keys() == {
        *range(len(abusive))
    }


def test_edge_case_scores_are_independent_of_partitioning(spark):
    rng = random.Random(3)
    clean = [
        corpora.generate_text(rng, n_words) for n_words in (*range(50, 90), 170_000)
    ]
    low_quality = [
        corpora.generate_text(rng, 60).upper().replace(" ", "$$$ ") for _ in range(8)
    ]
    rows = [
        (doc_id, text)
        for text in clean + low_quality + corpora.EDGE_CASE_TEXTS
        for doc_id in (1, None)
    ]
    scores = {}
    for partitions in (1, 4):
        docs = corpora.with_clashing_columns(
            corpora.create_documents_df(spark, rows, partitions)
        )
        predictions = corpora.collect_records(classifier.classify(docs))
        assert len(predictions) == len(rows)
        for row in predictions:
            assert row["score"] == pytest.approx(
                scores.setdefault(row["text"], row["score"])
            )
    assert (
        min(scores[text] for text in clean)
        > 0.5
        > max(scores[text] for text in low_quality)
    )
    assert scores[None] == scores[""] == scores[" "] == 0


def test_handles_empty_input(spark):
    assert classifier.classify(corpora.create_documents_df(spark, [])).count() == 0


def test_query_scores_every_document(spark, sample_dir, sample_corpus):
    predictions = corpora.collect_by_id(queries.quality_classifier(spark, sample_dir))
    assert predictions.keys() == sample_corpus.keys()
    assert all(
        row["kept"] != (row["low_quality"] or row["toxic"])
        for row in predictions.values()
    )
