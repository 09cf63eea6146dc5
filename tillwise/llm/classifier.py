"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping labelling functions vote on every document. Expectation-maximisation over the vote
counts estimates each function's accuracy, and the posterior labels train a linear model on hashed
features. This is done for two targets: junk and abuse. The abuse labellers use a list of insults,
which `lexicon.find_discriminative_words` can extend to other languages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tillwise.llm.arrays import matrix_to_lists
from tillwise.llm.batches import (
    Batches,
    ColumnArrays,
    add_columns,
    map_batches,
    text_column,
    rebatch_by_text_size,
)
from tillwise.llm.steps import materialize, deterministic_uniform
from tillwise.llm.texts import Texts
from tillwise.llm.weak_labels import (
    ABUSE_LABELLERS,
    INSULTS,
    JUNK_LABELLERS,
    Labeller,
    LabelModel,
    Profile,
    logistic,
    build_label_matrix,
)
from tillwise.sources.scratch import scratch_scope

TRAINING_ROWS = 10_000
NUM_HASH_FEATURES = 1 << 16
LABELLER_GROUPS = (JUNK_LABELLERS, ABUSE_LABELLERS)
# A signal sets one binary feature per threshold it reaches; threshold 0 acts as the bias term.
SIGNAL_THRESHOLDS = (
    0,
    0.005,
    0.01,
    0.02,
    0.05,
    0.1,
    0.15,
    0.2,
    0.3,
    0.4,
    0.5,
    0.7,
    0.9,
    1,
    2,
    3,
    7,
    10,
    30,
)

_SHARD_BYTES = 8 << 20
_STEPS, _STEP_SIZE, _PENALTY = 120, 0.1, 1e-4

# Sparse feature matrix in COO format: row indices, column indices and values.
Features = Sequence[np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A label model and a row of `NUM_HASH_FEATURES` weights for each target (junk and abuse)."""

    label_models: Sequence[LabelModel]
    weights: np.ndarray
    insults: Sequence[str]

    def score(self, text: pa.Array) -> ColumnArrays:
        """Score a batch of texts and return the columns added by `classify`."""
        profile = Profile.of(text, self.insults)
        p_junk, p_abuse = (
            logistic(np.bincount(rows, weights[cols] * values, len(text)))
            for weights, (rows, cols, values) in zip(
                self.weights, _extract_features(profile)
            )
        )
        has_words = profile.signals["words"] > 0
        p_junk = np.where(has_words, p_junk, 1.0)
        p_abuse = np.where(has_words, p_abuse, 0.0)
        return {
            "score": 1 - p_junk,
            "toxicity": p_abuse,
            "low_quality": p_junk > 0.5,
            "toxic": p_abuse > 0.5,
            "kept": (p_junk <= 0.5) & (p_abuse <= 0.5),
        }


def classify(docs: DataFrame, model: QualityModel | None = None) -> DataFrame:
    """Add probabilities `score` (not junk) and `toxicity`, and flags `low_quality`, `toxic`, `kept`.

    `model` defaults to `fit(docs)`. Text that is null or has no words scores 0 and is not kept.
    Results depend only on the text and the model, so ids are ignored and duplicates score the same.
    """
    schema = "score double, toxicity double, low_quality boolean, toxic boolean, kept boolean"
    return add_columns(docs, schema, (model or fit(docs)).score, text_column())


def fit(
    docs: DataFrame,
    training_rows: int = TRAINING_ROWS,
    insults: Sequence[str] = INSULTS,
) -> QualityModel:
    """Estimate labeller accuracies from all documents and train the classifier on a sample.

    Sampling is by text hash, with an expected size of at most `training_rows` distinct texts. Each
    task fits logistic regressions on one shard, and the weights are averaged across shards.
    """
    texts_df = docs.select(text_column().alias("text"))
    votes, counts = _count_votes(texts_df, insults)
    votes_by_target = np.split(votes, [len(JUNK_LABELLERS)], axis=1)
    label_models = [
        LabelModel.fit(target_votes, counts) for target_votes in votes_by_target
    ]

    sample_fraction = training_rows / max(int(counts.sum()), 1)
    with scratch_scope(docs.sparkSession):
        sample_df = materialize(
            texts_df.filter(deterministic_uniform("text") < sample_fraction).distinct()
        )
        sample_bytes = sample_df.agg(F.sum(octet_length("text"))).first()[0] or 1
        num_shards = ceil(sample_bytes / _SHARD_BYTES)
        sharded_df = sample_df.repartitionById(
            num_shards, F.hash("text")
        ).sortWithinPartitions("text")
        train = partial(_train_shard, label_models, insults)
        weights_df = (
            map_batches(sharded_df, "cell int, weight double", train)
            .groupBy("cell")
            .sum("weight")
        )
        flat_indices, weight_sums = (
            column.to_numpy() for column in weights_df.toArrow().columns
        )
    weights = np.zeros((len(LABELLER_GROUPS), NUM_HASH_FEATURES), np.float32)
    weights.flat[flat_indices] = weight_sums / num_shards
    return QualityModel(label_models, weights, insults)


def _count_votes(
    texts_df: DataFrame, insults: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the distinct vote patterns and their document counts.

    The number of labellers bounds the size of the collected result.
    """
    labellers = [labeller for group in LABELLER_GROUPS for labeller in group]

    def compute_votes(text: pa.Array) -> ColumnArrays:
        return {
            "votes": matrix_to_lists(
                build_label_matrix(labellers, Profile.of(text, insults))
            )
        }

    votes_df = add_columns(texts_df, "votes array<tinyint>", compute_votes, "text")
    vote_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in vote_counts]).reshape(
        len(vote_counts), len(labellers)
    )
    return votes, np.array([row["count"] for row in vote_counts])


def _extract_features(profile: Profile) -> list[Features]:
    """Build term-frequency and signal-threshold features for each target.

    Each target uses only its own signals; otherwise a model could learn that junk is never abusive.
    """
    term_freqs = profile.word_counts / profile.signals["words"][profile.word_rows]
    word_features = (
        profile.word_rows,
        _hash_feature_names(profile.bare_words)[profile.word_entries],
        term_freqs,
    )
    return [
        _concat_parts([_threshold_features(profile, labellers), word_features])
        for labellers in LABELLER_GROUPS
    ]


def _threshold_features(profile: Profile, labellers: Sequence[Labeller]) -> Features:
    signals = ["words", *(labeller.signal for labeller in labellers)]
    names = [
        f"{signal} reaches {threshold}"
        for signal in signals
        for threshold in SIGNAL_THRESHOLDS
    ]
    meets_threshold = np.hstack(
        [profile.signals[signal][:, None] >= SIGNAL_THRESHOLDS for signal in signals]
    )
    rows, name_indices = np.nonzero(meets_threshold)
    return (
        rows,
        _hash_feature_names(Texts.of(pa.array(names)))[name_indices],
        np.ones(len(rows)),
    )


def _hash_feature_names(names: Texts) -> np.ndarray:
    return (names.hashes() % NUM_HASH_FEATURES).astype(np.int64)


def _concat_parts(parts: Sequence[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(arrays) for arrays in zip(*parts)]


def _train_shard(
    label_models: Sequence[LabelModel], insults: Sequence[str], batches: Batches
) -> Iterator[ColumnArrays]:
    examples = [[] for _ in LABELLER_GROUPS]
    row_count = 0
    for batch in rebatch_by_text_size(batches):
        profile = Profile.of(batch["text"], insults)
        for target, (rows, cols, values) in enumerate(_extract_features(profile)):
            soft_labels = label_models[target].posterior(
                build_label_matrix(LABELLER_GROUPS[target], profile)
            )
            examples[target].append((rows + row_count, cols, values, soft_labels))
        row_count += len(batch)
    if row_count:
        weights = np.concatenate(
            [_fit_logistic_regression(*_concat_parts(parts)) for parts in examples]
        )
        yield {"cell": np.flatnonzero(weights), "weight": weights[weights != 0]}


def _fit_logistic_regression(
    rows: np.ndarray, cols: np.ndarray, values: np.ndarray, soft_labels: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights to soft labels using full-batch Adam."""
    weights, first_moment, second_moment = np.zeros((3, NUM_HASH_FEATURES))
    for step in range(1, _STEPS + 1):
        errors = (
            logistic(np.bincount(rows, weights[cols] * values, len(soft_labels)))
            - soft_labels
        )
        gradient = np.bincount(cols, errors[rows] * values, NUM_HASH_FEATURES) / len(
            soft_labels
        )
        gradient += _PENALTY * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        step_size = _STEP_SIZE * (1 - step / _STEPS) / np.sqrt(1 - 0.9**step)
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
    return weights
