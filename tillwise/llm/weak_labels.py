"""Heuristic labelling functions and a label model that learns their accuracy from agreement."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import owners, row_sums
from tillwise.llm.signals import CAPITALS, count_signals
from tillwise.llm.texts import Texts, Words

OBJECTS, ABSTAINS, ACCEPTS = 1, 0, -1

# Common English insults.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumbass fool idiot idiots imbecile jerk loser
    losers moron morons pathetic scum scumbag stupid trash worthless
""".split()
_PUNCTUATION = string.punctuation.encode()
# Maximum distance, in words, between two insults in the same passage.
_PASSAGE_WORDS = 100


@dataclass(frozen=True)
class Profile:
    """Quality signals and per-text word frequencies for a batch of texts."""

    signals: Mapping[str, np.ndarray]
    word_rows: np.ndarray
    word_entries: np.ndarray
    word_counts: np.ndarray
    bare_words: Texts

    @classmethod
    def of(cls, text: pa.Array, insults: Sequence[str] = INSULTS) -> Self:
        """Profile a batch of texts. `bare_words` are lowercased and stripped of punctuation."""
        texts = Texts.of(text)
        words = Words.of(texts)
        vocabulary, token_ids = words.spellings.distinct()
        counts = count_signals(texts, words, token_ids)
        pair_keys, term_freqs = np.unique(
            owners(words.bounds) << 32 | token_ids, return_counts=True
        )
        rows = pair_keys >> 32
        term_ids = pair_keys & 0xFFFFFFFF
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        max_term_freqs = np.zeros(len(texts), np.int64)
        np.maximum.at(max_term_freqs, rows, term_freqs)

        normalized = vocabulary.lower().keep(~vocabulary.among(_PUNCTUATION))
        punct_counts = vocabulary.lengths - normalized.lengths
        capital_counts = vocabulary.count(vocabulary.among(CAPITALS))
        is_irregular = (
            (punct_counts > 1) | (capital_counts > 1) | (normalized.lengths == 0)
        )
        in_lexicon = pc.is_in(
            normalized.to_arrow(), pa.array(insults, pa.large_binary())
        )
        is_insult = in_lexicon.to_numpy(zero_copy_only=False)
        n_words = np.maximum(words.counts, 1)
        n_chars = np.maximum(counts["word_chars"], 1)
        signals = {
            "words": words.counts,
            "word_length": n_chars / n_words,
            "symbols": counts["n_symbols"] / n_words,
            "capitals": counts["n_capitals"] / n_chars,
            "punctuation": row_sums(punct_counts[term_ids] * term_freqs, offsets)
            / n_chars,
            "odd_words": row_sums(is_irregular[term_ids] * term_freqs, offsets)
            / n_words,
            "top_word": max_term_freqs / n_words,
            "monotony": 1 - np.log1p(np.diff(offsets)) / np.log1p(n_words),
            "repeated_words": counts["n_repeat_words"] / n_words,
            "duplicate_lines": counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
            **_abuse_signals(
                words, is_insult[token_ids], row_sums(is_insult[term_ids], offsets)
            ),
        }
        return cls(signals, rows, term_ids, term_freqs, normalized)


def _abuse_signals(
    words: Words, is_insult: np.ndarray, distinct_counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the count, proximity, density and variety of insults in each text.

    Lexicon words also have harmless uses, so long texts contain some by chance. All signals except
    the raw count therefore ignore the first insult and stay low for a few scattered matches.
    """
    positions = np.flatnonzero(is_insult)
    n_words = np.maximum(words.counts, 1)
    offsets = np.searchsorted(positions, words.bounds)
    counts, rows = np.diff(offsets), owners(offsets)
    is_close = (np.diff(positions) <= _PASSAGE_WORDS) & (np.diff(rows) == 0)
    return {
        "insults": counts,
        "close_insults": np.bincount(rows[1:][is_close], minlength=len(counts)),
        "insult_share": np.maximum(counts - 1, 0) / n_words,
        "insult_variety": np.maximum(distinct_counts - 1, 0) / np.sqrt(n_words),
    }


@dataclass(frozen=True)
class Labeller:
    """Labelling function that flags out-of-range signals and abstains below `min_words`."""

    signal: str
    high: float
    low: float = -inf
    min_words: int = 1

    def vote(self, profile: Profile) -> np.ndarray:
        """Return `OBJECTS`, `ACCEPTS` or `ABSTAINS` for each text."""
        values = profile.signals[self.signal]
        votes = np.where((values > self.high) | (values < self.low), OBJECTS, ACCEPTS)
        return np.where(profile.signals["words"] >= self.min_words, votes, ABSTAINS)


JUNK_LABELLERS = (
    Labeller("word_length", low=3, high=10, min_words=10),
    Labeller("symbols", 0.1),
    Labeller("capitals", 0.3, min_words=5),
    Labeller("punctuation", 0.12, min_words=20),
    Labeller("odd_words", 0.3, min_words=10),
    Labeller("top_word", 0.2, min_words=30),
    Labeller("monotony", 0.22, min_words=10),
    Labeller("repeated_words", 0.3, min_words=10),
    Labeller("duplicate_lines", 0.35),
)
ABUSE_LABELLERS = (
    Labeller("insults", 0),
    Labeller("close_insults", 0),
    Labeller("insult_share", 0.005),
    Labeller("insult_variety", 0.05),
)


def build_label_matrix(labellers: Sequence[Labeller], profile: Profile) -> np.ndarray:
    """Build a matrix of votes with one row per text and one column per labeller."""
    return np.column_stack([labeller.vote(profile) for labeller in labellers])


@dataclass(frozen=True)
class LabelModel:
    """Prior of the positive (faulty) class, with each labeller's sensitivity and specificity.

    This is the Dawid-Skene (1979) model with one constraint: a text that no labeller flags is
    negative. Without it, even a clean corpus would be split into two classes.
    """

    fault_share: float
    sensitivities: np.ndarray
    specificities: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-8
    ) -> Self:
        """Fit by expectation-maximisation on the distinct vote patterns and their counts."""
        probs = (votes == OBJECTS).any(axis=1).astype(float)
        while True:
            pos_weights = counts * probs
            neg_weights = counts * (1 - probs)
            # Pseudocounts keep estimates away from 0 and 1 and favour a low false positive rate.
            model = cls(
                (pos_weights.sum() + 1) / (counts.sum() + 2),
                (pos_weights @ (votes == OBJECTS) + 1)
                / (pos_weights @ (votes != ABSTAINS) + 2),
                (neg_weights @ (votes == ACCEPTS) + 9)
                / (neg_weights @ (votes != ABSTAINS) + 10),
            )
            probs, prev_probs = model.posterior(votes), probs
            if np.abs(probs - prev_probs).max(initial=0) < tolerance:
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is faulty, for each row of votes."""
        log_odds = (
            np.log(self.fault_share / (1 - self.fault_share))
            + (votes == OBJECTS) @ np.log(self.sensitivities / (1 - self.specificities))
            + (votes == ACCEPTS) @ np.log((1 - self.sensitivities) / self.specificities)
        )
        return np.where((votes == OBJECTS).any(axis=1), logistic(log_odds), 0.0)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
