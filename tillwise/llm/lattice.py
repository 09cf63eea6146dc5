"""Build and sample from the lattice of word segmentations under a SentencePiece vocabulary.

See Kudo, "Subword Regularization", 2018: a segmentation is sampled with probability proportional
to the product of its pieces' probabilities, each raised to the power alpha.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillwise.llm.arrays import (
    range_coverage_mask,
    concat_ranges,
    find_run_offsets,
    mix64,
)
from tillwise.llm.texts import Texts

# SentencePiece represents a space with this character.
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceVocabulary:
    """A byte-encoded vocabulary with log probabilities and a trie of its normal pieces.

    Trie node `n + 1` is reached by `branches[n]`, encoded as `256 * parent + byte`, and matches
    the piece `piece_at[n + 1]` (-1 if there is none). `adjoins[a, b]` is true if any piece
    contains byte `a` immediately followed by byte `b`.
    """

    spellings: Texts
    scores: np.ndarray
    byte_pieces: np.ndarray
    branches: np.ndarray
    piece_at: np.ndarray
    adjoins: np.ndarray
    adds_blank: bool

    @classmethod
    def of(cls, model_proto: bytes) -> Self:
        """Load a serialised model. BPE models store only ranks, so Zipf's law sets probabilities."""
        model = SentencePieceProcessor(model_proto=model_proto)
        surface_forms = []
        normal_pieces = []
        byte_pieces = {}
        for piece in range(model.get_piece_size()):
            if model.is_byte(piece):
                surface_forms.append(bytes.fromhex(model.id_to_piece(piece)[3:5]))
                byte_pieces[surface_forms[-1][0]] = piece
            elif (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
            ):
                surface_forms.append(b"")
            else:
                surface_forms.append(
                    model.id_to_piece(piece).replace(SPACE_MARKER, " ").encode()
                )
                normal_pieces.append(piece)
        if len(byte_pieces) < 256:
            raise ValueError(
                "only a model with byte fallback can encode every text losslessly"
            )

        normal_scores = np.array([model.get_score(piece) for piece in normal_pieces])
        if np.array_equal(normal_scores, normal_scores.round()):
            weights = 1 / (1 + np.argsort(np.argsort(-normal_scores, kind="stable")))
            normal_scores = np.log(weights / weights.sum())
        scores = np.full(len(surface_forms), normal_scores.min())
        scores[normal_pieces] = normal_scores

        nodes = {}
        terminal_nodes = []
        adjoins = np.zeros((256, 256), bool)
        for piece in normal_pieces:
            node = 0
            for byte in surface_forms[piece]:
                node = nodes.setdefault(node * 256 + byte, len(nodes) + 1)
            terminal_nodes.append(node)
            for pair in pairwise(surface_forms[piece]):
                adjoins[pair] = True
        piece_at = np.full(len(nodes) + 1, -1, np.int32)
        piece_at[terminal_nodes] = normal_pieces
        return cls(
            Texts.of(pa.array(surface_forms)),
            scores,
            np.array([byte_pieces[byte] for byte in range(256)], np.int32),
            np.array(list(nodes)),
            piece_at,
            adjoins,
            adds_blank=model.encode("a", out_type=str)[0].startswith(SPACE_MARKER),
        )

    def cuts(self, texts: Texts) -> np.ndarray:
        """Return the offsets no piece can span. The words between them are sampled independently."""
        is_boundary = np.ones(len(texts.data) + 1, bool)
        pairs = texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        is_boundary[1:-1] = ~(
            self.adjoins.ravel()[pairs] | texts.continues_character()[1:]
        )
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def occurrences(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece matched in `words`, longest first.

        Out-of-vocabulary characters use byte fallback.
        """
        branches, matches = pd.Index(self.branches), []
        word_ends = np.repeat(words.bounds[1:], words.lengths)
        starts = np.flatnonzero(~words.continues_character())
        nodes, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            nodes = branches.get_indexer(nodes * 256 + words.data[starts + length]) + 1
            length += 1
            pieces = self.piece_at[nodes]
            matches.append((starts[pieces >= 0], pieces[pieces >= 0]))
            active = np.flatnonzero((nodes > 0) & (starts + length < word_ends[starts]))
            starts, nodes = starts[active], nodes[active]
        starts, pieces = map(np.concatenate, zip(*reversed(matches)))

        is_single_char = (
            self.spellings.count(~self.spellings.continues_character()) == 1
        )[pieces]
        ends = starts[is_single_char] + self.spellings.lengths[pieces[is_single_char]]
        unknown = np.flatnonzero(
            ~range_coverage_mask(starts[is_single_char], ends, len(words.data))
        )
        return np.append(starts, unknown), np.append(
            pieces, self.byte_pieces[words.data[unknown]]
        )


class Lattice:
    """The candidate pieces ending at each byte of a batch of words, with their probabilities."""

    def __init__(self, vocabulary: PieceVocabulary, words: Texts, alpha: float):
        """Run forward filtering over all words at once, one byte position at a time."""
        self._words = words
        self._lengths = vocabulary.spellings.lengths
        starts, pieces = vocabulary.occurrences(words)
        ends = starts + self._lengths[pieces]
        depths = concat_ranges(0, words.lengths).astype(
            np.min_scalar_type(words.lengths.max())
        )
        order = np.lexsort((ends, depths[ends - 1]))
        starts = starts[order]
        ends = ends[order]
        self._pieces = pieces[order]
        # No piece ends at position 0, so it holds the weight of every word's empty prefix.
        sources = np.where(depths[starts] == 0, 0, starts)
        run_offsets = find_run_offsets(ends)
        positions = ends[run_offsets[:-1]]
        counts = np.diff(run_offsets)

        forward = np.zeros(len(words.data) + 1)
        self._chances = alpha * vocabulary.scores[self._pieces]
        for low, high in pairwise(find_run_offsets(depths[positions - 1]).tolist()):
            edges = slice(run_offsets[low], run_offsets[high])
            run_starts = run_offsets[low:high] - run_offsets[low]
            weights = self._chances[edges] + forward[sources[edges]]
            max_weights = np.maximum.reduceat(weights, run_starts)
            weights = np.exp(weights - max_weights.repeat(counts[low:high]))
            totals = np.add.reduceat(weights, run_starts)
            forward[positions[low:high]] = max_weights + np.log(totals)
            self._chances[edges] = weights / totals.repeat(counts[low:high])
        # The last piece at each position absorbs any probability mass lost to rounding.
        self._chances[run_offsets[1:] - 1] = np.inf
        self._first_edges = np.zeros(len(forward), np.int64)
        self._first_edges[positions] = run_offsets[:-1]

    def sample(
        self, word_ids: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Backward-sample each word occurrence and return the piece ending at each byte, or -1.

        Occurrence `i` is the word `word_ids[i]` at `offsets[i]`. Each random draw is a hash of the
        occurrence's seed and the position within the word.
        """
        sampled_pieces = np.full(offsets[-1], -1, np.int32)
        remaining = np.diff(offsets)
        word_starts = self._words.bounds[word_ids]
        output_bases = offsets[:-1] - 1
        while len(remaining):
            draws = (mix64(seeds + remaining) >> np.uint64(11)).view(
                np.int64
            ) * 2.0**-53
            edges = self._first_edges[word_starts + remaining]
            draws -= self._chances[edges]
            pending = np.flatnonzero(draws >= 0)
            while len(pending):
                edges[pending] += 1
                draws[pending] -= self._chances[edges[pending]]
                pending = pending[draws[pending] >= 0]
            sampled_pieces[output_bases + remaining] = pieces = self._pieces[edges]
            remaining = remaining - self._lengths[pieces]
            active = np.flatnonzero(remaining > 0)
            remaining = remaining[active]
            word_starts = word_starts[active]
            output_bases = output_bases[active]
            seeds = seeds[active]
        return sampled_pieces
