"""Text quality signals shared by the quality rules and the quality classifier."""

import string

import numpy as np
import pandas as pd

from tillwise.llm.arrays import (
    range_coverage_mask,
    owners,
    rolling_hashes,
    row_sums,
    mix64,
    window_starts,
)
from tillwise.llm.texts import Texts, Words

SYMBOLS = b"#*$%&|<>"
CAPITALS = string.ascii_uppercase.encode()
REPEAT_WINDOW = 8

COUNTS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_capitals long,
    n_lines long, n_dup_lines long, n_repeat_words long
"""


def count_signals(
    texts: Texts, words: Words, word_ids: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the columns of `COUNTS_SCHEMA`; `word_ids` gives identical words the same id.

    `word_chars` counts code points in words, `n_lines` counts non-blank lines, and `n_dup_lines`
    counts those that duplicate an earlier line. `n_repeat_words` counts words covered by an 8-gram
    that occurs more than once in the text.
    """
    n_lines, n_dup_lines = _count_lines(texts, words)
    word_bytes = np.diff(words.spellings.bounds[words.bounds])
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - texts.count(texts.continues_character()),
        "n_symbols": texts.count(texts.among(SYMBOLS)),
        "n_capitals": texts.count(texts.among(CAPITALS)),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words, word_ids),
    }


def _count_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    lines = Words.of(texts, b"\n")
    has_word = (
        np.diff(np.searchsorted(words.starts, lines.starts), append=len(words.starts))
        > 0
    )
    distinct_lines, line_ids = lines.spellings.distinct()
    is_duplicate = pd.Index(
        owners(lines.bounds) * len(distinct_lines) + line_ids
    ).duplicated()
    return row_sums(has_word, lines.bounds), row_sums(
        has_word & is_duplicate, lines.bounds
    )


def _count_repeated_words(words: Words, word_ids: np.ndarray) -> np.ndarray:
    starts, rows = window_starts(words.bounds, REPEAT_WINDOW)
    window_hashes = rolling_hashes(mix64(word_ids), REPEAT_WINDOW)[
        starts
    ] + rows.astype(np.uint64)
    repeat_starts = starts[pd.Index(window_hashes).duplicated(keep=False)]
    return row_sums(
        range_coverage_mask(
            repeat_starts, repeat_starts + REPEAT_WINDOW, len(word_ids)
        ),
        words.bounds,
    )
