"""Licence detection by phrase matching and an exact set-similarity join against known notices.

The join follows Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Its filters only prune lines that cannot match, so there are no false negatives.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tillwise.llm.arrays import concat_ranges, find_run_offsets, to_lists
from tillwise.llm.batches import ColumnArrays, add_columns, text_column
from tillwise.llm.steps import materialize, stored_job
from tillwise.llm.texts import Texts, Words

THRESHOLD = Fraction(9, 10)
# Maximum words a notice may continue past its first line, unless a template is longer.
MAX_CONTINUATION_WORDS = 40
# All ASCII characters except digits and lowercase letters.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
SENTENCE_TERMINATORS = b".!?"

# Phrases that indicate a licence, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Licence labels paired with their standard notice text.
TEMPLATES = (
    ("agpl-3.0", "GNU Affero General Public License version 3"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    ("cc-by-4.0", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gfdl", "under the terms of the GNU Free Documentation License"),
    ("gpl-2.0", "GNU General Public License version 2"),
    ("gpl-3.0", "GNU General Public License version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_SCAN_SCHEMA = """
    n_words long, phrases array<struct<word: long, label: string>>,
    lines array<struct<word: long, tokens: array<int>, own: array<int>, following: array<int>>>
"""


@stored_job
def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: Fraction = THRESHOLD,
) -> DataFrame:
    """Return only `doc_id`, `n_words` and the matched `phrases` and `notices` for each row.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A phrase
    matches wherever its words appear consecutively. A block matches a template if it contains at
    least the fraction `threshold` of the template's distinct words, in any order. Every line starts
    a block, which continues across line breaks to the end of the line's last sentence, for at most
    `MAX_CONTINUATION_WORDS` more words, or the length of the longest template if greater. Each
    match has a `label` and the index of the `word` where it or its first line starts. Notices also
    have a `containment` score.

    Null or empty text has no words or matches. Rows are scanned independently, regardless of id.
    """
    threshold = Fraction(str(threshold))
    patterns = [
        _words(pattern) for pattern in (*phrases, *(text for _, text in templates))
    ]
    if not (templates and all(patterns) and 0 < threshold <= 1):
        raise ValueError(
            "give templates, words in every wording, and a threshold in (0, 1]"
        )
    vocabulary = sorted({word for pattern in patterns for word in pattern})
    token_ids = {word: token_id for token_id, word in enumerate(vocabulary)}
    tokens = [[token_ids[word] for word in pattern] for pattern in patterns]
    template_tokens = [
        (label, set(ids)) for (label, _), ids in zip(templates, tokens[len(phrases) :])
    ]

    reach = max(MAX_CONTINUATION_WORDS, *map(len, tokens[len(phrases) :]))
    nonbreaking_tokens = [
        token_ids[word]
        for _, text in templates
        for word in _words_before_inner_terminators(text)
    ]
    scan = partial(
        _scan,
        vocabulary,
        list(zip(phrases.values(), tokens)),
        reach,
        nonbreaking_tokens,
    )
    # Once materialised, the generated row ids distinguish rows with a duplicate or null `doc_id`.
    rows = docs.select("doc_id", text_column().alias("text"))
    scanned = add_columns(rows, _SCAN_SCHEMA, scan, "text").drop("text")
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    lines = scanned.select("row", inline("lines"))
    ranks = _rank_tokens_by_rarity(lines, len(vocabulary))
    matches = _drop_overlapping_matches(
        _match_templates(lines, template_tokens, ranks, threshold)
    )
    notices = sort_array(collect_list(struct("word", "label", "containment")))
    return scanned.join(
        matches.groupBy("row").agg(notices.alias("notices")), "row", "left"
    ).select(
        "doc_id", "n_words", "phrases", coalesce("notices", array()).alias("notices")
    )


def _rank_tokens_by_rarity(lines: DataFrame, vocab_size: int) -> list[int]:
    """Rank tokens by the number of lines in the corpus that contain them, rarest first."""
    occurrences = lines.select(explode("own").alias("token"))
    counts = dict(occurrences.groupBy("token").count().collect())
    order = np.argsort(
        [counts.get(token, 0) for token in range(vocab_size)], kind="stable"
    )
    return np.argsort(order).tolist()


def _match_templates(
    lines: DataFrame,
    template_tokens: list[tuple[str, set[int]]],
    ranks: list[int],
    threshold: Fraction,
) -> DataFrame:
    """Return the line-template pairs where the line's block meets the `needed` token overlap."""
    prefixes = []
    for template_id, (label, tokens) in enumerate(template_tokens):
        token_ranks, required_overlap = sorted(ranks[token] for token in tokens), ceil(
            threshold * len(tokens)
        )
        prefixes += [
            {
                "rank": rank,
                "number": template_id,
                "label": label,
                "template": token_ranks,
                "needed": required_overlap,
            }
            for rank in token_ranks[: len(token_ranks) - required_overlap + 1]
        ]
    # Small enough to broadcast: the caller's template list bounds the prefix index.
    index = broadcast(
        lines.sparkSession.createDataFrame(pa.Table.from_pylist(prefixes))
    )
    min_overlap = min(prefix["needed"] for prefix in prefixes)

    size, rank_lookup = F.size("tokens"), lit(ranks)

    def to_ranks(col_name: str) -> Column:
        return transform(col_name, lambda token: rank_lookup[token])

    candidates = lines.filter(size >= min_overlap).withColumn(
        "tokens", sort_array(to_ranks("tokens"))
    )
    prefix = posexplode(F.slice("tokens", 1, size - min_overlap + 1)).alias(
        "position", "rank"
    )
    # A pair is evaluated at its rarest shared token, so only tokens from there on can overlap.
    positional_filter = size - col("position") >= col("needed")
    return (
        candidates.select("*", prefix)
        .join(index, "rank")
        .filter((size >= col("needed")) & positional_filter)
        .withColumn("shared", array_intersect("template", "tokens"))
        .filter(
            (array_min("shared") == col("rank")) & (F.size("shared") >= col("needed"))
        )
        .withColumn("containment", F.size("shared") / F.size("template"))
        .withColumns(
            {col_name: to_ranks(col_name) for col_name in ("own", "following")}
        )
    )


def _drop_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep only the block where each notice starts, plus any line that matches on its own."""

    def count_overlap(col_name: str) -> Column:
        return F.size(array_intersect("shared", col_name))

    is_wrapped = count_overlap("own") < col("needed")
    overlap = F.size("shared")
    window = Window.partitionBy("row", "number").orderBy("word")
    prev_continuation_overlap = lag(when(is_wrapped, count_overlap("following"))).over(
        window
    )
    return (
        matches.filter(~is_wrapped | (overlap > count_overlap("following")))
        .withColumn("is_new", overlap > coalesce(prev_continuation_overlap, lit(0)))
        .filter(~is_wrapped | col("is_new"))
    )


def _words(pattern: str) -> list[bytes]:
    return Words.of(
        Texts.of(pa.array([pattern])).lower(), SEPARATORS
    ).spellings.to_list()


def _words_before_inner_terminators(pattern: str) -> list[bytes]:
    """Return the words followed by a sentence terminator mid-pattern, such as "v" in "v. 2.0"."""
    texts = Texts.of(pa.array([pattern])).lower()
    words = _words(pattern)
    sentence_starts = _find_sentence_starts(texts, Words.of(texts, SEPARATORS))
    return [words[start - 1] for start in sentence_starts if 0 < start < len(words)]


def _find_sentence_starts(texts: Texts, words: Words) -> np.ndarray:
    """Return the index of the word after each terminator, unless they are adjacent as in "2.0"."""
    terminators = np.flatnonzero(texts.among(SENTENCE_TERMINATORS))
    next_words = np.searchsorted(words.starts, terminators)
    return next_words[
        next_words == np.searchsorted(words.starts, terminators + 1, "right")
    ]


def _scan(
    vocabulary: list[bytes],
    phrases: list[tuple[str, list[int]]],
    reach: int,
    nonbreaking_tokens: list[int],
    text: pa.Array,
) -> ColumnArrays:
    """Match phrases and reduce each block to vocabulary tokens, as only those affect containment.

    A block's `tokens` combine those of its first line (`own`) and of up to `reach` subsequent words
    (`following`). A terminator after one of the `nonbreaking_tokens` does not end the block.
    """
    texts = Texts.of(text).lower()
    words = Words.of(texts, SEPARATORS)
    tokens = pc.index_in(
        words.spellings.to_arrow(), pa.array(vocabulary, pa.large_binary())
    )
    tokens = tokens.fill_null(-1).to_numpy()
    token_positions = np.flatnonzero(tokens >= 0)

    def group_by_text(
        positions: np.ndarray, fields: Mapping[str, pa.Array]
    ) -> pa.Array:
        offsets = np.searchsorted(positions, words.bounds)
        local_positions = positions - np.repeat(words.bounds[:-1], np.diff(offsets))
        records = pa.StructArray.from_arrays(
            [local_positions, *fields.values()], ["word", *fields]
        )
        return to_lists(records, offsets)

    def get_distinct_tokens(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        token_starts = np.searchsorted(token_positions, starts)
        token_ends = np.searchsorted(token_positions, ends)
        span_ids = np.repeat(np.arange(len(starts)), token_ends - token_starts)
        pairs = np.sort(
            span_ids << 32
            | tokens[
                token_positions[concat_ranges(token_starts, token_ends - token_starts)]
            ]
        )
        pairs = pairs[find_run_offsets(pairs)[:-1]]
        offsets = np.searchsorted(pairs >> 32, np.arange(len(starts) + 1))
        return to_lists(pairs.astype(np.int32), offsets)

    matches = []
    for label, phrase in phrases:
        starts = token_positions[tokens[token_positions] == phrase[0]]
        text_ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
        starts = starts[starts + len(phrase) <= text_ends]
        is_match = (tokens[starts[:, None] + np.arange(len(phrase))] == phrase).all(
            axis=1
        )
        matches += [(start, label) for start in starts[is_match].tolist()]
    positions, labels = zip(*sorted(matches)) if matches else ((), ())

    breaks = np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
    line_starts = np.union1d(breaks, words.bounds)
    lines = np.unique(np.searchsorted(line_starts, token_positions, "right") - 1)
    starts, line_ends = line_starts[lines], line_starts[lines + 1]
    # Stop at a terminator or a line with no words, so adjacent sentences cannot complete a notice.
    sentence_starts = np.setdiff1d(
        _find_sentence_starts(texts, words),
        token_positions[np.isin(tokens[token_positions], nonbreaking_tokens)] + 1,
    )
    sentence_bounds = np.unique(
        np.concatenate(
            [sentence_starts, breaks[1:][np.diff(breaks) == 0], words.bounds]
        )
    )
    ends = np.minimum(
        line_ends + reach, sentence_bounds[np.searchsorted(sentence_bounds, line_ends)]
    )
    spans = {
        "tokens": (starts, ends),
        "own": (starts, line_ends),
        "following": (line_ends, ends),
    }
    return {
        "n_words": words.counts,
        "phrases": group_by_text(
            np.array(positions, np.int64), {"label": pa.array(labels, pa.string())}
        ),
        "lines": group_by_text(
            starts, {name: get_distinct_tokens(*span) for name, span in spans.items()}
        ),
    }
