"""Tests for licence scanning against brute-force matching of every line block and template."""

import random
import re
import textwrap
from fractions import Fraction
from itertools import takewhile

import pytest

from tests.llm import corpora
from tests.llm.brute_force import ascii_lower
from tillwise.llm import licenses, queries


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def rest_of_sentence(line, next_lines) -> list[str]:
    paragraph = "\n".join([line, *takewhile(words_of, next_lines)])
    words, n_line_words = [], len(words_of(line))
    for sentence in re.split(r"[.!?](?![0-9A-Za-z]|[^\x00-\x7F])", paragraph):
        words += words_of(sentence)
        if len(words) >= n_line_words:
            break
    return words[n_line_words : n_line_words + licenses.MAX_CONTINUATION_WORDS]


def find_license_notices(text, templates, threshold) -> list[tuple]:
    lines = (text or "").split("\n")
    templates = [
        (label, set(words_of(template_text))) for label, template_text in templates
    ]
    notices, word_offset, reported_overlap = [], 0, {}
    for line_number, line_words in enumerate(map(words_of, lines), 1):
        next_lines = lines[line_number : line_number + licenses.MAX_CONTINUATION_WORDS]
        continuation = rest_of_sentence(lines[line_number - 1], next_lines)
        for template_id, (label, template_words) in enumerate(templates):
            min_overlap = threshold * len(template_words)
            overlap = len(template_words.intersection(line_words + continuation))
            line_overlap = len(template_words.intersection(line_words))
            continuation_overlap = len(template_words.intersection(continuation))
            if (
                line_overlap >= min_overlap
                or min_overlap <= overlap > continuation_overlap
            ):
                if line_overlap >= min_overlap or overlap > reported_overlap.get(
                    template_id, 0
                ):
                    notices.append((word_offset, label, overlap / len(template_words)))
                reported_overlap[template_id] = (
                    0 if line_overlap >= min_overlap else continuation_overlap
                )
        word_offset += len(line_words)
    return sorted(notices)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(1)

    def generate_line(max_words: int) -> str:
        return " ".join(
            rng.choices("abcdefghijklmn", range(1, 15), k=rng.randint(3, max_words))
        )

    templates = [(f"label{i}", generate_line(12)) for i in range(12)]
    corpus = corpora.assign_doc_ids(
        "\n".join(generate_line(16) for _ in range(n % 5)) for n in range(150)
    )
    result = licenses.scan_licenses(
        corpora.create_documents_df(spark, corpus), templates, threshold=threshold
    )
    notices = dict(result.select("doc_id", "notices").collect())
    assert notices == {
        i: find_license_notices(text, templates, threshold)
        for i, text in corpus.items()
    }
    assert any(notices.values())


def test_query_reports_phrase_matches_and_labels(spark, sample_corpus, tmp_path):
    texts = [
        "CC\nBY-sa, cc by; ALL rights-reserved cc",
        "by general public",
        "license cc byé",
        "Released under the MIT License.\nGNU Lesser General Public License",
        corpora.generate_text(random.Random(2), 170_000) + "\nAll rights reserved",
    ]
    corpus = sample_corpus | dict(enumerate(texts + corpora.EDGE_CASE_TEXTS, 10**6))
    corpora.create_documents_df(spark, corpus).orderBy("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = corpora.collect_by_id(queries.license_scan(spark, str(tmp_path)))
    for doc_id, text in corpus.items():
        words, notices = words_of(text), find_license_notices(
            text, licenses.TEMPLATES, licenses.THRESHOLD
        )
        phrase_matches = {
            start: label
            for phrase, label in licenses.PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        assert result[doc_id] == {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_base": len(phrase_matches),
            "first_word": min(phrase_matches, default=None),
            "last_word": max(phrase_matches, default=None),
            "base_labels": ",".join(sorted(set(phrase_matches.values()))),
            "labels": ",".join(
                sorted({*phrase_matches.values(), *(label for _, label, _ in notices)})
            ),
            "score": max(
                [
                    float(bool(phrase_matches)),
                    *(containment for *_, containment in notices),
                ]
            ),
        }
    assert result[10**6 + 3]["labels"] == "gpl,lgpl,mit"


def test_detects_notice_once_regardless_of_line_wrapping(spark):
    # These notices are synthetic test data and do not grant a licence.
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version."
    )
    notices = [
        ("mit", "Released under the MIT License."),
        ("gpl-3.0", header),
        *licenses.TEMPLATES,
    ]
    cases = [
        (label, line_break.join(textwrap.wrap(notice, width, break_long_words=False)))
        for label, notice in notices
        for width in (1, 22, 72)
        for line_break in ("\n", "\r\n * ")
    ]
    docs = corpora.create_documents_df(spark, enumerate(text for _, text in cases))
    result = dict(licenses.scan_licenses(docs).select("doc_id", "notices").collect())
    missed = [
        text
        for doc_id, (label, text) in enumerate(cases)
        if [notice.containment for notice in result[doc_id] if notice.label == label]
        != [1]
    ]
    assert missed == []


def test_ignores_scattered_words_and_avoids_duplicate_matches_on_adjacent_lines(spark):
    # These texts and the sample terms are synthetic test data.
    texts = [
        "under the MIT\n \nLicense",
        "under the MIT\n" + "word " * licenses.MAX_CONTINUATION_WORDS + "License",
        "under the MIT\n",
        "License",
        "the end\nunder the MIT License\nunder the MIT\nLicense",
        "Kaffee mit Milch.\nLicensed under the Apache\nLicense, Version 2.0. Tee mit Zucker.",
        "Sample Terms, v.\n2.0",
    ]
    templates = [*licenses.TEMPLATES, ("sample", "Sample Terms, v. 2.0")]
    result = licenses.scan_licenses(
        corpora.create_documents_df(spark, enumerate(texts), partitions=1), templates
    )
    assert dict(
        result.filter("size(notices) > 0").select("doc_id", "notices").collect()
    ) == {
        4: [(2, "mit", 1), (6, "mit", 1)],
        5: [(3, "apache-2.0", 1)],
        6: [(0, "sample", 1)],
    }


def test_scans_rows_independently_with_duplicate_or_null_ids(spark):
    rows = [
        (i, text)
        for i in (1, 1, None)
        for text in ("under the MIT license", "nothing here")
    ]
    result = licenses.scan_licenses(
        corpora.with_clashing_columns(corpora.create_documents_df(spark, rows))
    )
    counts = sorted(
        (row["n_words"], len(row["notices"])) for row in corpora.collect_records(result)
    )
    assert counts == [(2, 0)] * 3 + [(4, 1)] * 3


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert licenses.scan_licenses(corpora.create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="words"):
        licenses.scan_licenses(
            corpora.create_documents_df(spark, []), [("label", "...")]
        )
