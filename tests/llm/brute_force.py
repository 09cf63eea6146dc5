"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

Corpus = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def signal_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def remove_repeated_bytes(
    corpus: Corpus, width: int
) -> dict[int, tuple[list[tuple], bytes]]:
    """Deduplicate byte windows and return each document's removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                mask[start : start + width] = b"\1" * width
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        result[doc_id] = spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )
    return result


def remove_repeated_words(corpus: Corpus, width: int) -> dict[int, list[str]]:
    """Return each document's words after removing n-grams seen in documents with lower IDs."""
    seen, result = set(), {}
    for doc_id in sorted(corpus):
        words = split_words(corpus[doc_id])
        ngrams = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(width)
        }
        seen.update(ngrams)
        result[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ]
    return result


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 4, 1) if words else 0)
    return {tuple(words[start : start + 5]) for start in starts}


def similar_pairs(corpus: Corpus, threshold: Fraction) -> list[tuple[int, int]]:
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in corpus.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
