"""Encode text with a `tokenizers` definition, caching token ids per distinct word in each task."""

import json
import re
import string
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.texts import Texts

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 256

_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode()
_PUNCTUATION = string.punctuation.encode()
# In UTF-8, non-ASCII whitespace starts with lead byte C2, E1, E2 or E3.
_NON_SPACE_LEAD_BYTES = _VISIBLE_ASCII + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
# The pre-tokenizer never splits these words, and the byte-level mapping changes only the space.
_PLAIN_WORD = re.compile(rb" ?[A-Za-z]+")
_SPACE_MARKER = "Ġ"


class Encoder:
    """Equivalent to `Tokenizer.encode(text, add_special_tokens=False).ids`, several times faster.

    A byte-level tokenizer never merges across pre-tokenizer boundaries. Text is split where the
    pre-tokenizer regex is guaranteed to split, and the token ids of each piece are cached. Other
    tokenizer types receive the unsplit text.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._splits_words = _uses_regex_pretokenizer(config)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their row offsets."""
        split_offsets = self._safe_cuts(texts) if self._splits_words else texts.bounds
        vocabulary, word_indices = Texts(texts.data, split_offsets).distinct()
        words = vocabulary.to_list()
        if not self._splits_words or len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        self._learn([word for word in words if word not in self._known])
        encoded = Texts.of(
            pa.array([self._known[word] for word in words], pa.large_binary())
        )
        encoded = encoded.take(word_indices)
        byte_offsets = encoded.bounds[np.searchsorted(split_offsets, texts.bounds)]
        return encoded.data.view(ID_TYPE), byte_offsets // ID_TYPE.itemsize

    def _learn(self, uncached_words: list[bytes]) -> None:
        tokenize = self._tokenizer.model.tokenize
        fallback_words = []
        for word in uncached_words:
            if self._splits_words and _PLAIN_WORD.fullmatch(word):
                ids = [
                    token.id
                    for token in tokenize(word.decode().replace(" ", _SPACE_MARKER))
                ]
                self._known[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                fallback_words.append(word)
        for start in range(0, len(fallback_words), _WORDS_PER_CALL):
            batch = fallback_words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                [word.decode() for word in batch],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            ids = np.array(encoding.ids, ID_TYPE).view(np.uint8)
            encoded = Texts(ids, lengths_to_offsets(token_counts * ID_TYPE.itemsize))
            self._known.update(zip(batch, encoded.to_list()))

    def _safe_cuts(self, texts: Texts) -> np.ndarray:
        """Find split offsets before word-adjacent spaces or newlines and trailing punctuation."""
        is_split = np.zeros(len(texts.data) + 1, bool)
        is_split[1:-1] = texts.among(_VISIBLE_ASCII)[:-1] & texts.among(b" \n")[1:]
        is_split[1:-1] |= (
            texts.among(_LETTERS_AND_DIGITS)[:-1] & texts.among(_PUNCTUATION)[1:]
        )
        is_split[:-2] |= (texts.data[:-1] == ord(" ")) & texts.among(
            _NON_SPACE_LEAD_BYTES
        )[1:]
        data = texts.data.tobytes()
        for token in self._added:
            offset = data.find(token)
            while offset >= 0:
                # An added token ends the preceding text, changing how its trailing spaces split.
                is_split[max(offset - 1, 0) : offset + len(token)] = False
                offset = data.find(token, offset + 1)
        is_split[texts.bounds] = True
        return np.flatnonzero(is_split)


def _uses_regex_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    context_flags = ("lstrip", "rstrip", "single_word")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        )
        and not any(
            re.fullmatch(" ?[A-Za-z]*", token["content"])
            for token in config["added_tokens"]
        )
    )
