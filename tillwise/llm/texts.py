"""Batches of texts and their words, stored as contiguous byte arrays with offsets."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillwise.llm.arrays import lengths_to_offsets, concat_ranges, row_sums, mix64

WHITESPACE = b" \t\n\v\f\r"
_SHORT_TEXT = 32
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> Self:
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in `byte_values`."""
        table = bytearray(256)
        for value in byte_values:
            table[value] = 1
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def continues_character(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes."""
        return self.data & 0xC0 == 0x80

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return row_sums(mask, self.bounds)

    def keep(self, mask: np.ndarray) -> Self:
        """Return the texts with only the bytes selected by `mask`."""
        return Texts(self.data[mask], lengths_to_offsets(self.count(mask)))

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Extract byte ranges of `data` as separate texts."""
        return Texts(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def take(self, indices: np.ndarray) -> Self:
        """Return the texts at the given row indices, in that order."""
        return Texts.of(self.to_arrow().take(indices))

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Dictionary-encode the texts, returning the distinct values and each row's index."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy().astype(np.int64)

    def to_list(self) -> list[bytes]:
        """Return the texts as a list of `bytes`."""
        return self.to_arrow().to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per text. Short texts use a vectorized path, eight bytes per step."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        packed = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        rows = np.arange(len(self))
        starts = self.bounds[:-1]
        remaining = self.lengths
        hashes = mix64(remaining)
        for _ in range(_SHORT_TEXT // 8):
            chunks = packed[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            hashes[rows] = mix64(hashes[rows] ^ chunks)
            active = np.flatnonzero(remaining > 8)
            rows = rows[active]
            starts = starts[active] + 8
            remaining = remaining[active] - 8
        hashes[rows] = np.fromiter(
            map(xxh3_64_intdigest, self.take(rows).to_list()), np.uint64
        )
        return hashes


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: text `i` has words `bounds[i]:bounds[i + 1]`."""

    spellings: Texts
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, separators: bytes = WHITESPACE) -> Self:
        """Split texts on `separators` into non-empty words; `starts` are offsets in `texts.data`."""
        in_word = ~texts.among(separators)
        word_before = np.append(False, in_word)
        word_after = np.append(in_word, False)
        is_boundary = word_before != word_after
        is_boundary[texts.bounds] = True
        starts = np.flatnonzero(is_boundary & word_after)
        ends = np.flatnonzero(is_boundary & word_before)
        word_texts = Texts(texts.data[in_word], lengths_to_offsets(ends - starts))
        return cls(word_texts, starts, np.searchsorted(starts, texts.bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return self.spellings.hashes()
