"""A run-length Burrows-Wheeler index of one shard of phrases, and their matching statistics.

The layout follows Gagie, Navarro and Prezza ("Fully Functional Suffix Trees and Optimal Text
Searching in BWT-Runs Bounded Space", 2020): the BWT is run-length encoded, and the suffix array is
sampled only at run boundaries.
"""

from collections.abc import Iterator

import numpy as np

from tillwise.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from tillwise.llm.texts import Texts

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 256


class RunIndex:
    """Run-length BWT index of phrases, each with a unique terminator that sorts before all bytes.

    Stores a few integers per run and one bit per row, but neither the text nor the suffix array.
    """

    def __init__(self, phrases: Texts):
        num_phrases = len(phrases)
        symbols = np.insert(
            phrases.data.astype(np.int64) + num_phrases,
            phrases.bounds[1:],
            range(num_phrases),
        )
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        run_offsets = find_run_offsets(bwt)
        first_samples = suffixes[run_offsets[:-1]]
        last_samples = suffixes[run_offsets[1:] - 1]

        # The LF mapping sends the runs, ordered by symbol, to consecutive ranges covering all rows.
        runs_by_symbol = _sort_keys_with_positions(
            bwt[run_offsets[:-1]], np.arange(len(run_offsets) - 1)
        )[1]
        self._lengths = phrases.lengths
        self._run_starts = run_offsets[:-1]
        is_run_start = np.zeros(len(symbols) // 64 * 64 + 64, bool)
        is_run_start[self._run_starts] = True
        self._start_bits = np.packbits(is_run_start, bitorder="little").view("<u8")
        self._runs_before = lengths_to_offsets(
            np.bitwise_count(self._start_bits).astype(np.int64)
        )
        self._targets = np.empty(len(runs_by_symbol), np.int64)
        self._targets[runs_by_symbol] = lengths_to_offsets(
            np.diff(run_offsets)[runs_by_symbol]
        )[:-1]
        # A run's first row thus maps to just after the last row of the previous run in that order.
        self._restarts = np.zeros(len(runs_by_symbol), np.int64)
        self._restarts[runs_by_symbol[1:]] = _common_prefix_lengths(
            symbols,
            first_samples[runs_by_symbol[1:]] - 1,
            last_samples[runs_by_symbol[:-1]] - 1,
        )

    @property
    def run_count(self) -> int:
        """The number of runs in the BWT."""
        return len(self._run_starts)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse all phrases backwards through the index, one byte per step.

        Each step yields the current suffix length, the ids of phrases at least that long, the BWT
        rows of their suffixes, and each row's longest common prefix (LCP) length with the previous
        row. Within a run the LCP grows by one; at a run start it resets to a value precomputed from
        the suffix array samples.
        """
        phrase_ids = np.arange(len(self._lengths))
        rows = phrase_ids
        lcp = np.zeros(len(phrase_ids), np.int64)
        for length in range(1, self._lengths.max(initial=0) + 1):
            is_active = self._lengths[phrase_ids] >= length
            phrase_ids = phrase_ids[is_active]
            rows = rows[is_active]
            lcp = lcp[is_active]
            run_ids = self._runs_of(rows)
            offsets_in_run = rows - self._run_starts[run_ids]
            lcp = np.where(offsets_in_run > 0, lcp + 1, self._restarts[run_ids])
            rows = self._targets[run_ids] + offsets_in_run
            yield length, phrase_ids, rows, lcp

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        shifts = (~rows & 63).view(np.uint64)
        rank_in_word = np.bitwise_count(self._start_bits[word_indices] << shifts)
        return self._runs_before[word_indices] + rank_in_word - 1


def first_occurrences(phrases: Texts, width: int) -> np.ndarray:
    """Return the first position in `phrases.data` of each distinct substring of `width` bytes.

    Rows whose LCP with the previous row is at least `width` are flagged. Consecutive flagged rows
    and the row preceding them hold all occurrences of one substring; the minimum position is kept.
    """
    steps = [
        (rows, phrases.bounds[phrase_ids + 1] - length, lcp >= width)
        for length, phrase_ids, rows, lcp in RunIndex(phrases).matching_statistics()
        if length >= width
    ]
    if not steps:
        return np.zeros(0, np.int64)
    rows, positions, matches_previous = map(np.concatenate, zip(*steps))
    order = _sort_keys_with_positions(rows, np.arange(len(rows)))[1]
    return np.sort(
        np.minimum.reduceat(positions[order], np.flatnonzero(~matches_previous[order]))
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling; each pass re-sorts only the suffixes that are still tied.
    """
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"a shard may have {MAX_SYMBOLS} symbols, not {len(symbols)}")
    keys, prefix_length, _ = _packed_prefixes(symbols, 2 * _POSITION_BITS)
    suffixes, ranks = np.empty((2, len(symbols)), np.int64)
    positions = rows = np.arange(len(symbols))
    while len(positions):
        keys, positions = _sort_keys_with_positions(keys, positions)
        group_offsets = find_run_offsets(keys)
        sizes = np.diff(group_offsets)
        suffixes[rows], ranks[positions] = positions, rows[group_offsets[:-1]].repeat(
            sizes
        )
        tied = concat_ranges(group_offsets[:-1][sizes > 1], sizes[sizes > 1])
        positions, rows = positions[tied], rows[tied]
        keys = ranks[positions] << _POSITION_BITS | ranks[positions + prefix_length]
        prefix_length = 2 * prefix_length
    return suffixes


def _sort_keys_with_positions(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys with their positions. Packing both into one int64 is far faster than `argsort`."""
    packed = keys << _POSITION_BITS | positions
    packed.sort()
    return packed >> _POSITION_BITS, packed & ((1 << _POSITION_BITS) - 1)


def _packed_prefixes(symbols: np.ndarray, bits: int) -> tuple[np.ndarray, int, int]:
    """Return each suffix's prefix packed into `bits` bits, the prefix length and bits per symbol."""
    symbol_bits = max(8, int(symbols.max()).bit_length())
    prefixes = symbols.copy()
    prefix_length = bits // symbol_bits
    for offset in range(1, prefix_length):
        prefixes <<= symbol_bits
        prefixes[:-offset] |= symbols[offset:]
    return prefixes, prefix_length, symbol_bits


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of the suffixes at each pair of positions."""
    prefixes, prefix_length, symbol_bits = _packed_prefixes(symbols, 63)
    diffs = prefixes[left] ^ prefixes[right]
    lengths = np.zeros(len(left), np.int64)
    pairs, length = np.flatnonzero(diffs == 0), 0
    while len(pairs):
        lengths[pairs] = length = length + prefix_length
        next_diffs = prefixes[left[pairs] + length] ^ prefixes[right[pairs] + length]
        diffs[pairs], pairs = next_diffs, pairs[next_diffs == 0]
    for tail_length in range(1, prefix_length):
        lengths += diffs < 1 << tail_length * symbol_bits
    return lengths
