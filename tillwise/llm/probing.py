"""Partitioned hash index lookups, with roughly one probe per word in the corpus.

One row per probe would be too expensive, so entries are shuffled in compressed blocks, one per hash
bucket and text chunk. Each task indexes one bucket's references and streams its probes against them.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.arrays import owners, concat_ranges, find_run_offsets, mix64
from tillwise.llm.batches import (
    Batches,
    ColumnArrays,
    map_batches,
    rebatch_by_text_size,
)

_CHUNK_BYTES = 8 << 20
# Hashes that occur more often than this in a chunk are hot keys, matched map-side where possible.
_COMMON_HASH_THRESHOLD = 8
_REFERENCES, _PROBES, _MATCHES = range(3)


class HashEntries(NamedTuple):
    """Hashes and their document positions. Entries match only if both `hash` and `check` are equal."""

    hash: np.ndarray
    check: np.ndarray
    doc_id: np.ndarray
    place: np.ndarray
    is_reference: np.ndarray

    def take(self, selection: np.ndarray) -> Self:
        """Select entries by boolean mask or index array."""
        return HashEntries(*(column[selection] for column in self))


_ENTRY_TYPES = ("<u8", "<u4", "<i8", "<i4", "?")
_MATCH_TYPES = {
    "doc_id": "<i8",
    "place": "<i4",
    "source_id": "<i8",
    "source_place": "<i4",
}


def find_earlier_matches(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], HashEntries],
    num_buckets: int,
    list_references: bool = False,
) -> DataFrame:
    """Return the `doc_id` and `place` of each entry that matches a reference with a lower `doc_id`.

    `source_id` and `source_place` locate the match. To prevent bucket skew, an entry with a hot hash
    is instead matched to the first equal entry in its chunk, whether or not that is a reference.
    If `list_references` is true, matched references are also returned, each as its own source.
    """
    schema = "bucket int, kind int, count int, content binary"
    blocks = map_batches(
        texts, schema, partial(_partition_entries, extract_entries, num_buckets)
    )
    partitioned = blocks.repartitionById(num_buckets, "bucket").sortWithinPartitions(
        "kind"
    )
    schema = "doc_id long, place int, source_id long, source_place int"
    return map_batches(partitioned, schema, partial(_probe_bucket, list_references))


def _partition_entries(
    extract_entries: Callable[[pa.RecordBatch], HashEntries],
    num_buckets: int,
    batches: Batches,
) -> Iterator[ColumnArrays]:
    for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
        entries = _sort_by_hash(
            _concat_entries(list(map(extract_entries, rebatch_by_text_size([chunk]))))
        )
        indices = np.flatnonzero(entries.is_reference)
        references = entries.take(indices)
        runs = find_run_offsets(references.hash, references.check)
        first_ids = np.minimum.reduceat(references.doc_id, runs[:-1])[owners(runs)]
        kinds = np.full(len(entries.hash), _PROBES, np.int8)
        kinds[indices[references.doc_id == first_ids]] = _REFERENCES

        runs = find_run_offsets(entries.hash, entries.check)
        long_runs = np.flatnonzero(np.diff(runs) > _COMMON_HASH_THRESHOLD)
        indices = concat_ranges(runs[long_runs], runs[long_runs + 1] - runs[long_runs])

        # For a hot hash, only the first and last documents still probe the index: the first to find
        # its own source, and the last to ensure that the earliest reference is marked as matched.
        hot_entries = entries.take(indices)
        runs = find_run_offsets(hot_entries.hash, hot_entries.check)
        sources = _earliest_per_hash(hot_entries, runs).take(owners(runs))
        last_ids = np.maximum.reduceat(hot_entries.doc_id, runs[:-1])[owners(runs)]
        is_local_match = (sources.doc_id < hot_entries.doc_id) & (
            hot_entries.doc_id < last_ids
        )
        is_local_match &= kinds[indices] == _PROBES
        kinds[indices[is_local_match]] = _MATCHES
        hot_entries = hot_entries.take(is_local_match)
        sources = sources.take(is_local_match)
        matches = hot_entries.doc_id, hot_entries.place, sources.doc_id, sources.place

        for kind in (_REFERENCES, _PROBES):
            selected = entries.take(np.flatnonzero(kinds == kind))
            yield _serialize_buckets(kind, selected.hash, selected, num_buckets)
        routing_hashes = np.repeat(
            mix64(hot_entries.doc_id[:1]), len(hot_entries.doc_id)
        )
        yield _serialize_buckets(_MATCHES, routing_hashes, matches, num_buckets)


def _probe_bucket(list_references: bool, batches: Batches) -> Iterator[ColumnArrays]:
    index = _ReferenceIndex([])
    for kind, group in groupby(_deserialize_buckets(batches), itemgetter(0)):
        blocks = map(itemgetter(1), group)
        if kind == _REFERENCES:
            # References are shuffled only once, then used both to build the index and to probe it.
            blocks = list(blocks)
            index = _ReferenceIndex([HashEntries(*block) for block in blocks])
        for block in blocks:
            matches = block if kind == _MATCHES else index.match(HashEntries(*block))
            yield dict(zip(_MATCH_TYPES, matches))
    if list_references:
        matched_references = index.hit_references()
        yield dict(
            zip(_MATCH_TYPES, (matched_references.doc_id, matched_references.place) * 2)
        )


class _ReferenceIndex:
    """Index of one bucket's references that tracks which were matched by a later document."""

    def __init__(self, blocks: list[HashEntries]):
        # A sentinel that sorts last and can never match avoids a bounds check in the binary search.
        sentinel = HashEntries(
            *(np.array([np.iinfo(dtype).max], dtype) for dtype in _ENTRY_TYPES[:-1]),
            [True]
        )
        references = _concat_entries([*blocks, sentinel])
        self._references = references.take(np.argsort(references.hash))
        self._runs = find_run_offsets(self._references.hash)
        self._firsts = _earliest_per_hash(self._references, self._runs)
        self._was_hit = np.zeros(len(self._runs) - 1, bool)

    def match(self, probes: HashEntries) -> tuple[np.ndarray, ...]:
        slots = np.searchsorted(self._firsts.hash, probes.hash)
        candidates = np.flatnonzero(self._firsts.hash[slots] == probes.hash)
        probes = probes.take(candidates)
        sources = self._firsts.take(slots[candidates])
        hits = (sources.check == probes.check) & (sources.doc_id < probes.doc_id)
        self._was_hit[slots[candidates[hits]]] = True
        return (
            probes.doc_id[hits],
            probes.place[hits],
            sources.doc_id[hits],
            sources.place[hits],
        )

    def hit_references(self) -> HashEntries:
        return self._references.take(self._was_hit[owners(self._runs)])


def _concat_entries(parts: list[HashEntries]) -> HashEntries:
    columns = zip(zip(*parts), _ENTRY_TYPES)
    return HashEntries(
        *(
            np.concatenate(arrays, dtype=dtype, casting="unsafe")
            for arrays, dtype in columns
        )
    )


def _sort_by_hash(entries: HashEntries) -> HashEntries:
    """Sort by the high hash bits, packing row indices into the low bits; much faster than argsort."""
    index_mask = np.uint64((1 << len(entries.hash).bit_length()) - 1)
    keys = entries.hash & ~index_mask | np.arange(len(entries.hash), dtype=np.uint64)
    keys.sort()
    return entries.take((keys & index_mask).view(np.int64))


def _earliest_per_hash(entries: HashEntries, runs: np.ndarray) -> HashEntries:
    """Return the entry with the lowest (`doc_id`, `place`) in each run of equal hashes."""
    ids = np.minimum.reduceat(entries.doc_id, runs[:-1])
    positions = np.where(
        entries.doc_id == ids[owners(runs)], entries.place, np.iinfo(np.int32).max
    )
    positions = np.minimum.reduceat(positions, runs[:-1])
    return entries.take(runs[:-1])._replace(doc_id=ids, place=positions)


def _serialize_buckets(
    kind: int, hashes: np.ndarray, columns: tuple[np.ndarray, ...], num_buckets: int
) -> ColumnArrays:
    """Encode one block per bucket, using a byte-stream-split layout to improve compression."""
    bucket_ids = (hashes >> np.uint64(32)).view(np.int64) * num_buckets >> 32
    runs = find_run_offsets(bucket_ids)
    byte_planes = [
        column.view(np.uint8).reshape(-1, column.itemsize).T for column in columns
    ]
    payloads = [
        pa.compress(
            b"".join(planes[:, start:end].copy() for planes in byte_planes),
            "zstd",
            asbytes=True,
        )
        for start, end in pairwise(runs)
    ]
    return {
        "bucket": bucket_ids[runs[:-1]],
        "kind": np.full(len(payloads), kind),
        "count": np.diff(runs),
        "content": pa.array(payloads, pa.binary()),
    }


def _deserialize_buckets(batches: Batches) -> Iterator[tuple[int, list[np.ndarray]]]:
    for batch in batches:
        kinds = batch["kind"].to_pylist()
        counts = batch["count"].to_pylist()
        for kind, count, payload in zip(kinds, counts, batch["content"]):
            dtypes = _MATCH_TYPES.values() if kind == _MATCHES else _ENTRY_TYPES
            columns = [np.empty(count, dtype) for dtype in dtypes]
            size = sum(column.nbytes for column in columns)
            data = np.frombuffer(
                pa.decompress(payload.as_buffer(), size, "zstd"), np.uint8
            )
            byte_planes = iter(data.reshape(-1, count))
            for column in columns:
                for plane in column.view(np.uint8).reshape(count, -1).T:
                    plane[:] = next(byte_planes)
            yield kind, columns
