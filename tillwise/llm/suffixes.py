"""Suffix-array deduplication: remove every long byte string that occurs earlier in the corpus.

The corpus is too large to index in one task, so it is sharded by content. Each window of `width`
bytes has an anchor (its minimizer), the lowest hash among its shorter substrings, and consecutive
windows with the same anchor form a phrase. Identical windows share an anchor, so they go to the
same shard, and a phrase with a unique anchor need not be indexed. As in prefix-free parsing, a
shard stores each distinct phrase once. Its run-length index then finds the first occurrences.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lag,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillwise.llm.arrays import (
    MIX_MULTIPLIER_A,
    MIX_MULTIPLIER_B,
    lengths_to_offsets,
    from_lists,
    owners,
    concat_ranges,
    find_run_offsets,
    mix64,
    to_lists,
)
from tillwise.llm.batches import (
    Batches,
    ColumnArrays,
    add_columns,
    select_texts_with_id,
    map_batches,
    text_column,
    rebatch_by_text_size,
    rebatch_by_key,
)
from tillwise.llm.run_index import first_occurrences
from tillwise.llm.steps import salted_join, bitmap_prefilter, materialize, stored_job
from tillwise.llm.texts import Texts

WINDOW_BYTES = 100
MAX_WINDOW_BYTES = 10_000
SHARD_BYTES = 1 << 18
# Number of candidate anchor substrings per window; also the maximum number of windows per phrase.
_ANCHOR_CANDIDATES = 64
_SECTION_BYTES = 1 << 15

_POSITIONS_SCHEMA = "doc_id long, start int, windows int"
_REMOVAL_SCHEMA = "removed_spans array<struct<start: long, end: long>>, kept_bytes binary, kept_text string"


class Phrases(NamedTuple):
    """Runs of windows that share an anchor. `periodic` flags phrases in which the anchor repeats."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def remove_repeats(
    docs: DataFrame, width: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a `width`-byte window that also starts earlier in the corpus.

    Earlier means under a lower `doc_id`, or at a lower offset in the same text; windows never span
    documents. Adds `removed_spans` (byte offsets), the remaining `kept_bytes`, and `kept_text`,
    which also preserves any character that a span would split. A text shorter than `width` is left
    intact, and a null text gives empty results. Rows that share an id are one document and are not
    deduplicated against each other; a row with a null id is left intact.
    """
    if not 2 <= width <= MAX_WINDOW_BYTES:
        raise ValueError(f"width must be from 2 to {MAX_WINDOW_BYTES}")
    edges = _find_repeated_windows(select_texts_with_id(docs), width, shard_bytes)
    # Reuse the output column's name so the edges cannot collide with any of the caller's columns.
    edges = edges.withColumnRenamed("edges", "removed_spans")
    annotated = docs.drop("removed_spans").join(edges, "doc_id", "left")
    return add_columns(
        annotated,
        _REMOVAL_SCHEMA,
        partial(_remove_repeated_spans, width),
        text_column(),
        "removed_spans",
    )


@stored_job
def _find_repeated_windows(docs: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Return each document's `edges`: alternating starts and ends of runs of repeated windows."""
    choices = max(1, min(_ANCHOR_CANDIDATES, 2 * width // 3))
    candidates = _find_candidate_phrases(docs, width, choices)
    first_windows = _find_first_occurrence_windows(
        _build_phrase_dictionary(docs, candidates, width), width, choices, shard_bytes
    )

    def to_edge_deltas(spans: DataFrame, delta_col: str) -> DataFrame:
        stack_expr = f"stack(2, start, 1, start + windows, -1) AS (edge, {delta_col})"
        return spans.selectExpr("doc_id", stack_expr)

    edge_window = Window.partitionBy("doc_id").orderBy("edge")
    is_repeated = (F.sum("suspect").over(edge_window) > 0) & (
        F.sum("first").over(edge_window) == 0
    )
    return (
        to_edge_deltas(candidates, "suspect")
        .unionByName(to_edge_deltas(first_windows, "first"), allowMissingColumns=True)
        .fillna(0)
        .groupBy("doc_id", "edge")
        .agg(F.sum("suspect").alias("suspect"), F.sum("first").alias("first"))
        .filter("suspect != 0 OR first != 0")
        .withColumn("is_repeated", is_repeated)
        .withColumn("was_repeated", lag("is_repeated", default=False).over(edge_window))
        .filter("is_repeated != was_repeated")
        .groupBy("doc_id")
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )


@stored_job
def _find_candidate_phrases(docs: DataFrame, width: int, choices: int) -> DataFrame:
    """Return the positions of phrases whose anchor occurs more than once in the corpus."""

    def parse_phrases(batches: Batches) -> Iterator[ColumnArrays]:
        for batch in rebatch_by_text_size(batches):
            texts = Texts.of(batch["text"])
            phrases = split_into_phrases(texts, width, choices)
            lengths = phrases.windows + width - 1
            length_range = range(width, width + choices)
            yield {
                "doc_id": batch["doc_id"].take(phrases.rows),
                "start": phrases.starts - texts.bounds[phrases.rows],
                "windows": phrases.windows,
                "anchor": phrases.anchors,
                "content": _hash_spans(
                    texts.data, phrases.starts, lengths, length_range
                ),
            }

    def extract_anchors(batches: Batches) -> Iterator[ColumnArrays]:
        for batch in rebatch_by_text_size(batches):
            phrases = split_into_phrases(Texts.of(batch["text"]), width, choices)
            yield {"anchor": phrases.anchors, "times": phrases.periodic + 1}

    anchors = map_batches(
        docs.select("text"), "anchor long, times byte", extract_anchors
    )
    repeated_anchors = materialize(
        anchors.groupBy("anchor").agg(F.sum("times").alias("size")).filter("size > 1")
    )
    # Parsing again is cheaper than materializing every phrase in the corpus.
    parsed = map_batches(
        docs, f"{_POSITIONS_SCHEMA}, anchor long, content long", parse_phrases
    )
    prefiltered = bitmap_prefilter(parsed, repeated_anchors, "anchor")
    return salted_join(prefiltered, repeated_anchors, ["anchor"], "doc_id").drop("size")


def _build_phrase_dictionary(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return the first position and the `text` of each distinct phrase."""
    first_positions = (
        candidates.groupBy("anchor", "content", "windows")
        .agg(F.min(struct("doc_id", "start")).alias("place"))
        .groupBy("place.doc_id")
        .agg(collect_list(struct("anchor", "place.start", "windows")).alias("wanted"))
    )

    def extract_phrases(batches: Batches) -> Iterator[ColumnArrays]:
        for batch in rebatch_by_text_size(batches):
            texts, (spans, offsets) = Texts.of(batch["text"]), from_lists(
                batch["wanted"]
            )
            anchors, starts, window_counts = (
                field.to_numpy() for field in spans.flatten()
            )
            rows = owners(offsets)
            yield {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "anchor": anchors,
                "text": texts.excerpts(
                    texts.bounds[rows] + starts, window_counts + width - 1
                ).to_arrow(),
            }

    schema = "doc_id long, start int, anchor long, text binary"
    return materialize(
        map_batches(docs.join(first_positions, "doc_id"), schema, extract_phrases)
    )


def _find_first_occurrence_windows(
    phrases: DataFrame, width: int, choices: int, shard_bytes: int
) -> DataFrame:
    """Return the runs of windows in `phrases` that have no earlier occurrence.

    Phrases of a hot anchor that would overflow a shard are salted across several shards. First
    occurrences within a salted shard are re-split using longer anchors and compared again.
    Eventually an anchor is a whole window, which each shard emits only once, so the loop terminates.
    """
    per_shard = max(4, shard_bytes // (width + choices))
    resolved_dfs = []
    while True:
        anchor_counts = phrases.groupBy("anchor").agg(count("*").alias("size"))
        hot_anchors = materialize(anchor_counts.filter(col("size") > per_shard))
        salt = pmod(F.hash("doc_id", "start"), ceil(col("size") / per_shard))
        shards = (
            salted_join(phrases, hot_anchors, ["anchor"], "doc_id", "left")
            .withColumns(
                {"shard": xxhash64("anchor", salt), "salted": salt.isNotNull()}
            )
            .select("shard", "salted", "doc_id", "start", "text")
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        choices = max(1, choices // 4)
        search = partial(
            _search_shards, width=width, choices=choices, per_shard=per_shard
        )
        shard_results = materialize(
            map_batches(
                shards, f"{_POSITIONS_SCHEMA}, anchor long, text binary", search
            )
        )
        resolved_dfs.append(shard_results.filter("anchor IS NULL"))
        if hot_anchors.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs)
        phrases = shard_results.filter("anchor IS NOT NULL")


def _search_shards(
    batches: Batches, width: int, choices: int, per_shard: int
) -> Iterator[ColumnArrays]:
    """Yield runs of first-occurrence windows; those needing another pass have an anchor and text."""
    for shard in rebatch_by_key(batches, "shard", per_shard):
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        texts = Texts.of(shard["text"])
        doc_ids = shard["doc_id"].to_numpy()
        shifts = shard["start"].to_numpy() - texts.bounds[:-1]
        positions = first_occurrences(texts, width)
        run_offsets = find_run_offsets(positions - np.arange(len(positions)))
        starts = positions[run_offsets[:-1]]
        window_counts = np.diff(run_offsets)
        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        is_salted = shard["salted"].to_numpy(zero_copy_only=False)[rows]
        nulls = pa.nulls(np.count_nonzero(~is_salted))
        yield {
            "doc_id": doc_ids[rows[~is_salted]],
            "start": (starts + shifts[rows])[~is_salted],
            "windows": window_counts[~is_salted],
            "anchor": nulls,
            "text": nulls,
        }
        unresolved = texts.excerpts(
            starts[is_salted], window_counts[is_salted] + width - 1
        )
        shifts = (starts + shifts[rows])[is_salted] - unresolved.bounds[:-1]
        phrases = split_into_phrases(unresolved, width, choices)
        yield {
            "doc_id": doc_ids[rows[is_salted]][phrases.rows],
            "start": phrases.starts + shifts[phrases.rows],
            "windows": phrases.windows,
            "anchor": phrases.anchors,
            "text": unresolved.excerpts(
                phrases.starts, phrases.windows + width - 1
            ).to_arrow(),
        }


def split_into_phrases(texts: Texts, width: int, choices: int) -> Phrases:
    """Assign every window of the texts to exactly one phrase."""
    anchor_length = width - choices + 1
    total_windows = max(len(texts.data) - width + 1, 0)
    change_points, anchor_starts = _find_anchor_positions(
        texts.data, anchor_length, choices
    )
    anchors = _hash_spans(
        texts.data,
        anchor_starts,
        anchor_length,
        range(anchor_length, anchor_length + 1),
    )
    text_boundaries = np.concatenate([texts.bounds, texts.bounds - width + 1]).clip(
        0, total_windows
    )
    run_offsets = np.sort(
        np.concatenate([change_points[find_run_offsets(anchors)[:-1]], text_boundaries])
    )
    phrases_per_run = -(-np.diff(run_offsets) // choices)
    starts = (
        np.repeat(run_offsets[:-1], phrases_per_run)
        + concat_ranges(0, phrases_per_run) * choices
    )
    window_counts = np.diff(starts, append=total_windows)
    rows = owners(np.searchsorted(starts, texts.bounds))
    in_bounds = starts + width <= texts.bounds[rows + 1]
    rows, starts, window_counts = (
        rows[in_bounds],
        starts[in_bounds],
        window_counts[in_bounds],
    )
    first, last = (
        np.searchsorted(change_points, ends) - 1
        for ends in (starts + 1, starts + window_counts)
    )
    return Phrases(rows, starts, window_counts, anchors[first], periodic=first != last)


def _find_anchor_positions(
    data: np.ndarray, anchor_length: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions at which the anchor changes, and the start of each new anchor.

    Candidate substrings are ranked by a hash of their two ends, with ties going to the leftmost.
    The data is processed in chunks that fit in the CPU cache.
    """
    packed = _sliding_uint64(data, anchor_length)
    tail_offset = max(anchor_length - 8, 0)
    positions = np.arange(_SECTION_BYTES + choices, dtype=np.uint64)
    position_mask = np.uint64(2**32 - 1)
    change_points = [positions[:0].view(np.int64)]
    anchor_starts = [positions[:0].view(np.int64)]
    for start in range(0, len(data) - anchor_length - choices + 2, _SECTION_BYTES):
        end = min(start + _SECTION_BYTES + choices - 1, len(data) - anchor_length + 1)
        min_keys = (
            packed[start:end] * MIX_MULTIPLIER_A
            + packed[start + tail_offset : end + tail_offset] * MIX_MULTIPLIER_B
        )
        min_keys = min_keys & ~position_mask | positions[: end - start]
        span = 1
        while span < choices:
            step = min(span, choices - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        run_starts = find_run_offsets(min_keys)[:-1]
        change_points.append(start + run_starts)
        anchor_starts.append(
            start + (min_keys[run_starts] & position_mask).view(np.int64)
        )
    change_points = np.concatenate(change_points)
    anchor_starts = np.concatenate(anchor_starts)
    first_indices = find_run_offsets(anchor_starts)[:-1]
    return change_points[first_indices], anchor_starts[first_indices]


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, length_range: range
) -> np.ndarray:
    """Return a 64-bit hash of each byte span. All `lengths` must be within `length_range`."""
    step = min(8, length_range.start)
    packed = _sliding_uint64(data, step)
    last_starts = starts + lengths - step
    hashes = mix64(last_starts - starts)
    for offset in range(0, length_range[-1], step):
        hashes = (
            hashes ^ packed[np.minimum(starts + offset, last_starts)]
        ) * MIX_MULTIPLIER_A
        hashes = (hashes ^ hashes >> 32) * MIX_MULTIPLIER_B
    return mix64(hashes).view(np.int64)


def _sliding_uint64(data: np.ndarray, max_bytes: int) -> np.ndarray:
    """Read the eight bytes at every offset as a uint64, keeping at most the first `max_bytes`."""
    packed = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    return packed if max_bytes >= 8 else packed & np.uint64(256**max_bytes - 1)


def _remove_repeated_spans(width: int, text: pa.Array, edges: pa.Array) -> ColumnArrays:
    texts, (edges, offsets) = Texts.of(text), from_lists(edges)
    rows = owners(offsets // 2)
    edges = edges.to_numpy().astype(np.int64)
    starts, ends = np.minimum(
        [edges[::2], edges[1::2] + width - 1], texts.lengths[rows]
    )
    is_disjoint = np.ones(len(rows) + 1, bool)
    is_disjoint[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
    rows, starts, ends = (
        rows[is_disjoint[:-1]],
        starts[is_disjoint[:-1]],
        ends[is_disjoint[1:]],
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    def drop_spans(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        split_points = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), texts.bounds[-1:]]
        )
        kept_segments = Texts(texts.data, split_points).take(
            np.arange(0, len(split_points), 2)
        )
        return Texts(
            kept_segments.data,
            texts.bounds - lengths_to_offsets(ends - starts)[offsets],
        ).to_arrow()

    starts, ends = starts + texts.bounds[rows], ends + texts.bounds[rows]
    columns = {
        "removed_spans": to_lists(spans, offsets),
        "kept_bytes": drop_spans(starts, ends),
    }
    is_continuation_byte = np.append(texts.continues_character(), False)
    for _ in range(3):
        starts = starts + (is_continuation_byte[starts] & (starts < ends))
        ends = ends - (is_continuation_byte[ends] & (starts < ends))
    return columns | {"kept_text": drop_spans(starts, ends)}
