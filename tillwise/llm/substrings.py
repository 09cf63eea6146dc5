"""Substring deduplication: remove word sequences that occur in an earlier document.

Every document is split into fixed blocks of half a window, so any window contains a whole block.
Only those blocks are indexed, and the rolling hash at every word probes the index. Most probes
miss. Each hit and its matching block are extended to every full window that contains them, and
matching windows are then chained into maximal exact repeats.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    octet_length,
    sort_array,
    struct,
)

from tillwise.llm.arrays import (
    MIX_MULTIPLIER_A,
    range_coverage_mask,
    from_lists,
    owners,
    rolling_hashes,
    row_sums,
    window_starts,
)
from tillwise.llm.batches import (
    ColumnArrays,
    add_columns,
    select_texts_with_id,
    text_column,
)
from tillwise.llm.probing import HashEntries, find_earlier_matches
from tillwise.llm.steps import prefiltered_left_join, materialize, stored_job
from tillwise.llm.texts import Texts, Words
from tillwise.session import get_shuffle_partitions

WINDOW_WORDS = 13
# Maximum amount of text whose blocks, or repeated windows, a single task indexes.
TEXT_BYTES_PER_BUCKET = 32 << 20


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a `width`-word window that also occurs under a lower `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Adds `n_words`, `n_removed`,
    `kept_text` (original spacing preserved) and `repeats`: `start` and `length` in words, with the
    `source_id` and `source_start` of an earlier occurrence. Repeats within one document are kept,
    as are texts under `width` words; a null text gives empty results. Rows that share an id are one
    document and are not deduplicated against each other; a row with a null id is left intact.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    repeats = _find_maximal_repeats(select_texts_with_id(docs), width)
    annotated = prefiltered_left_join(docs.drop("repeats"), repeats, "doc_id")
    annotated = annotated.withColumn("repeats", coalesce("repeats", array()))
    schema = "n_words long, n_removed long, kept_text string"
    return add_columns(
        annotated, schema, _remove_repeated_spans, text_column(), "repeats"
    )


@stored_job
def _find_maximal_repeats(docs: DataFrame, width: int) -> DataFrame:
    """Return the list of maximal repeats for each document that has any."""
    block = (width + 1) // 2
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        ceil(total_bytes / TEXT_BYTES_PER_BUCKET),
    )
    hits = find_earlier_matches(
        docs,
        partial(_hash_rolling_blocks, block, num_buckets),
        num_buckets,
        list_references=True,
    )
    hit_positions = sort_array(collect_set("place")).alias("hits")
    hits = materialize(hits.repartition("doc_id").groupBy("doc_id").agg(hit_positions))
    matches = find_earlier_matches(
        docs.join(hits, "doc_id"),
        partial(_hash_extension_windows, width, block),
        num_buckets,
    )

    chain_window = Window.partitionBy("doc_id").orderBy("source_id", "shift", "place")
    start = F.min("place")
    length = F.max("place") - F.min("place") + width
    repeat = struct(
        start.alias("start"),
        length.alias("length"),
        "source_id",
        (start + col("shift")).alias("source_start"),
    )
    return (
        matches.selectExpr(
            "doc_id", "place", "source_id", "source_place - place AS shift"
        )
        .withColumn("chain", col("place") - dense_rank().over(chain_window))
        .groupBy("doc_id", "source_id", "shift", "chain")
        .agg(repeat.alias("repeat"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("repeat")).alias("repeats"))
    )


def _hash_rolling_blocks(
    block: int, num_buckets: int, batch: pa.RecordBatch
) -> HashEntries:
    """Hash the `block` words at every position, marking block-aligned positions as references.

    Hashes are truncated to 32 bits per bucket, as a false positive only costs the work to extend it.
    """
    words = Words.of(Texts.of(batch["text"]))
    starts, rows = window_starts(words.bounds, block)
    positions = starts - words.bounds[rows]
    dropped_bits = np.uint64(32 - num_buckets.bit_length())
    return HashEntries(
        hash=rolling_hashes(words.hashes(), block)[starts]
        >> dropped_bits
        << dropped_bits,
        check=np.zeros(len(starts), np.uint32),
        doc_id=batch["doc_id"].to_numpy()[rows],
        place=positions,
        is_reference=positions // block * block == positions,
    )


def _hash_extension_windows(
    width: int, block: int, batch: pa.RecordBatch
) -> HashEntries:
    """Hash each window around a hit to 96 bits, marking those around aligned hits as references."""
    words, (positions, offsets) = Words.of(Texts.of(batch["text"])), from_lists(
        batch["hits"]
    )
    hashes = words.hashes()
    positions = positions.to_numpy()
    hits = np.minimum(words.bounds[owners(offsets)] + positions, len(hashes) - 1)
    min_starts = np.maximum(hits - (width - block), 0)
    is_aligned = positions % block == 0
    starts, rows = window_starts(words.bounds, width)
    contains_hit = range_coverage_mask(min_starts, hits + 1, len(hashes))[starts]
    starts = starts[contains_hit]
    rows = rows[contains_hit]
    return HashEntries(
        hash=rolling_hashes(hashes, width)[starts],
        check=rolling_hashes(hashes, width, MIX_MULTIPLIER_A)[starts],
        doc_id=batch["doc_id"].to_numpy()[rows],
        place=starts - words.bounds[rows],
        is_reference=range_coverage_mask(
            min_starts[is_aligned], hits[is_aligned] + 1, len(hashes)
        )[starts],
    )


def _remove_repeated_spans(text: pa.Array, repeats: pa.Array) -> ColumnArrays:
    texts, (repeats, offsets) = Texts.of(text), from_lists(repeats)
    words, rows = Words.of(texts), owners(offsets)
    doc_ends = words.bounds[rows + 1]
    starts = np.minimum(
        words.bounds[rows] + repeats.field("start").to_numpy(), doc_ends
    )
    ends = np.minimum(starts + repeats.field("length").to_numpy(), doc_ends)
    # Removing a word also removes its trailing whitespace.
    byte_offsets = np.append(words.starts, len(texts.data))
    spans = (
        np.minimum(byte_offsets[indices], texts.bounds[rows + 1])
        for indices in (starts, ends)
    )
    return {
        "n_words": words.counts,
        "n_removed": row_sums(
            range_coverage_mask(starts, ends, len(words.starts)), words.bounds
        ),
        "kept_text": texts.keep(
            ~range_coverage_mask(*spans, len(texts.data))
        ).to_arrow(),
    }
