"""Pack tokenised documents into training sequences using bounded-space online best-fit."""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwise.llm.arrays import lengths_to_offsets, concat_ranges
from tillwise.llm.batches import (
    Batches,
    ColumnArrays,
    map_batches,
    text_column,
    rebatch_by_text_size,
)
from tillwise.llm.byte_pairs import ID_TYPE, Encoder
from tillwise.llm.texts import Texts
from tillwise.llm.vocabularies import read_vocabulary

CAPACITY = 2048
MAX_OPEN_BINS = 1024
DOCUMENTS_PER_STREAM = 16_384
_SLICE_BYTES = 2 << 20


class OpenBins:
    """Best-fit bin packer that keeps at most `limit` bins open.

    Bit `f` of a bitmask is set while any open bin has exactly `f` free slots, so finding the best
    fit or the fullest bin is a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_sizes = 0
        self._bins: dict[int, list[int]] = defaultdict(list)
        self._open = 0
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the fullest bin that fits it; return the bin id and the item's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._free_sizes >> length:
            free_slots = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_slots)
        else:
            if self._open == self._limit:
                self._take(_lowest_bit(self._free_sizes))
            bin_id, free_slots = self._opened, self._capacity
            self._opened += 1
        if free_slots > length:
            self._bins[free_slots - length].append(bin_id)
            self._free_sizes |= 1 << (free_slots - length)
            self._open += 1
        return bin_id, self._capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bin_id = self._bins[free_slots].pop()
        if not self._bins[free_slots]:
            self._free_sizes ^= 1 << free_slots
        self._open -= 1
        return bin_id


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    open_bins: int = MAX_OPEN_BINS,
    with_ids: bool = True,
) -> DataFrame:
    """Run `tokenize_and_chunk` and `pack`, returning each chunk with its placement and token checksum.

    If `with_ids` is false, only the packing plan is returned and no tokens are shuffled. One packer
    runs per `DOCUMENTS_PER_STREAM` documents, and each leaves only its last few sequences underfilled.
    """
    chunks = tokenize_and_chunk(docs, tokenizer_path, capacity).withColumn(
        "ids_crc32", crc32("ids")
    )
    num_partitions = max(1, ceil(docs.count() / DOCUMENTS_PER_STREAM))
    packed = pack(
        chunks if with_ids else chunks.drop("ids"), num_partitions, capacity, open_bins
    )
    return packed.select(*packed.drop("ids").columns, "ids") if with_ids else packed


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each row, append `eos_id`, and split into chunks of at most `capacity` tokens.

    Returns only `doc_id`, `piece`, `start`, `length` and `ids` (little-endian 32-bit). The first
    chunk holds the remainder; the rest are full. A null or empty text yields only the EOS token.
    Duplicate rows and rows with a null id are processed like any other.
    """
    vocabulary = read_vocabulary(tokenizer_path, "byte_bpe_50k.json")

    def chunk_batches(batches: Batches) -> Iterator[ColumnArrays]:
        encoder = None
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            encoder = encoder or Encoder(vocabulary)
            ids, offsets = encoder.encode(Texts.of(batch["text"]))
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // capacity)
            rows = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            ends = (
                token_counts[rows] - (chunk_counts[rows] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield {
                "doc_id": batch["doc_id"].take(rows),
                "piece": chunk_indices,
                "start": ends - lengths,
                "length": lengths,
                "ids": Texts(
                    ids.view(np.uint8), lengths_to_offsets(lengths * ID_TYPE.itemsize)
                ).to_arrow(),
            }

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_column().alias("text")
    )
    return map_batches(
        texts,
        "doc_id long, piece int, start long, length long, ids binary",
        chunk_batches,
    )


def pack(
    chunks: DataFrame,
    num_partitions: int,
    capacity: int = CAPACITY,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `tokenize_and_chunk`; `ids` is optional.

    Chunks are hash-partitioned across `num_partitions` packers, so the result is independent of
    input partitioning and retries. Each packer buffers `open_bins` chunks and places them longest
    first. If a chunk fits none of its `open_bins` sequences, it closes the fullest and opens another.
    """
    if open_bins < 1:
        raise ValueError("at least one bin must be open")
    chunks = chunks.drop("sequence_id", "offset")
    schema = (
        StructType([*chunks.schema]).add("sequence_id", "long").add("offset", "long")
    )

    def pack_partition(batches: Batches) -> Batches:
        bins = OpenBins(capacity, open_bins)
        for batch in _rebatch(batches, open_bins):
            lengths = batch["length"].to_numpy()
            order = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(batch), 2), np.int64)
            placements[order] = [
                bins.place(length) for length in lengths[order].tolist()
            ]
            sequence_ids = (
                placements[:, 0] * num_partitions + batch["sequence_id"].to_numpy()
            )
            new_columns = [pa.array(sequence_ids), pa.array(placements[:, 1])]
            yield pa.record_batch(
                [*batch.columns[:-1], *new_columns], names=schema.names
            )

    # Partition p assigns sequence ids p, p + num_partitions, p + 2 * num_partitions and so on.
    chunk_hash = xxhash64("doc_id", "piece")
    return (
        chunks.withColumn(
            "sequence_id", pmod(chunk_hash, lit(num_partitions)).cast("int")
        )
        .repartitionById(num_partitions, "sequence_id")
        .sortWithinPartitions(chunk_hash, "doc_id", "piece", "length")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus `doc_ids` and `offsets` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _rebatch(batches: Batches, batch_size: int) -> Batches:
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        aligned_length = len(batch) - len(batch) % batch_size
        yield from (
            batch.slice(start, batch_size)
            for start in range(0, aligned_length, batch_size)
        )
        remainder = [batch.slice(aligned_length)]
    yield from filter(len, remainder)
