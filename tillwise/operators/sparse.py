"""Sparse customer-by-product matrices for NumPy linear algebra inside Spark tasks.

Data is partitioned by customer, and each task processes one Arrow batch at a time. Arrays that are
broadcast or collected scale with the number of products, never with the number of customers.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, struct, when

# Size limits in 8-byte values for a broadcast model, a task's dense block and a cache-sized chunk.
MAX_MODEL_VALUES = 2**24
BLOCK_VALUES = 2**20
STEP_VALUES = 2**17

MAX_FAN_IN = 256
# Session config key that overrides `MAX_MODEL_VALUES`, for machines with more or less memory.
MODEL_LIMIT_SETTING = "spark.tillwise.maxModelValues"


class ModelTooLargeError(ValueError):
    """Raised when a model would exceed the broadcast size limit."""


def get_model_size_limit() -> int:
    """Return the maximum number of values that may be collected and broadcast at once."""
    return int(
        SparkSession.active().conf.get(MODEL_LIMIT_SETTING, str(MAX_MODEL_VALUES))
    )


def is_within_model_limit(values: int) -> bool:
    """Return whether the given number of values may be collected and broadcast."""
    return values <= get_model_size_limit()


def check_model_size(values: int, description: str) -> None:
    """Fail fast, before a collect or broadcast, if `values` exceeds `get_model_size_limit()`."""
    if not is_within_model_limit(values):
        raise ModelTooLargeError(
            f"{description} would hold {values:,} values, over the limit of {get_model_size_limit():,}; raise "
            f"{MODEL_LIMIT_SETTING}, or map product_id to a coarser item such as the brand"
        )


def collect_entries(
    cells: DataFrame,
    value: Column | str,
    *keys: str,
    only: Column | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Group cells by customer and `keys` into `entries` of product, value and `extra` columns.

    The caller must bound the number of products. Cells that fail the `only` predicate are omitted
    from `entries`, but their group still produces a row.
    """
    value = col(value) if isinstance(value, str) else value
    entry = struct("product_id", value.alias("value"), *extra)
    entries = collect_list(entry if only is None else when(only, entry))
    # Map-side aggregation does not reduce shuffle size for lists, so repartition the raw cells.
    group_keys = ["customer_id", *keys]
    return (
        cells.repartition(*group_keys).groupBy(group_keys).agg(entries.alias("entries"))
    )


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`; oversized items get their own."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        limit = ends[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def index_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each item's 0-based index within its run of equal values."""
    index = np.arange(len(values))
    return index - np.maximum.accumulate(
        np.where(values != np.roll(values, 1), index, 0)
    )


class SparseRows(NamedTuple):
    """A batch of customer vectors in compressed sparse row (CSR) format.

    Row i holds `values[offsets[i]:offsets[i + 1]]`, and `slots` holds their column indices.
    """

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: pa.ListArray, products: pd.Index) -> "SparseRows":
        """Build a matrix from `entries` with `products` as its columns, ignoring other products."""
        flattened = entries.flatten()
        offsets = np.concatenate([[0], entries.value_lengths().to_numpy().cumsum()])
        column_indices = products.get_indexer(flattened.field("product_id").to_numpy())
        return cls(offsets, column_indices, flattened.field("value").to_numpy()).keep(
            column_indices >= 0
        )

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.offsets)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per entry in that row."""
        return np.repeat(row_values, self.lengths)

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return self.spread(np.arange(self.height))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the given per-entry values within each row."""
        sums = np.zeros(self.height)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            entry_values, self.offsets[:-1][non_empty], dtype=float
        )
        return sums

    def keep(self, mask: np.ndarray) -> "SparseRows":
        """Filter entries by a boolean mask, preserving all rows."""
        prefix_counts = np.concatenate([[0], mask.cumsum()])
        return SparseRows(
            prefix_counts[self.offsets], self.slots[mask], self.values[mask]
        )

    def part(self, row_slice: slice) -> "SparseRows":
        """Return a contiguous slice of rows."""
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        entry_slice = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.slots[entry_slice], self.values[entry_slice]
        )

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        offsets = np.concatenate([[0], lengths.cumsum()])
        entries = np.arange(offsets[-1]) + np.repeat(
            self.offsets[indices] - offsets[:-1], lengths
        )
        return SparseRows(offsets, self.slots[entries], self.values[entries])

    def parts(self, width: int) -> Iterator[tuple[slice, "SparseRows"]]:
        """Yield (slice, chunk) pairs sized so a dense `width`-column result fits `BLOCK_VALUES`."""
        for row_slice in iter_bounded_slices(np.full(self.height, width), BLOCK_VALUES):
            yield row_slice, self.part(row_slice)

    def dense(self, width: int) -> np.ndarray:
        """Convert to a dense matrix with `width` columns."""
        matrix = np.zeros((self.height, width))
        matrix[self.owners(), self.slots] = self.values
        return matrix

    def transposed(self, width: int) -> "SparseRows":
        """Return the transpose, with one row for each of this matrix's `width` columns."""
        order = np.argsort(self.slots.astype(np.min_scalar_type(width)), kind="stable")
        offsets = np.concatenate(
            [[0], np.bincount(self.slots, minlength=width).cumsum()]
        )
        return SparseRows(offsets, self.owners()[order], self.values[order])

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per column of this matrix."""
        result = np.zeros((self.height, matrix.shape[1]))
        lengths = self.lengths
        # Stack rows of equal length into a batched matrix multiplication.
        for length in np.unique(lengths[lengths > 0]):
            matching_rows = np.flatnonzero(lengths == length)
            chunk_size = max(1, STEP_VALUES // (length * max(1, matrix.shape[1])))
            for rows in np.split(
                matching_rows, range(chunk_size, len(matching_rows), chunk_size)
            ):
                entries = self.offsets[rows, None] + np.arange(length)
                result[rows] = (
                    self.values[entries][:, None] @ matrix[self.slots[entries]]
                )[:, 0]
        return result

    def rough_dot(self, matrix: np.ndarray) -> np.ndarray:
        """Return the transpose of `dot` in float32. Fastest when rows are sorted by length."""
        matrix = np.ascontiguousarray(matrix, np.float32)
        values = self.values.astype(np.float32)
        width, lengths = matrix.shape[1], self.lengths
        result = np.zeros((width, self.height), np.float32)
        run_starts = np.flatnonzero(np.diff(lengths, prepend=-1)).tolist()
        for start, stop in pairwise([*run_starts, self.height]):
            length = int(lengths[start])
            chunk_size = max(1, STEP_VALUES // max(1, length * width))
            for first_row in range(start, stop, chunk_size):
                num_rows = min(chunk_size, stop - first_row)
                entries = slice(
                    self.offsets[first_row], self.offsets[first_row + num_rows]
                )
                gathered = matrix.take(self.slots[entries], axis=0).reshape(
                    num_rows, length, width
                )
                sums = values[entries].reshape(num_rows, 1, length) @ gathered
                result[:, first_row : first_row + num_rows] = sums[:, 0].T
        return result

    def add_products(
        self, tile: np.ndarray, partners: "SparseRows | None" = None
    ) -> None:
        """Add `self.T @ partners` to `tile` in place. Both matrices must hold the same customers.

        If `partners` is None, each entry is multiplied by the subsequent entries in its row, so a
        pair's sum is split between `tile[a, b]` and `tile[b, a]`.
        """
        right = self if partners is None else partners
        next_indices = np.arange(1, len(self.slots) + 1)
        starts = next_indices if partners is None else self.spread(right.offsets[:-1])
        pair_counts = self.spread(right.offsets[1:]) - starts
        for chunk in iter_bounded_slices(pair_counts, STEP_VALUES):
            sizes = pair_counts[chunk]
            right_indices = np.arange(sizes.sum()) + np.repeat(
                starts[chunk] - sizes.cumsum() + sizes, sizes
            )
            flat_indices = (
                np.repeat(self.slots[chunk] * tile.shape[1], sizes)
                + right.slots[right_indices]
            )
            terms = np.repeat(self.values[chunk], sizes) * right.values[right_indices]
            np.add.at(tile.reshape(-1), flat_indices, terms)


def broadcast_model(df: DataFrame, *arrays) -> Broadcast:
    """Check the total size of `arrays`, then broadcast them using the SparkContext of `df`.

    The total may be three times the model size limit, so a maximum-size model can include two
    auxiliary arrays of the same size, such as its scaling parameters.
    """
    check_model_size(ceil(sum(map(np.size, arrays)) / 3), "each third of a broadcast")
    return df.sparkSession.sparkContext.broadcast(arrays)


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[..., np.ndarray], size: int, *model_arrays
) -> np.ndarray:
    """Sum `batch_fn(batch, *model_arrays)` over all Arrow batches of `df`.

    `batch_fn` must return a flat array of `size` values. Partial sums are merged by tree
    aggregation, so neither a task nor the driver receives more of them than fit in memory.
    """
    broadcast = broadcast_model(df, *model_arrays)
    fan_in = int(np.clip(2 * MAX_MODEL_VALUES // max(size, 1), 2, MAX_FAN_IN))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_and_serialize(
            batch_fn(batch, *broadcast.value) for batch in batches
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_and_serialize(
            np.frombuffer(partial.as_py()) for b in batches for partial in b["partial"]
        )

    partials = df.mapInArrow(sum_partition, "partial binary")
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > fan_in:
        num_partitions = ceil(num_partitions / fan_in)
        partials = partials.repartition(num_partitions).mapInArrow(
            merge_partials, "partial binary"
        )
    try:
        return sum(
            (np.frombuffer(row.partial) for row in partials.collect()), np.zeros(size)
        )
    finally:
        broadcast.destroy()


@contextmanager
def repeated_passes(
    vectors: DataFrame, products: pd.Index
) -> Iterator[Callable[..., np.ndarray]]:
    """Cache `vectors` as serialized CSR blocks and yield a function that runs one pass over them.

    Call the function like `sum_over_batches`, omitting `df`. Its `batch_fn` receives `SparseRows`
    sorted by row length. If an executor is lost, its blocks are recomputed from `vectors`.
    """
    broadcast = broadcast_model(vectors, products)
    index_dtype = np.min_scalar_type(len(products))

    # Every pass transfers all blocks to Python, so dictionary-encode the values and use the
    # smallest dtypes for the codes and column indices.
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = SparseRows.of(batch["entries"], *broadcast.value)
            rows = rows.take(np.argsort(rows.lengths, kind="stable"))
            codes, values = pd.factorize(
                rows.values.astype(float), use_na_sentinel=False
            )
            arrays = {
                "offsets": rows.offsets.astype(np.int64),
                "slots": rows.slots.astype(index_dtype),
                "codes": codes.astype(np.min_scalar_type(len(values))),
                "values": values,
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def deserialize(block: dict[str, bytes]) -> SparseRows:
        values = np.frombuffer(block["values"])
        codes = np.frombuffer(block["codes"], np.min_scalar_type(len(values)))
        column_indices = np.frombuffer(block["slots"], index_dtype).astype(np.intp)
        return SparseRows(
            np.frombuffer(block["offsets"], np.int64),
            column_indices,
            values.take(codes),
        )

    def run_pass(batch_fn: Callable[..., np.ndarray], size: int, *arrays) -> np.ndarray:
        def sum_blocks(batch: pa.RecordBatch, *arrays) -> np.ndarray:
            return sum(
                batch_fn(deserialize(block), *arrays) for block in batch.to_pylist()
            )

        return sum_over_batches(blocks, sum_blocks, size, *arrays)

    schema = "offsets binary, slots binary, codes binary, values binary"
    blocks = vectors.mapInArrow(serialize, schema).persist()
    try:
        yield run_pass
    finally:
        blocks.unpersist()
        broadcast.destroy()


def _sum_and_serialize(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for array in arrays:
        total = array.astype(float) if total is None else total + array
    if total is not None:
        yield pa.record_batch({"partial": [total.tobytes()]})
