"""Utilities for applying NumPy functions to a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.arrays import lengths_to_offsets, find_run_offsets

# Intermediate arrays are tens of times larger than the input text slice.
SLICE_SIZE = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

ColumnArrays = Mapping[str, np.ndarray | pa.Array]
Batches = Iterator[pa.RecordBatch]


def text_column() -> Column:
    """Return the `text` column cast to string, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id."""
    df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_column().alias("text")
    )
    return df.where(col("doc_id").isNotNull())


def iter_slices(column: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list column into row slices of about `target_size` bytes or elements."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    lengths = pc.list_value_length(column) if is_list else pc.binary_length(column)
    split_offsets = find_run_offsets(
        lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // target_size
    )
    return (slice(start, end) for start, end in pairwise(split_offsets.tolist()))


def rebatch_by_text_size(batches: Batches, target_size: int = SLICE_SIZE) -> Batches:
    """Split batches so that each holds about `target_size` bytes of `text`."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], target_size):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key: str, target_rows: int = 1) -> Batches:
    """Rebatch input sorted by `key` to about `target_rows` rows without splitting a key group.

    By default each batch holds one key. The caller must bound the number of rows per key.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        group_starts = find_run_offsets(batch[key].to_numpy())[:-1]
        split_offsets = group_starts[
            find_run_offsets(group_starts // target_rows)[:-1]
        ].tolist()
        yield from (batch[start:end] for start, end in pairwise(split_offsets))
        pending = [batch[split_offsets[-1] :]]
    yield from pending


def map_batches(
    df: DataFrame, schema: str, func: Callable[[Batches], Iterable[ColumnArrays]]
) -> DataFrame:
    """Map each partition to any number of rows; `func` yields arrays keyed by column name."""
    _limit_arrow_batch_size(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def add_columns(
    df: DataFrame,
    schema: str,
    func: Callable[..., ColumnArrays],
    *input_cols: Column | str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add or replace columns by applying `func` to slices of `input_cols`, one result per row.

    The first input, a string or list column, determines the slice boundaries. Only `input_cols`
    are sent to the Python worker.
    """
    _limit_arrow_batch_size(df)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @arrow_udf(output_schema)
    def compute_columns(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(
                func(*(column[row_slice] for column in columns)), arrow_schema
            )
            for row_slice in iter_slices(columns[0], slice_size)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Wrap the UDF in a generator so it runs once, even if a downstream filter uses its result.
    return df.select(
        *columns_except(df, output_schema.names),
        inline(array(compute_columns(*input_cols))),
    )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns of `df` except `names`, quoted to handle special characters."""
    return [
        col("`" + name.replace("`", "``") + "`") for name in df.drop(*names).columns
    ]


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the Arrow batch size unless already configured, as each batch is copied several times."""
    if not df.sparkSession.conf.get(_BATCH_SETTING, None):
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _to_record_batch(columns: ColumnArrays, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)
