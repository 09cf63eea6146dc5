"""The customer-product matrix of mean quantities, in long and wide format."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.orc import ORCFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count_distinct

from tillwise.operators.purchases import CELL_KEY
from tillwise.operators.sparse import SparseRows, collect_entries

MAX_WIDE_COLUMNS = 50_000
# A task reading the wide format holds one compressed file and one decoded stripe in memory.
CELLS_PER_FILE = 2**24
CELLS_PER_STRIPE = 2**22


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines used to build the matrix: those with non-null customer, product and quantity."""
    return lines.where(
        " AND ".join(f"{name} IS NOT NULL" for name in [*CELL_KEY, "quantity"])
    )


def interactions(purchases: DataFrame, *keys: str) -> DataFrame:
    """Compute `mean_quantity` by `keys`, customer and product. Missing cells are implicitly 0."""
    return (
        filter_complete_lines(purchases)
        .groupBy(*keys, *CELL_KEY)
        .agg(avg("quantity").alias("mean_quantity"))
    )


def matrix_shape(cells: DataFrame) -> DataFrame:
    """Return one row counting distinct buyers (`row_count`) and sold products (`column_count`)."""
    return cells.agg(
        count_distinct("customer_id").alias("row_count"),
        count_distinct("product_id").alias("column_count"),
    )


def pivot_to_wide(cells: DataFrame, max_columns: int = MAX_WIDE_COLUMNS) -> DataFrame:
    """Pivot to one row per buyer and one column per product id, filling missing cells with 0.

    Rows are shuffled in sparse form and densified afterwards; `pivot` would shuffle every zero.
    """
    sold_products = (
        cells.select("product_id")
        .distinct()
        .orderBy("product_id")
        .limit(max_columns + 1)
    )
    products = pd.Index(
        [row.product_id for row in sold_products.collect()], dtype="int64"
    )
    if len(products) > max_columns:
        raise ValueError(
            f"over {max_columns:,} columns are too many; use the long form"
        )
    column_names = ["customer_id", *map(str, products)]

    def densify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span, rows in SparseRows.of(batch["entries"], products).parts(
                len(products)
            ):
                columns = np.ascontiguousarray(rows.dense(len(products)).T)
                yield pa.record_batch(
                    [batch["customer_id"][span], *columns], column_names
                )

    schema = ", ".join(
        [
            "customer_id bigint",
            *(f"`{name}` double NOT NULL" for name in column_names[1:]),
        ]
    )
    return collect_entries(cells, "mean_quantity").mapInArrow(densify_batches, schema)


def write_wide(wide_matrix: DataFrame, path: str) -> None:
    """Write a wide matrix to a new directory as ORC, which is much cheaper to write per cell."""
    num_columns = len(wide_matrix.columns)
    write_options = {
        "maxRecordsPerFile": max(1, CELLS_PER_FILE // num_columns),
        "orc.stripe.row.count": max(1, CELLS_PER_STRIPE // num_columns),
    }
    wide_matrix.write.options(**write_options).orc(path)


def summarize_wide_rows(spark: SparkSession, path: str) -> DataFrame:
    """Summarize each row written by `write_wide`: width, nonzero count, absolute sum and maximum.

    Spark's scan would convert a table this wide to rows and back to columns, cell by cell. Instead,
    the files are distributed as binary content and each task decodes them directly into columns.
    """
    products = np.array(spark.read.orc(path).columns[1:], dtype=np.int64)

    def read_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                orc_file = ORCFile(pa.BufferReader(content.as_buffer()))
                yield from map(orc_file.read_stripe, range(orc_file.nstripes))

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in read_stripes(batches):
            cells = np.stack([column.to_numpy() for column in batch.columns[1:]])
            yield pa.record_batch(
                {
                    "customer_id": batch["customer_id"],
                    "product_columns": np.full(len(batch), len(products), np.int32),
                    "nonzero_cells": np.count_nonzero(cells, axis=0).astype(np.int32),
                    "absolute_sum": np.abs(cells).sum(axis=0),
                    "largest_cell": cells.max(axis=0),
                    "largest_product_id": products[cells.argmax(axis=0)],
                }
            )

    file_contents = spark.read.format("binaryFile").load(path).select("content")
    return file_contents.mapInArrow(
        summarize_batches,
        "customer_id bigint, product_columns int, nonzero_cells int, absolute_sum double, "
        "largest_cell double, largest_product_id bigint",
    )
