"""Streaming sources that read incoming files from a directory or replay a stored table."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import files
from tillwise.sources.schemas import SOURCE_SCHEMAS
from tillwise.sources.shop import Shop
from tillwise.sources.versions import VersionedDirectory

FILES_PER_BATCH = 1000
MAX_ROWS_PER_FILE = 100_000


def read_inbox_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files in `input_dir` using the declared schema for `table_name`."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def replay_as_stream(
    shop: Shop, table_name: str, job_dir: str, batches: int = 3
) -> DataFrame:
    """Stream all rows of a table, unchanged, in approximately `batches` micro-batches.

    A Parquet table with enough files is streamed in place. Other tables are first copied into
    smaller files, because a micro-batch reads whole files. The copy is written once per
    `job_dir`, so a restarted job sees the same files as before.
    """
    spark, df, input_dir = shop.spark, shop.table(table_name), shop.locate(table_name)
    file_count = len(df.inputFiles())

    def write_replay_files(output_dir: str) -> None:
        rows_per_batch = max(1, ceil(df.count() / batches))
        rows_per_file = ceil(rows_per_batch / ceil(rows_per_batch / MAX_ROWS_PER_FILE))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(output_dir)

    if file_count < max(batches, 2) or shop.file_format.name != "parquet":
        replay_dir = VersionedDirectory(spark, f"{job_dir}/replayed_{table_name}")
        replay_dir.publish(write_replay_files, 0)
        input_dir = replay_dir.required_chain()[0].path
        file_count = sum(
            file_name.endswith(".parquet")
            for file_name in files.list_names(spark, input_dir)
        )
    return read_inbox_stream(
        spark, input_dir, table_name, max(1, ceil(file_count / batches))
    )
