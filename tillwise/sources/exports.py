"""Timestamped CSV exports of recommendations."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType

from tillwise.sources import files
from tillwise.sources.formats import FileFormat
from tillwise.sources.schemas import ID, PRICE, TEXT, columns

EXPORT_SCHEMA = columns(
    customer_id=ID,
    rank=IntegerType(),
    product_id=ID,
    product_name=TEXT,
    category=TEXT,
    price=PRICE,
    score=LongType(),
    method=TEXT,
)

# As in a spreadsheet, nulls and empty strings are both written as an empty field.
_EXPORT_FORMAT = FileFormat("csv", {"nullValue": "", "emptyValue": ""})


def export_path(export_dir: str, run_time: datetime) -> str:
    """Return the path of the export for `run_time`."""
    return f"{export_dir}/recommendations_{run_time:%Y%m%d_%H%M%S}.csv"


def write_export(
    recommendations: DataFrame, export_dir: str, run_time: datetime
) -> str:
    """Write a directory of UTF-8 CSV part files, each with a header, and return its path.

    The export is written to a staging directory and renamed once complete. Existing exports are
    never overwritten, so a second export with the same timestamp (to the second) fails.
    """
    spark = recommendations.sparkSession
    path = export_path(export_dir, run_time)
    if files.exists(spark, path):
        raise FileExistsError(path)
    staging_path = f"{export_dir}/_unfinished-{uuid4().hex}"
    _EXPORT_FORMAT.write(recommendations.select(EXPORT_SCHEMA.names), staging_path)
    files.rename(spark, staging_path, path)
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export using its declared schema."""
    return _EXPORT_FORMAT.read(spark, path, EXPORT_SCHEMA)
