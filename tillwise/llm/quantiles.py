"""Mergeable quantile sketches stored as DataFrames of bucket counts.

Bucket widths grow geometrically, so every quantile estimate is within 1% relative error
(Masson, Rim and Lee, "DDSketch", 2019). Sketches merge by summing counts, which allows partial
aggregation before the shuffle and makes the result independent of partitioning.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, when

RELATIVE_ERROR = 0.01
# Smaller values are clamped to this, so values up to 2^31 need fewer than 2,000 buckets.
SMALLEST_VALUE = 1e-6
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-negative `value_col` for each key, as rows of `bucket` and `count`."""
    bucket = ceil(
        F.log(greatest(value_col, lit(SMALLEST_VALUE))) / log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple corpora into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's total count as `size`, plus one column per named quantile."""
    window = Window.partitionBy(*keys)
    bucket_value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    cumulative_counts = sketches.withColumns(
        {
            "size": F.sum("count").over(window),
            "seen": F.sum("count").over(window.orderBy("bucket")),
        }
    )
    quantile_columns = [
        F.min(when(col("seen") >= probability * col("size"), bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_counts.groupBy(*keys, "size").agg(*quantile_columns)
