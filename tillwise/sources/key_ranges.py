"""Key range filters for predicate pushdown and data skipping."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.types import IntegralType

MAX_RANGES = 64


def build_key_range_filter(keys: DataFrame, key_col: str) -> Column:
    """Build a filter of at most `MAX_RANGES` ranges covering every integer key in `key_col`.

    Parquet checks it against row group and page min/max statistics. If a table is roughly sorted
    by that column, only data near the keys is scanned, however widely spread they are.
    """
    if not isinstance(keys.schema[key_col].dataType, IntegralType):
        return lit(True)
    min_key, max_key = keys.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return lit(False)
    bucket = shiftright(key_col, ((max_key - min_key) // (MAX_RANGES - 1)).bit_length())
    bounds = (
        keys.filter(col(key_col).isNotNull())
        .groupBy(bucket)
        .agg(F.min(key_col), F.max(key_col))
    )
    ranges, prev_bucket_id = [], None
    for bucket_id, low, high in sorted(bounds.collect()):
        ranges.append(
            (ranges.pop()[0] if bucket_id - 1 == prev_bucket_id else low, high)
        )
        prev_bucket_id = bucket_id
    return reduce(or_, (col(key_col).between(low, high) for low, high in ranges))
