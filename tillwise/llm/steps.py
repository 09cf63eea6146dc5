"""Spark helpers for multi-step jobs: materialized intermediate results and skew-aware joins."""

from collections.abc import Callable, Sequence
from functools import wraps
from itertools import groupby
from math import ceil
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    log2,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SALTS_PER_TASK = 4
_MIN_ROWS_PER_SALT = 64
_BITMAP_WORDS = 1 << 20


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage, clean up its shuffle files, and read it back.

    Later steps then tolerate executor loss, and disks hold only one step's shuffle files at a time.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "step")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Materialize with one file per core, for steps whose tasks each emit only a few narrow rows."""
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def stored_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to materialize its result and delete its intermediate tables."""

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_path = new_scratch_path(df.sparkSession, "result")
        with scratch_scope(df.sparkSession):
            return materialize(job(df, *args, **kwargs), result_path)

    return wrapper


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a materialized lookup whose `size` is the fact row count per key.

    Skewed keys are salted with a hash of the facts' `salt_by` column.
    """
    num_salts = _salt_count(lookup, keys)
    salted_facts = facts.withColumn("_salt", pmod(xxhash64(salt_by), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _salt_count(lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Return each key's salt count, rounded up to a power of two so a few `isin` checks suffice.

    At most a few keys per task can be hot, which bounds the hashes collected to the driver.
    """
    total_rows = lookup.agg(F.sum("size")).first()[0] or 0
    num_buckets = _SALTS_PER_TASK * get_shuffle_partitions(lookup.sparkSession)
    required_salts = col("size") / max(
        _MIN_ROWS_PER_SALT, ceil(total_rows / num_buckets)
    )
    key_hash = xxhash64(*keys)
    log2_salts = F.ceil(log2(required_salts))
    hot_keys = lookup.filter(required_salts > 1).select(log2_salts, key_hash).collect()
    num_salts = lit(1)
    for exponent, group in groupby(sorted(hot_keys), itemgetter(0)):
        num_salts = when(
            key_hash.isin([row[1] for row in group]), 2**exponent
        ).otherwise(num_salts)
    return num_salts


def bitmap_prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Prefilter `df` for a join, without shuffling it, to rows whose key may be in `lookup`.

    Keys are hashed into a fixed-size bitmap. There are no false negatives; more keys only raise the
    false positive rate.
    """
    return df.join(*_build_bitmap_filter(lookup, key), "left_semi")


def prefiltered_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join wide rows to `lookup`, shuffling only those that would pass `bitmap_prefilter`."""
    bitmap, is_set = _build_bitmap_filter(lookup, key)
    joined = df.join(bitmap, is_set, "left_semi").join(lookup, key, "left")
    return joined.unionByName(
        df.join(bitmap, is_set, "left_anti"), allowMissingColumns=True
    )


def _build_bitmap_filter(lookup: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of integer keys and the join condition that tests a row's bit."""
    long_key = col(key).cast("long")
    word_index = pmod(xxhash64(long_key), _BITMAP_WORDS)
    bit_index = pmod(F.hash(long_key), 64)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = lookup.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    return broadcast(bitmap), (word_index == bitmap["word"]) & (
        bit_get(bitmap["bits"], bit_index) == 1
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53
