"""Skew-resistant joins for rows that cannot be pre-aggregated."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillwise.session import is_broadcastable, get_shuffle_partitions

MAX_BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 100
# Salts hash to arbitrary partitions, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4
# Key frequencies cannot be estimated up front for a stream, so every key gets the same salt count.
STREAM_SALTS = 32
# Bloom filter size in 64-bit words. False positives increase beyond roughly ten million keys.
FILTER_WORDS = 2**20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame whose size the optimizer cannot estimate; broadcast it if small."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    salts: Callable[[], Column] | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join to a lookup with few rows per key, salting hot keys.

    A lookup that is known to be small is broadcast. Otherwise each fact row gets one of its key's
    salts, and lookup rows are replicated for every salt. `salts` is only called in that case, and
    defaults to `salts_by_key` on the first join key. Adaptive query execution alone is not enough:
    it detects skew by compressed size, so it misses large numbers of identical rows.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return facts.join(broadcast(lookup), join_keys, how)
    if salts:
        salts = salts()
    else:
        salts = (
            lit(STREAM_SALTS)
            if facts.isStreaming
            else salts_by_key(facts, join_keys[0])
        )
    # Hashing the partition id spreads out duplicate rows. Unlike a random or sequential number, it
    # is stable across task retries, so each row goes to the same partition as in the failed attempt.
    salt = pmod(F.hash(spark_partition_id(), *facts.columns), salts)
    salted_facts = facts.withColumn("_salt", salt)
    replicated_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), salts - 1)))
    return salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def bloom_filter_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a prefiltered `salted_join` for a lookup that matches few facts, such as a change feed.

    The lookup's keys are broadcast as a Bloom filter of bounded size. Facts that pass it are joined
    exactly; all others cannot have a match, and are not shuffled. Both sides are read twice.
    """
    if (
        is_broadcastable(lookup)
        or facts.schema[key].dataType != lookup.schema[key].dataType
    ):
        return salted_join(facts, lookup, key, how)
    word_index = pmod(xxhash64(key), lit(FILTER_WORDS))
    bit_positions = (
        f"int(shiftright(xxhash64({key}), {shift}) & 63)" for shift in (40, 48, 56)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = facts.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    joined = salted_join(
        probed.filter(may_match).select(facts.columns), lookup, key, how
    )
    if how in ("inner", "semi", "left_semi"):
        return joined
    return joined.unionByName(
        probed.filter(~may_match).select(facts.columns), allowMissingColumns=True
    )


def salts_by_key(facts: DataFrame, key: str) -> Column:
    """Return the salt count for each row's key, proportional to the key's frequency in `facts`.

    A single approximate top-k pass over the key column finds the hot keys and also counts nulls.
    """
    top_keys = expr(
        f"approx_top_k({key}, {MAX_HOT_KEYS}) FILTER (WHERE {key} IS NOT NULL)"
    )
    row_count, non_null_count, hot_keys = facts.agg(
        F.count("*"), F.count(key), top_keys
    ).first()
    rows_per_salt = max(
        1, row_count / (_SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession))
    )
    salts = when(
        col(key).isNull(), max(1, ceil((row_count - non_null_count) / rows_per_salt))
    )
    for value, count in hot_keys:
        if count > rows_per_salt:
            salts = salts.when(col(key) == value, ceil(count / rows_per_salt))
    return salts.otherwise(1)


def salts_by_rank(facts: DataFrame, rank: Column) -> Column:
    """Return the salt count for keys whose frequency decays at least as fast as 1 / `rank`."""
    return F.ceil(
        _SALTS_PER_TASK
        * get_shuffle_partitions(facts.sparkSession)
        / greatest(rank, lit(1))
    )
