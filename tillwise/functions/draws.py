"""Deterministic random values. Unlike `rand`, they are stable across repartitioning and retries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def seeded_random_int(upper_bound: int, key: str, seed: int | str) -> Column:
    """Return a uniform integer in [0, `upper_bound`) by hashing the seed and the key column."""
    return pmod(xxhash64(lit(seed), key), lit(upper_bound))
