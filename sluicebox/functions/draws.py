"""Deterministic pseudo-random values derived from a hash of the row key.

Unlike ``rand()``, they are stable across task retries, micro-batch replays and repartitioning.
``purpose`` salts the hash so that different steps get independent values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_key(purpose: str, seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer. Sort by it to randomise row order."""
    return xxhash64(lit(f"{purpose}:{seed}"), *keys)


def uniform(purpose: str, seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random double uniformly distributed in [0, 1)."""
    return shiftrightunsigned(random_key(purpose, seed, *keys), 11) / float(2**53)
