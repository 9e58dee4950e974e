"""Deterministic random values derived from a hash of a seed and a row's keys.

A row always gets the same value, so results are stable across task retries and repartitioning.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

DEFAULT_SEED = 0
_MANTISSA_BITS = 52


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return 64 pseudorandom bits. Different salts give independent values."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    mantissa = shiftrightunsigned(random_bits(seed, salt, *keys), 64 - _MANTISSA_BITS)
    return (mantissa + 0.5) / float(2**_MANTISSA_BITS)


def standard_normal(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(seed, f"{salt} radius", *keys)))
    return radius * cos(math.tau * uniform(seed, f"{salt} angle", *keys))
