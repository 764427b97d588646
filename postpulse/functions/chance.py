"""Deterministic pseudorandom numbers derived by hashing a row's key.

Unlike ``rand``, the values do not depend on row order or partitioning, so they are also stable
across task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def uniform(salt: str, seed: int, *keys: Column) -> Column:
    """Return a uniform value in [0, 1) for each key. Different salts give independent values."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)
    return F.shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)
