"""Deterministic, hash-based random values.

Each value is a hash of the row key, so it is stable across retries, repartitioning and table growth.
``purpose`` salts the hash, making values for different purposes independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)


def uniform(purpose: str, seed: int, *keys: Column | str) -> Column:
    """Hash the integer ``keys`` to a uniform value in [0, 1)."""
    bigint_keys = [
        (col(key) if isinstance(key, str) else key).cast("bigint") for key in keys
    ]
    return (
        shiftrightunsigned(xxhash64(lit(f"{purpose}:{seed}"), *bigint_keys), 11) / 2**53
    )


def portable_uniform(purpose: str, seed: int, *keys: Column | str) -> Column:
    """Hash to [0, 1) using the first 32 bits of ``md5('purpose:seed:key:...')``. Slower, but engine-independent."""
    digest = md5(concat_ws(":", lit(f"{purpose}:{seed}"), *keys))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def bucket(key: Column | str, n_buckets: Column | int) -> Column:
    """Hash keys uniformly into buckets 0 to ``n_buckets - 1``."""
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")
