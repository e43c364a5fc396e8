"""Deterministic pseudorandom values derived from row keys.

`rand` and `sample` depend on partitioning. Hashes don't, so results are reproducible after
repartitioning or recomputing lost partitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slopefit.errors import InvalidParams

DEFAULT_SEED = 42


def seeded_hash(*columns: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a well-distributed 64-bit hash of the seed and column values."""
    return F.xxhash64(F.lit(seed).cast("long"), *columns)


def hash_bucket(
    key: Column | str, num_batches: int, seed: int = DEFAULT_SEED
) -> Column:
    """Hash a key to a bucket in `0 .. num_batches - 1`, uniformly even for patterned keys."""
    if num_batches < 1:
        raise InvalidParams(f"num_batches must be at least 1, got {num_batches}")
    return F.pmod(seeded_hash(key, seed=seed), num_batches).cast("int")


def portable_uniform(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the MD5 of `seed:salt:key`.

    Slower than `seeded_hash`, but reproducible in any SQL engine.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)
