"""Stable surrogate keys from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.text import col_of


def surrogate_hash(natural_key: Column | str) -> Column:
    """Signed 64-bit xxHash64 (seed 42) of the key's UTF-8 text.

    The key is hashed as a string so '11001' and 11001 agree; NULL stays
    NULL instead of hashing to the seed.  Collisions are not resolved.
    """
    k = col_of(natural_key).cast("string")
    return F.when(k.isNotNull(), F.xxhash64(k))
