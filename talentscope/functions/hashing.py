"""Deterministic pseudo-random values derived from keys.

Jobs never call ``rand()``: a value drawn from the hash of a key is the same
on every run, every machine and every recomputation after an executor loss,
so written tables and later counts agree.

``unit_hash(key)`` is the integer of the first 7 hex digits of the MD5 of the
key text (0 .. 2^28-1). The same number is easy to compute in SQL engines,
which keeps the results checkable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 1 << 28


def unit_hash(key: Column, salt: str | None = None) -> Column:
    """Integer of the first 7 hex digits of md5(key[ || salt])."""
    text = key.cast("string")
    if salt:
        text = F.concat(text, F.lit(salt))
    return F.conv(F.substring(F.md5(text), 1, 7), 16, 10).cast("bigint")


def uniform(key: Column, salt: str, low: float, high: float) -> Column:
    """A double in [low, high) fixed by the key and salt."""
    return F.lit(low) + (F.lit(high) - F.lit(low)) * unit_hash(key, salt) / F.lit(float(HASH_RANGE))


def uniform_int(key: Column, salt: str, low: int, high: int) -> Column:
    """An integer in [low, high] fixed by the key and salt."""
    return (F.lit(low) + F.pmod(unit_hash(key, salt), F.lit(high - low + 1))).cast("int")
