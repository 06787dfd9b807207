"""Seeded, partition-independent draws.

Every random choice in the library is a pure function of a seed, a tag and
the key of the thing being chosen for, so results never depend on how data
is partitioned or ordered, and a retried task makes the same choice.

``seeded_hash(tag, key)`` is the first 8 hex digits of
``md5('<seed>:<tag>:<key>')`` read as a non-negative integer below 2**32;
``unit_draw`` divides it by 2**32 to give a uniform number in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TWO_32 = 4294967296.0


def _key_text(*keys: Column | str) -> Column:
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.concat_ws(":", *[p.cast("string") for p in parts])


def seeded_hash(tag: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Uniform integer in [0, 2**32) from md5 of ``seed:tag:key``."""
    text = F.concat(F.lit(f"{seed}:{tag}:"), _key_text(*keys))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def unit_draw(tag: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Uniform double in [0, 1)."""
    return seeded_hash(tag, *keys, seed=seed) / F.lit(TWO_32)


def pick_index(tag: str, n: Column | int, *keys: Column | str, seed: int = SEED) -> Column:
    """Uniform integer in [0, n) (n may be a column)."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return (seeded_hash(tag, *keys, seed=seed) % n_col.cast("long")).cast("int")
