"""Slices of similar size over a text key, for reading a table in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLED_KEYS = 100_000


def slice_borders(rows: DataFrame, key: str, slices: int, sampled_keys: int = SAMPLED_KEYS) -> list[str]:
    """The keys at which the second and later of ``slices`` slices begin, in code point order.

    They are taken from at most about ``sampled_keys`` keys, chosen by their hash, so slices of
    a larger table differ by a few percent; those of a smaller table differ by a row. Only
    the key column is read.
    """
    keys = rows.select(key).where(F.col(key).isNotNull())
    step = -(-keys.count() // sampled_keys)
    if step > 1:
        keys = keys.where(F.pmod(F.xxhash64(key), F.lit(step)) == 0)
    found = sorted(r[0] for r in keys.collect())
    return sorted({found[len(found) * k // slices] for k in range(1, slices)} - {found[0]}) if found else []


def key_ranges(column: str, borders: list[str]) -> list[str]:
    """SQL conditions that cut a table at ``borders``; the first also takes rows without a key."""
    texts = ["'" + b.replace("'", "''") + "'" for b in borders]
    if not texts:
        return ["1 = 1"]
    return [f"{column} < {texts[0]} OR {column} IS NULL",
            *[f"{column} >= {a} AND {column} < {b}" for a, b in zip(texts, texts[1:])],
            f"{column} >= {texts[-1]}"]


def slice_number(key: str, borders: list[str]) -> Column:
    """The number, from 1, of the slice that a row's key lies in."""
    return sum((F.when(F.col(key) >= b, 1).otherwise(0) for b in borders), F.lit(1))
