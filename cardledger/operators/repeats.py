"""Reducing a large table to one row per key, or to distinct rows, where few keys repeat."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.sources.locations import write_and_reread

# Beyond this many repeated keys, all rows are shuffled instead of sending the keys to every task.
FEW_KEYS = 500_000
_HASH = "__hash"


def row_digest(columns: list[str]) -> Column:
    """A 64-bit hash of whole rows; NULL differs from any value, and counts by its place."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


# By these two columns rows are compared in place of all their own.
MARKS = ["__digest", "__key"]


def row_marks(columns: list[str], key: str) -> list[Column]:
    """What tells a whole row from others in a few bytes: its digest, and a hash of its ``key``."""
    return [row_digest(columns).alias(MARKS[0]), F.hash(key).alias(MARKS[1])]


def marked_distinct(rows: DataFrame, key: str) -> DataFrame:
    """The distinct rows with their ``MARKS``, already where a join on these needs them."""
    return rows.select("*", *row_marks(rows.columns, key)).repartition(*MARKS).dropDuplicates()


def held_marks(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The marks of those rows that ``stored`` holds too.

    Nothing else of a stored row is moved, and not even that if ``rows`` are few enough for Spark to
    send their marks to every task.
    """
    marks = row_marks(rows.columns, key)
    return stored.select(*marks).join(rows.select(*marks), MARKS, "left_semi")


def reduce_repeated(rows: DataFrame, key: str, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``reduce`` applied to the rows that share their ``key``; all others pass through as they are.

    ``reduce`` must treat each key by itself and leave a row with a key of its own unchanged. To find
    the repeated keys only a hash of each is shuffled, not the rows. ``rows`` is read twice, so it
    should be a stored table; it is returned itself if no key repeats.
    """
    keys = rows.groupBy(F.xxhash64(key).alias(_HASH)).agg(F.count(F.lit(1)).alias("n"))
    repeated = write_and_reread(keys.where("n > 1").select(_HASH), "repeated-keys")
    found = repeated.count()
    if not found:
        return rows
    if found > FEW_KEYS:
        return reduce(rows)
    hashed, few = rows.withColumn(_HASH, F.xxhash64(key)), F.broadcast(repeated)
    alone, shared = (hashed.join(few, _HASH, how).select(*rows.columns) for how in ("left_anti", "left_semi"))
    return alone.unionByName(reduce(shared))
