"""Newest row per key, and keyed upserts.

Choosing one winner per key is written as an aggregation, ``max(struct(...))``,
not as a ranking window: the aggregation combines rows on the map side before
the shuffle, so a key that holds a large share of all rows never reaches one
task whole. Struct comparison is field by field, greater first, and a NULL
field compares below any value, which gives "NULL last" in a descending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "__winner"


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column] = (),
                   drop_null_keys: bool = False, one_shuffle: bool = False) -> DataFrame:
    """One row per key: the row greatest by ``order``, then by its other columns.

    ``order`` expressions are compared first, greater wins; remaining ties are
    broken by the non-key columns in table order, greater first, NULL last.
    Output columns are those of ``df``, in the same order. With ``one_shuffle`` a plan that
    uses the result several times shuffles ``df`` once, also where it needs only the keys.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    ranked = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(ranked).alias(_WINNER))
    if one_shuffle:
        # True for every row. As it needs the whole row, all uses read the same columns and can share them.
        best = best.where(F.col(_WINNER).isNotNull())
    return best.select(*[F.col(c) if c in keys else F.col(f"{_WINNER}.{c}").alias(c)
                         for c in df.columns])


def upsert_by_key(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Replace stored rows by incoming rows of the same key; keep the other stored rows.

    ``incoming`` must already hold one row per non-NULL key. Stored rows are only
    scanned and filtered by an anti join on the key, so rows the batch does not
    touch are never regrouped; Spark broadcasts the batch's keys when adaptive
    execution finds them small.
    """
    incoming = incoming.select(*stored.columns)
    kept = stored.join(incoming.select(key), key, "left_anti").select(*stored.columns)
    return kept.unionByName(incoming)


def keyed_upsert(stored: DataFrame, incoming: DataFrame, key: str,
                 order: Sequence[Column] = ()) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by ``key``, rejecting NULL keys.

    The incoming rows are first cut to one per key (greatest by ``order``, then by
    the other columns in table order, NULL last), whatever their dates compared
    with the stored row; that row replaces the stored one or is added.
    Applying the same incoming rows twice gives the same table.
    """
    incoming = incoming.select(*stored.columns)
    cut = latest_per_key(incoming, key, order, drop_null_keys=True, one_shuffle=True)
    return upsert_by_key(stored.where(F.col(key).isNotNull()), cut, key)
