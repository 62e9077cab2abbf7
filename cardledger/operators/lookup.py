"""Left lookups against reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(base: DataFrame, lookup: DataFrame, base_key: str, lookup_key: str,
                take: dict[str, str]) -> DataFrame:
    """Left-join ``lookup`` on ``base[base_key] = lookup[lookup_key]`` and add columns.

    ``take`` maps lookup columns to their names in the result. A NULL or unmatched
    key gives NULLs. The lookup key must be unique, so no base row is repeated.
    No broadcast hint is given: Spark broadcasts the lookup only when its measured
    size is below ``spark.sql.autoBroadcastJoinThreshold``, and plans a shuffle
    join otherwise.
    """
    right_key = f"__lk_{lookup_key}"
    right = lookup.select(F.col(lookup_key).alias(right_key),
                          *[F.col(src).alias(dst) for src, dst in take.items()])
    joined = base.join(right, F.col(base_key) == F.col(right_key), "left")
    return joined.drop(right_key)
