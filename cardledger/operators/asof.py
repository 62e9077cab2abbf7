"""As-of lookups that stay balanced when one key holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, versions: DataFrame, key: str, time: str, valid_from: str,
                  order: Sequence[str], columns: Sequence[str], found: str) -> DataFrame:
    """Give each row the version of its key that was valid at its ``time``.

    That is the last one, by ``order``, whose ``valid_from`` is not after ``time``. Its ``columns``
    are added, and ``found`` tells whether there is one. ``order`` must begin with ``valid_from``.

    Rows and versions are sorted together per key and day, not joined with each other. What
    holds when a day begins comes from a small table with one line per key and day, so
    neither the rows nor the versions of one key meet in one task.
    """
    version = F.struct(*order, *[c for c in columns if c not in order])
    kept = rows.columns
    both = (rows.select(key, F.to_date(time).alias("__day"), F.col(time).alias("__at"), F.struct(*kept).alias("__row"))
            .unionByName(versions.select(key, F.to_date(valid_from).alias("__day"), F.col(valid_from).alias("__at"),
                                         version.alias("__version")), allowMissingColumns=True))
    days = both.groupBy(key, "__day").agg(F.max("__version").alias("__last"), F.max(F.col("__row").isNotNull()).alias("__asked"))
    earlier = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.withColumn("__carried", F.last("__last", ignorenulls=True).over(earlier)).where("__asked")
               .select(F.col(key).alias("__key"), F.col("__day").alias("__on"), "__carried"))
    # Versions stand before the rows of the same time.
    same_day = (Window.partitionBy(key, "__day").orderBy("__at", F.col("__row").isNotNull(), "__version")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = both.withColumn("__today", F.last("__version", ignorenulls=True).over(same_day)).where("__row IS NOT NULL")
    valid = F.coalesce("__today", "__carried")
    joined = placed.join(carried, F.col(key).eqNullSafe(F.col("__key")) & F.col("__day").eqNullSafe(F.col("__on")), "left")
    return joined.select("__row.*", *[valid[c].alias(c) for c in columns],
                         (valid.isNotNull() & F.col(key).isNotNull()).alias(found))
