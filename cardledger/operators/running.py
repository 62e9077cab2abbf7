"""Running sums per key that stay balanced when one key holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column,
                out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including each row.

    Rows are ordered by ``order`` within a key; ``bucket`` must never decrease along
    that order (a calendar day of the ordering timestamp, say). The sum is built in
    two levels so that no window holds all rows of a key:

    1. per key and bucket, the bucket total (a map-side-combined aggregation), and
       per key the sum of all earlier buckets (a window over the small total table);
    2. per key and bucket, the running sum inside the bucket, plus that offset.

    A card with a third of all rows is therefore spread over as many tasks as it
    has buckets; a finer bucket (an hour rather than a day) spreads it further at
    the cost of a longer offset table. NULL values add nothing.
    """
    b = df.withColumn("__bucket", bucket)
    totals = b.groupBy(key, "__bucket").agg(F.sum(value).alias("__bucket_total"))
    before = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "__bucket",
                            F.coalesce(F.sum("__bucket_total").over(before), F.lit(0))
                            .alias("__offset"))
    inside = (Window.partitionBy(key, "__bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = b.withColumn("__inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (within.join(offsets, [key, "__bucket"])
            .withColumn(out, F.col("__offset") + F.col("__inside"))
            .drop("__bucket", "__offset", "__inside"))


def number_with_next(df: DataFrame, key: str, order: Sequence[Column], bucket: Column,
                     start: str, number: str, next_start: str) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` and give each the next row's ``start``.

    Equivalent to ``row_number()`` and ``lead(start)`` over a window partitioned by
    ``key``, but built in two levels like ``running_sum`` so that no window holds
    all rows of one key: ``bucket`` (say the calendar day of ``start``) must never
    decrease along ``order``. Per key and bucket, the row count and the first
    ``start`` go into a small table whose window gives each bucket its offset and
    the first ``start`` of the following bucket; inside a bucket a window numbers
    the rows and finds the next one, falling back to the following bucket's first.
    """
    b = df.withColumn("__bucket", bucket)
    sizes = b.groupBy(key, "__bucket").agg(F.count(F.lit(1)).alias("__size"),
                                           F.min(start).alias("__first"))
    over_buckets = Window.partitionBy(key).orderBy("__bucket")
    earlier = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "__bucket",
                           F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__offset"),
                           F.lead("__first").over(over_buckets).alias("__following"))
    inside = Window.partitionBy(key, "__bucket").orderBy(*order)
    within = (b.withColumn("__n", F.row_number().over(inside))
              .withColumn("__next", F.lead(start).over(inside)))
    return (within.join(offsets, [key, "__bucket"])
            .withColumn(number, (F.col("__offset") + F.col("__n")).cast("int"))
            .withColumn(next_start, F.coalesce(F.col("__next"), F.col("__following")))
            .drop("__bucket", "__offset", "__following", "__n", "__next"))
