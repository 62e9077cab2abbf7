"""Exact duplicates of whole texts through an extendible hash index on shared files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.sources.locations import new_work_dir, write_and_reread

BUCKET_KEYS = 1_000_000


def bucket_of(key, depth: int):
    """The directory slot of a 64-bit key: its first ``depth`` bits."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("bigint")


def directory_depth(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> int:
    """Bits of the directory: it doubles until no bucket holds over ``bucket_keys`` distinct keys.

    ``keys`` has one row per distinct ``key``. The slots are counted six doublings deeper
    than an even spread needs, and halves are added up again while they fit one bucket.
    """
    even = math.ceil(math.log2(max(1.0, keys.count() / bucket_keys)))
    deepest = min(62, even + 6)
    slots = write_and_reread(keys.groupBy(bucket_of(F.col("key"), deepest).alias("slot"))
                             .agg(F.count(F.lit(1)).alias("keys")), "hash-directory")
    for depth in range(even, deepest):
        bucket = F.shiftrightunsigned(F.col("slot"), deepest - depth)
        fullest = slots.groupBy(bucket).agg(F.sum("keys").alias("keys")).agg(F.max("keys")).first()[0]
        if (fullest or 0) <= bucket_keys:
            return depth
    return deepest


def text_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """For every row of ``docs``, the row that stays among all rows of equal text.

    Returns ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. A NULL text counts as empty, and texts are equal only
    if all their bytes are. Rows that repeat an id share its fate; a NULL id stays only
    if no row of the group has an id. An empty table gives no rows.

    The index holds an entry (key, id, digest) per row, in one folder per bucket of the
    key's leading bits. Only keys with several entries form chains, and only their
    texts are read again and compared, so the texts moved are those of likely copies.
    A text that a third of all rows share is combined before each shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spark = docs.sparkSession
    entries = write_and_reread(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("key"),
        F.unhex(F.sha2(text, 256)).alias("digest")), "hash-entries")
    keys = write_and_reread(entries.groupBy("key").agg(F.count(F.lit(1)).alias("entries")), "hash-keys")

    depth = directory_depth(keys, bucket_keys)
    index_path = new_work_dir(spark, "hash-index")
    (keys.where("entries > 1").withColumn("bucket", bucket_of(F.col("key"), depth))
     .hint("rebalance", "bucket").write.partitionBy("bucket").parquet(index_path))
    chains = spark.read.schema("key bigint, entries bigint, bucket bigint").parquet(index_path)

    # Within a chain, grouping by the text itself tells colliding texts apart.
    groups = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("key"), text.alias("text"))
              .join(chains.select("bucket", "key"), "key")
              .groupBy("bucket", "key", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("key", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    groups = write_and_reread(groups, "equal-texts")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return entries.join(groups, ["key", "digest"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
