"""Jobs that check, summarise and deduplicate the raw delta feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.plans import feeds, staging
from cardledger.sources.tables import SourceTables

FEED_NAMES = ("card_delta", "address_delta", "cc_debit_delta", "cc_paid_delta")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def delta_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return feeds.batch_summary({n: t.feed(n) for n in FEED_NAMES})


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return _union([feeds.duplicate_keys(t.feed(n), n) for n in FEED_NAMES])


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows of the raw debit feed removed, values as given."""
    return SourceTables(spark, root).cc_debit_delta.dropDuplicates()


def late_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return (feeds.late_transactions(t.cc_debit, staging.convert_debit_feed(t.cc_debit_delta),
                                    "debit")
            .unionByName(feeds.late_transactions(
                t.cc_paid, staging.convert_paid_feed(t.cc_paid_delta), "credit")))
