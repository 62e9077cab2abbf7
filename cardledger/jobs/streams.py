"""Streaming jobs over the feed files of a folder.

Each job starts a warehouse from the stored history, streams the feed files
of the folder (``<feed>*.parquet``) through micro-batches, and returns the
resulting table once everything available has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.jobs.warehouse import new_pipeline
from cardledger.plans import staging
from cardledger.sources.locations import new_work_dir
from cardledger.sources.tables import SourceTables
from cardledger.streaming import alerts, merges


def _feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return merges.feed_stream(spark, f"{root.rstrip('/')}/{name}*.parquet", name,
                              base_path=root)


def stream_card_merge(spark: SparkSession, root: str) -> DataFrame:
    t, p = SourceTables(spark, root), new_pipeline(spark)
    merges.start_card_table(p.wh, "card_details",
                            staging.stage_card_details(t.card, t.address, t.city, t.country))
    merges.merge_card_stream(_feed(spark, root, "card_delta"), p.wh, "card_details",
                             t.address_delta, t.city, t.country,
                             new_work_dir(spark, "streams") + "/card_delta")
    return p.wh.table("card_details")


def stream_debit_merge(spark: SparkSession, root: str) -> DataFrame:
    t, p = SourceTables(spark, root), new_pipeline(spark)
    p.wh.publish("debit_details", staging.stage_debit_details(t.cc_debit))
    merges.merge_ledger_stream(_feed(spark, root, "cc_debit_delta"), p.wh, "debit_details",
                               staging.delta_debit_details,
                               new_work_dir(spark, "streams") + "/cc_debit_delta")
    return p.wh.table("debit_details")


def stream_credit_merge(spark: SparkSession, root: str) -> DataFrame:
    t, p = SourceTables(spark, root), new_pipeline(spark)
    p.wh.publish("credit_details", staging.stage_credit_details(t.cc_paid, t.tx_type))
    merges.merge_ledger_stream(_feed(spark, root, "cc_paid_delta"), p.wh, "credit_details",
                               lambda b: staging.delta_credit_details(b, t.tx_type),
                               new_work_dir(spark, "streams") + "/cc_paid_delta")
    return p.wh.table("credit_details")


def stream_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    p = new_pipeline(spark)
    p.wh.clear("debit_arrivals", schemas.WAREHOUSE_TABLES["debit_details"])
    daily = merges.RunningTotals("daily_spend", merges.daily_totals)
    merges.merge_ledger_stream(_feed(spark, root, "cc_debit_delta"), p.wh, "debit_arrivals",
                               staging.delta_debit_details,
                               new_work_dir(spark, "streams") + "/daily_spend", daily)
    return daily.read(p.wh, "day")


def stream_outstanding_balance(spark: SparkSession, root: str) -> DataFrame:
    t, p = SourceTables(spark, root), new_pipeline(spark)
    p.wh.publish("debit_details", staging.stage_debit_details(t.cc_debit))
    p.wh.publish("credit_details", staging.stage_credit_details(t.cc_paid, t.tx_type))
    debits = merges.RunningTotals("debit_totals", merges.card_totals)
    credits = merges.RunningTotals("credit_totals", merges.card_totals)
    checkpoints = new_work_dir(spark, "streams")
    merges.merge_ledger_stream(_feed(spark, root, "cc_debit_delta"), p.wh, "debit_details",
                               staging.delta_debit_details, checkpoints + "/cc_debit_delta", debits)
    merges.merge_ledger_stream(_feed(spark, root, "cc_paid_delta"), p.wh, "credit_details",
                               lambda b: staging.delta_credit_details(b, t.tx_type),
                               checkpoints + "/cc_paid_delta", credits)
    d = debits.read(p.wh, "card_number").withColumnRenamed("total", "debit_total")
    c = credits.read(p.wh, "card_number").withColumnRenamed("total", "credit_total")
    return (d.join(c, "card_number", "full")
            .select("card_number", "debit_total", "credit_total",
                    (F.col("debit_total") - F.col("credit_total")).alias("outstanding")))


def limit_crossing_alerts(spark: SparkSession, root: str, alerts_from: str = "2025-01-01 00:00:00") -> DataFrame:
    """When each card's balance passed its credit limit, after both feeds have streamed in."""
    t, p = SourceTables(spark, root), new_pipeline(spark)
    p.wh.publish("debit_details", staging.stage_debit_details(t.cc_debit))
    p.wh.publish("credit_details", staging.stage_credit_details(t.cc_paid, t.tx_type))
    limits = t.card.select(F.col("c_number").alias("card_number"), F.col("c_limit").alias("card_limit"))
    watch, checkpoints = alerts.LimitAlerts(p.wh, limits, alerts_from), new_work_dir(spark, "streams")
    watch.refresh()
    watch.follow(_feed(spark, root, "cc_debit_delta"), "debit_details", staging.delta_debit_details,
                 checkpoints + "/cc_debit_delta")
    watch.follow(_feed(spark, root, "cc_paid_delta"), "credit_details",
                 lambda b: staging.delta_credit_details(b, t.tx_type), checkpoints + "/cc_paid_delta")
    return p.wh.table(alerts.ALERTS).toDF("c_number", "tx_time", "balance", "c_limit")
