"""Jobs over tables that are read in slices or kept in parts.

Each works in a fresh warehouse and takes the given folder as its operational database and
its delivered feeds.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.functions.conversions import parse_timestamp
from cardledger.jobs.warehouse import new_pipeline, raw_feeds
from cardledger.plans import parted_cycle
from cardledger.plans.report_upkeep import KEPT_REPORT, KeptReportPipeline
from cardledger.plans.withdrawal import RecordedPipeline
from cardledger.sources import slices
from cardledger.sources.tables import SourceTables


def week_feeds(t: SourceTables) -> dict[str, DataFrame]:
    """Card and address changes with one week of transactions."""
    return {"card_delta": t.card_delta, "address_delta": t.address_delta,
            "cc_debit_delta": t.feed("cc_debit_week"), "cc_paid_delta": t.feed("cc_paid_week")}


def parted_pipeline(spark: SparkSession, divisions: dict | None = None) -> parted_cycle.PartedPipeline:
    p = new_pipeline(spark)
    return parted_cycle.PartedPipeline(p.wh, p.export_root, divisions=divisions)


def load_ledger_slices(spark: SparkSession, root: str, count: int = 8) -> DataFrame:
    """Both ledgers copied in slices of similar size over their text key; what each slice brought."""
    t, p = SourceTables(spark, root), new_pipeline(spark)
    out = []
    for table in (schemas.CC_DEBIT, schemas.CC_PAID):
        rows = t.read(table.name)
        borders = slices.slice_borders(rows, table.key, count)
        p.load_keyed(table, reduce(DataFrame.unionByName, [
            rows.where(condition) for condition in slices.key_ranges(table.key, borders)]))
        out.append(p.keyed(table.name).groupBy(slices.slice_number(table.key, borders).alias("slice"))
                   .agg(F.count(F.lit(1)).alias("rows"), F.min(table.key).alias("first_key"),
                        F.max(table.key).alias("last_key"))
                   .select(F.lit(table.name).alias("table_name"), "slice", "rows", "first_key", "last_key"))
    return reduce(DataFrame.unionByName, out)


def delta_cycle_incremental(spark: SparkSession, root: str) -> DataFrame:
    """A delta run with one week of transactions that writes only the ledger months it touches."""
    t, p, today = SourceTables(spark, root), parted_pipeline(spark), dt.date.today().isoformat()
    p.history_run(t.read, today)
    p.delta_run(week_feeds(t), today, today)
    return p.summary()


def final_tables_by_card(spark: SparkSession, root: str, parts: int = 64) -> DataFrame:
    """The final tables in buckets of card numbers, after a batch that wrote only the buckets it touches."""
    t, today = SourceTables(spark, root), dt.date.today().isoformat()
    p = parted_pipeline(spark, parted_cycle.tables_by_card(parts))
    for table in schemas.LOOKUPS + schemas.HISTORY:
        p.load_keyed(table, t.read(table.name))
    p.stage_history()
    p.publish_finals()
    p.stage_delta(week_feeds(t), today)
    p.publish_finals()
    return reduce(DataFrame.unionByName, [
        p.wh.table(name).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("card_number").alias("cards"),
                             F.sum(amount).alias("amount_total"))
        .select(F.lit(name).alias("table_name"), "rows", "cards", "amount_total",
                F.lit(p.written.get(name, 0)).alias("parts_written"))
        for name, amount in (("card_details", "card_limit"), ("debit_details", "amount"),
                             ("credit_details", "amount"))])


def dated_batches(t: SourceTables, border: str = "2025-02-15 00:00:00") -> list[dict[str, DataFrame]]:
    """The feeds in two batches: rows without a date or dated before ``border``, and the later ones."""
    dates = {"card_delta": "update_date", "cc_debit_delta": "tx_date", "cc_paid_delta": "tx_date"}
    early = {name: F.coalesce(parse_timestamp(column) < F.lit(border).cast("timestamp_ntz"), F.lit(True))
             for name, column in dates.items()}
    return [{"address_delta": t.address_delta} | {name: t.feed(name).where(is_early if first else ~is_early)
                                                  for name, is_early in early.items()} for first in (True, False)]


def withdraw_batch(spark: SparkSession, root: str) -> DataFrame:
    """Two batches merged in turn, of which the first is then taken back."""
    t, today = SourceTables(spark, root), dt.date.today().isoformat()
    base = new_pipeline(spark)
    p = RecordedPipeline(base.wh, base.export_root)
    p.history_run(t.read, today)
    for name, feeds in zip(("early", "late"), dated_batches(t)):
        p.delta_run(feeds, name, today)
    p.withdraw("early", today)
    return p.summary()


def bill_report_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """The stored balance report after two batches, with the batch that last changed each row."""
    t, base, today = SourceTables(spark, root), new_pipeline(spark), dt.date.today().isoformat()
    p = KeptReportPipeline(base.wh, base.export_root)
    p.history_run(t.read, today)
    nothing = {"card_delta": t.card_delta.limit(0), "address_delta": t.address_delta.limit(0)}
    p.delta_run(raw_feeds(t), "first", today)
    p.delta_run(week_feeds(t) | nothing, "week", today)
    return p.wh.table(KEPT_REPORT)
