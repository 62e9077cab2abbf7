"""Jobs that stage or merge one batch.

Each works in a fresh warehouse, takes the given folder as its keyed store and its
delivered feeds, writes the staging or final table, and returns that table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardledger.jobs.core import history_warehouse
from cardledger.jobs.warehouse import new_pipeline, raw_feeds
from cardledger.plans import feeds, history, staging
from cardledger.plans.cycle import CardPipeline
from cardledger.sources.tables import SourceTables


def _start(spark: SparkSession, root: str) -> tuple[SourceTables, CardPipeline]:
    t = SourceTables(spark, root)
    return t, new_pipeline(spark, keyed=t.read)


# Staging ------------------------------------------------------------------------------------


def stage_card_details(spark: SparkSession, root: str) -> DataFrame:
    _, p = _start(spark, root)
    p.stage_cards()
    return p.wh.table("stage_card_details")


def stage_debit_details(spark: SparkSession, root: str) -> DataFrame:
    _, p = _start(spark, root)
    p.stage_debits()
    return p.wh.table("stage_debit_details")


def stage_credit_details(spark: SparkSession, root: str) -> DataFrame:
    _, p = _start(spark, root)
    p.stage_credits()
    return p.wh.table("stage_credit_details")


def delta_card_details(spark: SparkSession, root: str, address_fallback: bool = False) -> DataFrame:
    """The card feed staged; rows with problems, those without a number too, are quarantined."""
    t, p = _start(spark, root)
    p.quarantine({"card_delta": t.card_delta, "address_delta": t.address_delta},
                 dt.date.today().isoformat())
    p.stage_card_feed(t.card_delta, t.address_delta, address_fallback)
    return p.wh.table("stage_card_details")


def delta_address_fallback(spark: SparkSession, root: str) -> DataFrame:
    """The card feed staged with the stored addresses, updated by the address feed."""
    return delta_card_details(spark, root, address_fallback=True)


def delta_debit_details(spark: SparkSession, root: str) -> DataFrame:
    t, p = _start(spark, root)
    p.stage_debit_feed(t.cc_debit_delta)
    return p.wh.table("stage_debit_details")


def delta_credit_details(spark: SparkSession, root: str) -> DataFrame:
    t, p = _start(spark, root)
    p.stage_credit_feed(t.cc_paid_delta)
    return p.wh.table("stage_credit_details")


# Merges into the final tables that the history load left --------------------------------------


def merge_cards(spark: SparkSession, root: str) -> DataFrame:
    t, p = _start(spark, root)
    p.wh.publish("card_details", history_warehouse(t).cards)
    p.stage_card_feed(t.card_delta, t.address_delta)
    p.publish_cards()
    return p.wh.table("card_details")


def merge_debits(spark: SparkSession, root: str) -> DataFrame:
    t, p = _start(spark, root)
    p.wh.publish("debit_details", history_warehouse(t).debits)
    p.stage_debit_feed(t.cc_debit_delta)
    p.publish_debits()
    return p.wh.table("debit_details")


def merge_credits(spark: SparkSession, root: str) -> DataFrame:
    t, p = _start(spark, root)
    p.wh.publish("credit_details", history_warehouse(t).credits)
    p.stage_credit_feed(t.cc_paid_delta)
    p.publish_credits()
    return p.wh.table("credit_details")


# History and feed checks ----------------------------------------------------------------------


def card_version_history(spark: SparkSession, root: str) -> DataFrame:
    t, p = _start(spark, root)
    p.wh.publish("card_history", history.card_versions(
        t.card, staging.convert_card_feed(t.card_delta)))
    return p.wh.table("card_history")


def delta_feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every value that breaks its declared schema; the offending rows are quarantined."""
    t, p = _start(spark, root)
    raw = raw_feeds(t)
    p.quarantine(raw, dt.date.today().isoformat())
    return feeds.all_problems(raw)
