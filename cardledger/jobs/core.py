"""The balance report and its relatives over the stored history and the feeds.

"The final tables after the history load" are the staged history merged into
empty final tables: cards cut to their newest version (a missing update time
stored as the epoch), debits and payments as staged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.plans import merge, report, staging
from cardledger.sources.tables import SourceTables


class Warehouse:
    """The three final tables, each built only when a job asks for it."""

    def __init__(self, cards: Callable[[], DataFrame], debits: Callable[[], DataFrame],
                 credits: Callable[[], DataFrame]):
        self._build = {"cards": cards, "debits": debits, "credits": credits}

    @cached_property
    def cards(self) -> DataFrame:
        return self._build["cards"]()

    @cached_property
    def debits(self) -> DataFrame:
        return self._build["debits"]()

    @cached_property
    def credits(self) -> DataFrame:
        return self._build["credits"]()


def history_warehouse(t: SourceTables, payment_types: bool = True, addresses: bool = True) -> Warehouse:
    """Final tables after the history load.

    The keyed card table holds one row per card number (its primary key) and every
    lookup key is unique, so the staged history already has one row per card: the
    first load only stores a missing update time as the epoch, without regrouping.
    Without ``payment_types`` the credits carry no ``paid_by``, for jobs that only
    sum or date payments; without ``addresses`` the cards carry no address.
    """
    return Warehouse(
        lambda: merge.fill_update_date(
            staging.stage_card_details(t.card, t.address, t.city, t.country) if addresses
            else staging.card_amounts(t.card)),
        lambda: staging.stage_debit_details(t.cc_debit),
        lambda: (staging.stage_credit_details(t.cc_paid, t.tx_type) if payment_types
                 else staging.credit_amounts(t.cc_paid)))


def delta_batch(t: SourceTables) -> Warehouse:
    """The staged delta batch (not yet merged)."""
    return Warehouse(
        lambda: staging.delta_card_details(t.card_delta, t.address_delta, t.city, t.country),
        lambda: staging.delta_debit_details(t.cc_debit_delta),
        lambda: staging.delta_credit_details(t.cc_paid_delta, t.tx_type))


def delta_warehouse(t: SourceTables) -> Warehouse:
    """Final tables after the history load and one delta merge."""
    h, b = history_warehouse(t), delta_batch(t)
    stored_numbers = t.card.select(F.col("c_number").alias("card_number"))
    return Warehouse(lambda: merge.merge_cards(h.cards, b.cards, stored_numbers),
                     lambda: merge.merge_transactions(h.debits, b.debits),
                     lambda: merge.merge_transactions(h.credits, b.credits))


# Merges with one row per transaction id -------------------------------------------------------

def merge_debits_by_id(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return merge.merge_transactions_by_id(staging.stage_debit_details(t.cc_debit),
                                          staging.delta_debit_details(t.cc_debit_delta))


def merge_credits_by_id(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return merge.merge_transactions_by_id(
        staging.stage_credit_details(t.cc_paid, t.tx_type),
        staging.delta_credit_details(t.cc_paid_delta, t.tx_type))


# The report and its relatives ---------------------------------------------------------------

def bill_report(spark: SparkSession, root: str) -> DataFrame:
    w = history_warehouse(SourceTables(spark, root), payment_types=False)
    return report.bill_report(w.cards, w.debits, w.credits)


def bill_report_missing_as_zero(spark: SparkSession, root: str) -> DataFrame:
    w = history_warehouse(SourceTables(spark, root), payment_types=False)
    return report.bill_report(w.cards, w.debits, w.credits, missing_as_zero=True)


def card_balances(spark: SparkSession, root: str) -> DataFrame:
    w = history_warehouse(SourceTables(spark, root), payment_types=False, addresses=False)
    return report.card_balances(w.cards, w.debits, w.credits)


def successful_totals(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return report.successful_totals(t.cc_debit, t.cc_paid)


def address_label(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return report.address_labels(
        staging.stage_card_details(t.card, t.address, t.city, t.country))


def active_cards(spark: SparkSession, root: str) -> DataFrame:
    return report.active_cards(history_warehouse(SourceTables(spark, root)).cards)


def preview_cards(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` final cards by card number; only their addresses are looked up."""
    t = SourceTables(spark, root)
    first = t.card.orderBy("c_number").limit(n)
    return merge.fill_update_date(
        staging.stage_card_details(first, t.address, t.city, t.country)).orderBy("card_number")


def over_limit_cards(spark: SparkSession, root: str) -> DataFrame:
    w = history_warehouse(SourceTables(spark, root), payment_types=False, addresses=False)
    return report.over_limit_cards(report.bill_report(w.cards, w.debits, w.credits))


def country_outstanding(spark: SparkSession, root: str) -> DataFrame:
    w = history_warehouse(SourceTables(spark, root), payment_types=False)
    return report.country_outstanding(w.cards, w.debits, w.credits)


def last_payment_age(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    w = history_warehouse(SourceTables(spark, root), payment_types=False, addresses=False)
    return report.last_payment_age(report.bill_report(w.cards, w.debits, w.credits),
                                   w.credits, as_of)


def card_summary(spark: SparkSession, root: str) -> DataFrame:
    w = history_warehouse(SourceTables(spark, root), payment_types=False)
    return report.card_summary(w.cards, w.debits, w.credits)


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return report.payment_type_mix(staging.stage_credit_details(t.cc_paid, t.tx_type))


def card_balance_as_of(spark: SparkSession, root: str,
                       as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """Ledger balances per card as they stood at ``as_of`` (history only)."""
    w = history_warehouse(SourceTables(spark, root), payment_types=False)
    return report.card_balance_as_of(w.debits, w.credits, as_of)
