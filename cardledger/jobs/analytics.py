"""Jobs for card history, data quality, spending analytics, sketches and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.jobs.core import delta_batch, history_warehouse
from cardledger.operators.components import components_with_size, connected_components
from cardledger.operators.latest import upsert_by_key
from cardledger.plans import (debt, history, merge, models, payment_risk, quality, sketches, spending,
                              staging)
from cardledger.sources.tables import SourceTables

# Card history -------------------------------------------------------------------------------


def card_state_as_of(spark: SparkSession, root: str,
                     as_of: str = "2025-02-01 00:00:00") -> DataFrame:
    t = SourceTables(spark, root)
    versions = history.card_versions(t.card, staging.convert_card_feed(t.card_delta))
    return history.card_state_as_of(versions, as_of)


def stale_card_versions(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return history.stale_versions(t.card, staging.convert_card_feed(t.card_delta))


def card_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the card feed changes in the stored cards; only cards that it names are compared."""
    t = SourceTables(spark, root)
    named = staging.convert_card_feed(t.card_delta).select("c_number").distinct()
    before = merge.fill_update_date(staging.stage_card_details(
        t.card.join(named, "c_number", "left_semi"), t.address, t.city, t.country))
    return history.field_changes(before, merge.latest_cards(delta_batch(t).cards),
                                 not_older_by="update_date")


# Data quality -------------------------------------------------------------------------------


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return (quality.orphan_transactions(t.card, t.cc_debit, "debit", "amt_spend")
            .unionByName(quality.orphan_transactions(t.card, t.cc_paid, "credit", "amt_paid")))


def unresolved_addresses(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return quality.unresolved_addresses(t.card, t.address, t.city, t.country)


def card_type_limit_breach(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return quality.card_type_limit_breach(t.card, t.card_type)


def expired_active_cards(spark: SparkSession, root: str,
                         as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    return quality.expired_active_cards(SourceTables(spark, root).card, as_of)


def _touched_ledgers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Merged debits and credits of the ids that the feeds name.

    A stored id has one row before the merge, so only these can have several after it.
    """
    t = SourceTables(spark, root)
    h, b = history_warehouse(t), delta_batch(t)
    return (merge.touched_transactions(h.debits, b.debits),
            merge.touched_transactions(h.credits, b.credits))


def duplicate_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    debits, credits = _touched_ledgers(spark, root)
    return (quality.duplicate_transaction_ids(debits, "debit")
            .unionByName(quality.duplicate_transaction_ids(credits, "credit")))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    debits, credits = _touched_ledgers(spark, root)
    return (quality.status_transitions(debits, "debit")
            .unionByName(quality.status_transitions(credits, "credit")))


# Spending -----------------------------------------------------------------------------------


def daily_spend(spark: SparkSession, root: str) -> DataFrame:
    return spending.daily_spend(SourceTables(spark, root).cc_debit)


def spend_by_details_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    addresses = upsert_by_key(t.address, staging.cut_address_feed(t.address_delta), "add_id")
    return spending.spend_by_details_at_purchase(
        merge.merge_transactions(history_warehouse(t).debits, delta_batch(t).debits),
        history.card_versions(t.card, staging.convert_card_feed(t.card_delta)), addresses, t.city, t.country)


def spend_by_category(spark: SparkSession, root: str) -> DataFrame:
    return spending.spend_by_category(SourceTables(spark, root).cc_debit)


def country_category_spend(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return spending.country_category_spend(t.cc_debit, t.card, t.address, t.city, t.country)


def monthly_card_statement(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return spending.monthly_card_statement(t.cc_debit, t.cc_paid)


def billing_cycle_statement(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return spending.billing_cycle_statement(t.card, t.cc_debit, t.cc_paid)


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return spending.running_balance(t.cc_debit, t.cc_paid)


def rolling_30d_spend(spark: SparkSession, root: str) -> DataFrame:
    return spending.rolling_30d_spend(SourceTables(spark, root).cc_debit)


def top_spenders(spark: SparkSession, root: str) -> DataFrame:
    return spending.top_spenders(SourceTables(spark, root).cc_debit)


def amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    return spending.amount_outliers(SourceTables(spark, root).cc_debit)


def card_activity_span(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return spending.card_activity_span(t.cc_debit, t.cc_paid)


def inactive_cards(spark: SparkSession, root: str,
                   as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    t = SourceTables(spark, root)
    return spending.inactive_cards(t.card, t.cc_debit, as_of)


def repeated_charges(spark: SparkSession, root: str) -> DataFrame:
    return spending.repeated_charges(SourceTables(spark, root).cc_debit)


def receivables_aging(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    t = SourceTables(spark, root)
    return debt.receivables_aging(t.cc_debit, t.cc_paid, as_of)


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose balance in the merged ledgers departs from that in the updated keyed tables."""
    t = SourceTables(spark, root)
    h, b = history_warehouse(t), delta_batch(t)
    return debt.balance_reconciliation(
        debt.LedgerBatch(h.debits, b.debits, staging.convert_debit_feed(t.cc_debit_delta)),
        debt.LedgerBatch(h.credits, b.credits, staging.convert_paid_feed(t.cc_paid_delta)))


# Sketches -----------------------------------------------------------------------------------


def approx_distinct_cards_per_category(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_cards_per_category(SourceTables(spark, root).cc_debit)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_amount_quantiles(SourceTables(spark, root).cc_debit)


def heavy_hitter_cards(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitter_cards(SourceTables(spark, root).cc_debit)


def sampled_debits(spark: SparkSession, root: str, fraction: float = 0.01,
                   seed: int = 42) -> DataFrame:
    return sketches.sample_rows(SourceTables(spark, root).cc_debit, fraction, seed)


# Links and models ---------------------------------------------------------------------------


def card_link_components(spark: SparkSession, root: str) -> DataFrame:
    """Cards linked by a shared address id or e-mail (trimmed, lower-cased)."""
    card = SourceTables(spark, root).card
    email = F.lower(F.trim("email"))
    by_address = card.where(F.col("add_id").isNotNull()).select(
        F.col("c_number").alias("node"), F.concat(F.lit("address:"), "add_id").alias("group"))
    by_email = card.where(email != F.lit("")).select(
        F.col("c_number").alias("node"), F.concat(F.lit("email:"), email).alias("group"))
    labelled = connected_components(by_address.unionByName(by_email))
    return components_with_size(labelled).select(F.col("node").alias("c_number"), "component",
                                                 "size")


def spend_trend_per_card(spark: SparkSession, root: str) -> DataFrame:
    return models.spend_trend(SourceTables(spark, root).cc_debit)


def spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return models.spend_forecast(t.card, t.cc_debit)


def forecast_backtest(spark: SparkSession, root: str, last_month: str = "2024-12-01") -> DataFrame:
    t = SourceTables(spark, root)
    return models.forecast_backtest(t.card, t.cc_debit, last_month)


def card_spend_segments(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return models.spend_segments(t.card, t.cc_debit)


def missed_payment_risk(spark: SparkSession, root: str,
                        as_of: str = "2024-10-01 00:00:00") -> DataFrame:
    t = SourceTables(spark, root)
    return payment_risk.missed_payment_risk(t.cc_debit, t.cc_paid, as_of)
