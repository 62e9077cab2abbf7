"""Feed checks, card history, data quality and spending jobs against their reference SQL."""

from __future__ import annotations

import pytest

from cardledger.jobs import analytics, batches, feeds
from cardledger.jobs import reference_sql as ref
from tests.compare import assert_same_rows

CASES = {
    "delta_feed_validation": (batches.delta_feed_validation, ref.DELTA_FEED_VALIDATION),
    "duplicate_key_report": (feeds.duplicate_key_report, ref.DUPLICATE_KEY_REPORT),
    "distinct_rows": (feeds.distinct_rows, ref.DISTINCT_ROWS),
    "late_transactions": (feeds.late_transactions, ref.LATE_TRANSACTIONS),
    "card_version_history": (batches.card_version_history, ref.CARD_VERSION_HISTORY),
    "card_state_as_of": (analytics.card_state_as_of, ref.CARD_STATE_AS_OF),
    "stale_card_versions": (analytics.stale_card_versions, ref.STALE_CARD_VERSIONS),
    "card_field_changes": (analytics.card_field_changes, ref.CARD_FIELD_CHANGES),
    "orphan_transactions": (analytics.orphan_transactions, ref.ORPHAN_TRANSACTIONS),
    "unresolved_addresses": (analytics.unresolved_addresses, ref.UNRESOLVED_ADDRESSES),
    "card_type_limit_breach": (analytics.card_type_limit_breach, ref.CARD_TYPE_LIMIT_BREACH),
    "expired_active_cards": (analytics.expired_active_cards, ref.EXPIRED_ACTIVE_CARDS),
    "duplicate_transaction_ids": (analytics.duplicate_transaction_ids,
                                  ref.DUPLICATE_TRANSACTION_IDS),
    "status_transitions": (analytics.status_transitions, ref.STATUS_TRANSITIONS),
    "daily_spend": (analytics.daily_spend, ref.DAILY_SPEND),
    "spend_by_details_at_purchase": (analytics.spend_by_details_at_purchase, ref.SPEND_BY_DETAILS_AT_PURCHASE),
    "spend_by_category": (analytics.spend_by_category, ref.SPEND_BY_CATEGORY),
    "country_category_spend": (analytics.country_category_spend, ref.COUNTRY_CATEGORY_SPEND),
    "monthly_card_statement": (analytics.monthly_card_statement, ref.MONTHLY_CARD_STATEMENT),
    "billing_cycle_statement": (analytics.billing_cycle_statement, ref.BILLING_CYCLE_STATEMENT),
    "running_balance": (analytics.running_balance, ref.RUNNING_BALANCE),
    "rolling_30d_spend": (analytics.rolling_30d_spend, ref.ROLLING_30D_SPEND),
    "top_spenders": (analytics.top_spenders, ref.TOP_SPENDERS),
    "amount_outliers": (analytics.amount_outliers, ref.AMOUNT_OUTLIERS),
    "repeated_charges": (analytics.repeated_charges, ref.REPEATED_CHARGES),
    "receivables_aging": (analytics.receivables_aging, ref.RECEIVABLES_AGING),
    "balance_reconciliation": (analytics.balance_reconciliation, ref.BALANCE_RECONCILIATION),
    "card_activity_span": (analytics.card_activity_span, ref.CARD_ACTIVITY_SPAN),
    "inactive_cards": (analytics.inactive_cards, ref.INACTIVE_CARDS),
    "spend_trend_per_card": (analytics.spend_trend_per_card, ref.SPEND_TREND_PER_CARD),
}

# Fitted coefficients come from different float formulas; compare them to 1e-6.
DIGITS = {"spend_trend_per_card": 6}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_sf001(spark, sf001, duck_sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck_sf001.query(sql), digits=DIGITS.get(name, 6))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd_rows(spark, odd, duck_odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck_odd.query(sql), digits=DIGITS.get(name, 6))
