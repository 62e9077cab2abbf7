"""Staging, merges and the balance report against their reference SQL.

Run over the sf0.01 tables and over the small tables full of NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from cardledger.jobs import batches, core
from cardledger.jobs import reference_sql as ref
from tests.compare import assert_same_rows

CASES = {
    "stage_card_details": (batches.stage_card_details, ref.STAGE_CARD_DETAILS),
    "stage_debit_details": (batches.stage_debit_details, ref.STAGE_DEBIT_DETAILS),
    "stage_credit_details": (batches.stage_credit_details, ref.STAGE_CREDIT_DETAILS),
    "delta_card_details": (batches.delta_card_details, ref.DELTA_CARD_DETAILS),
    "delta_debit_details": (batches.delta_debit_details, ref.DELTA_DEBIT_DETAILS),
    "delta_credit_details": (batches.delta_credit_details, ref.DELTA_CREDIT_DETAILS),
    "delta_address_fallback": (batches.delta_address_fallback, ref.DELTA_ADDRESS_FALLBACK),
    "merge_cards": (batches.merge_cards, ref.MERGE_CARDS),
    "merge_debits": (batches.merge_debits, ref.MERGE_DEBITS),
    "merge_credits": (batches.merge_credits, ref.MERGE_CREDITS),
    "merge_debits_by_id": (core.merge_debits_by_id, ref.MERGE_DEBITS_BY_ID),
    "merge_credits_by_id": (core.merge_credits_by_id, ref.MERGE_CREDITS_BY_ID),
    "bill_report": (core.bill_report, ref.BILL_REPORT),
    "bill_report_missing_as_zero": (core.bill_report_missing_as_zero,
                                    ref.BILL_REPORT_MISSING_AS_ZERO),
    "card_balances": (core.card_balances, ref.CARD_BALANCES),
    "successful_totals": (core.successful_totals, ref.SUCCESSFUL_TOTALS),
    "address_label": (core.address_label, ref.ADDRESS_LABEL),
    "active_cards": (core.active_cards, ref.ACTIVE_CARDS),
    "preview_cards": (core.preview_cards, ref.PREVIEW_CARDS),
    "over_limit_cards": (core.over_limit_cards, ref.OVER_LIMIT_CARDS),
    "country_outstanding": (core.country_outstanding, ref.COUNTRY_OUTSTANDING),
    "last_payment_age": (core.last_payment_age, ref.LAST_PAYMENT_AGE),
    "card_summary": (core.card_summary, ref.CARD_SUMMARY),
    "payment_type_mix": (core.payment_type_mix, ref.PAYMENT_TYPE_MIX),
    "card_balance_as_of": (core.card_balance_as_of, ref.CARD_BALANCE_AS_OF),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_sf001(spark, sf001, duck_sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck_sf001.query(sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd_rows(spark, odd, duck_odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck_odd.query(sql))
