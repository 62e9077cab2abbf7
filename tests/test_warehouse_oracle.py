"""Jobs that write (keyed store, cycles, exports, catalog tables, streams) against
their reference SQL: each returns what it wrote, read back."""

from __future__ import annotations

import pytest

from cardledger.jobs import csv_feeds, feeds, parted, streams, warehouse
from cardledger.jobs import reference_sql as ref
from tests.compare import assert_same_rows

CASES = {
    "delta_batch_summary": (feeds.delta_batch_summary, ref.DELTA_BATCH_SUMMARY),
    "load_lookups": (warehouse.load_lookups, ref.LOAD_LOOKUPS),
    "load_history": (warehouse.load_history, ref.LOAD_HISTORY),
    "keyed_upsert": (warehouse.keyed_upsert_addresses, ref.KEYED_UPSERT),
    "delta_write_back": (warehouse.delta_write_back, ref.DELTA_WRITE_BACK),
    "address_change_refresh": (warehouse.address_change_refresh, ref.ADDRESS_CHANGE_REFRESH),
    "history_cycle": (warehouse.history_cycle, ref.HISTORY_CYCLE),
    "delta_cycle": (warehouse.delta_cycle, ref.DELTA_CYCLE),
    "delta_cycle_csv": (csv_feeds.delta_cycle_csv, ref.DELTA_CYCLE),
    "delta_cycle_incremental": (parted.delta_cycle_incremental, ref.DELTA_CYCLE_INCREMENTAL),
    "withdraw_batch": (parted.withdraw_batch, ref.WITHDRAW_BATCH),
    "cycle_restart": (warehouse.cycle_restart, ref.CYCLE_RESTART),
    "bill_report_change": (warehouse.bill_report_change, ref.BILL_REPORT_CHANGE),
    "export_bill_report": (warehouse.export_bill_report, ref.EXPORT_BILL_REPORT),
    "csv_extract": (warehouse.csv_extract, ref.CSV_EXTRACT),
    "text_table_roundtrip": (warehouse.text_table_roundtrip, ref.TEXT_TABLE_ROUNDTRIP),
    "reclaim_storage": (warehouse.reclaim_storage, ref.RECLAIM_STORAGE),
    "stream_card_merge": (streams.stream_card_merge, ref.STREAM_CARD_MERGE),
    "stream_debit_merge": (streams.stream_debit_merge, ref.STREAM_DEBIT_MERGE),
    "stream_credit_merge": (streams.stream_credit_merge, ref.STREAM_CREDIT_MERGE),
    "stream_daily_spend": (streams.stream_daily_spend, ref.STREAM_DAILY_SPEND),
    "limit_crossing_alerts": (streams.limit_crossing_alerts, ref.LIMIT_CROSSING_ALERTS),
    "stream_outstanding_balance": (streams.stream_outstanding_balance,
                                   ref.STREAM_OUTSTANDING_BALANCE),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd_rows(spark, odd, duck_odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck_odd.query(sql))


@pytest.mark.parametrize("name", ["delta_batch_summary", "history_cycle", "delta_cycle",
                                  "bill_report_change", "export_bill_report",
                                  "text_table_roundtrip", "stream_card_merge"])
def test_matches_reference_sql_sf001(spark, sf001, duck_sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck_sf001.query(sql))
