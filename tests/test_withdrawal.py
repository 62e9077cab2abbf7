"""A withdrawn batch leaves the warehouse as if it had never come."""

from __future__ import annotations

import pytest

from cardledger.jobs import parted
from cardledger.jobs.warehouse import new_pipeline
from cardledger.plans.withdrawal import RecordedPipeline
from cardledger.sources.tables import SourceTables
from tests.compare import rows_of

TABLES = ("card_details", "debit_details", "credit_details", "bill_report")
DAY = "2025-04-01"


def _tables(p):
    return {name: rows_of(p.wh.table(name).toPandas()) for name in TABLES}


def _run(spark, t, batches):
    base = new_pipeline(spark)
    p = RecordedPipeline(base.wh, base.export_root)
    p.history_run(t.read, DAY)
    for name, feeds in batches:
        p.delta_run(feeds, name, DAY)
    return p


@pytest.mark.parametrize("withdrawn", [0, 1])
def test_other_batches_stay(spark, odd, withdrawn):
    t = SourceTables(spark, odd)
    early, late = parted.dated_batches(t)
    # Rows that both batches bring belong to both.
    late["cc_debit_delta"] = late["cc_debit_delta"].unionByName(early["cc_debit_delta"].where("crc32(tx_id) % 3 = 0"))
    late["card_delta"] = late["card_delta"].unionByName(early["card_delta"].where("crc32(c_number) % 3 = 0"))
    batches = [("early", early), ("late", late)]
    p = _run(spark, t, batches)
    p.withdraw(batches[withdrawn][0], DAY)
    got = _tables(p)
    assert got == _tables(_run(spark, t, [batches[1 - withdrawn]]))
    p.withdraw(batches[withdrawn][0], DAY)
    p.withdraw("never delivered", DAY)
    assert _tables(p) == got


def test_all_batches_withdrawn_and_one_delivered_again(spark, sf0001):
    t = SourceTables(spark, sf0001)
    early, late = parted.dated_batches(t)
    p = _run(spark, t, [])
    history = _tables(p)
    for feeds in (early, early):
        p.delta_run(feeds, "early", DAY)
    p.delta_run(late, "late", DAY)
    p.withdraw("late", DAY)
    p.withdraw("early", DAY)
    assert _tables(p) == history
    p.delta_run(late, "late", DAY)
    assert _tables(p) == _tables(_run(spark, t, [("late", late)]))


def test_a_batch_and_its_withdrawal_leave_older_parts_of_the_ledger(spark, sf0001):
    t = SourceTables(spark, sf0001)
    p = _run(spark, t, [])
    history = {name: p.wh.parts(name) for name in ("debit_details", "credit_details")}
    early, late = parted.dated_batches(t)
    p.delta_run(early, "early", DAY)
    before_late = {name: p.wh.parts(name) for name in history}
    p.delta_run(late, "late", DAY)
    p.withdraw("late", DAY)
    assert all(p.wh.parts(name)[:-1] == older for name, older in before_late.items())
    p.withdraw("early", DAY)
    assert all(p.wh.parts(name)[:1] == older for name, older in history.items())
