"""What is kept between runs: merged files, delivered addresses and the stored report."""

from __future__ import annotations

import os
import random

import pytest

from cardledger import schemas
from cardledger.jobs import csv_feeds, parted, warehouse
from cardledger.jobs.warehouse import new_pipeline, raw_feeds
from cardledger.operators.asof import latest_before
from cardledger.plans import report
from cardledger.plans.report_upkeep import KEPT_REPORT, KeptReportPipeline
from cardledger.sources.tables import SourceTables
from tests.compare import rows_of

DAY = "2025-04-01"


def _rows(df):
    return rows_of(df.toPandas())


def test_each_file_is_merged_once(spark, odd):
    t = SourceTables(spark, odd)
    got = {r[:2]: r[2:] for r in _rows(csv_feeds.delta_cycle_new_files(spark, odd))}
    sizes = {name: t.feed(name).count() for name in (*csv_feeds.FEED_NAMES, "cc_debit_week", "cc_paid_week")}
    assert [got[1, f][0] for f in csv_feeds.FEED_NAMES] == [sizes[f] for f in csv_feeds.FEED_NAMES]
    assert [got[2, f][0] for f in csv_feeds.FEED_NAMES] == [0, 0, sizes["cc_debit_week"], sizes["cc_paid_week"]]
    assert all(got[3, f] == (0, got[2, f][1]) for f in csv_feeds.FEED_NAMES)
    p = new_pipeline(spark)
    p.history_run(t.read, DAY)
    feeds = raw_feeds(t)
    for feed, week in (("cc_debit_delta", "cc_debit_week"), ("cc_paid_delta", "cc_paid_week")):
        feeds[feed] = feeds[feed].unionByName(t.feed(week))
    p.delta_run(feeds, "all", DAY)
    assert got[3, "cc_debit_delta"][1] == p.wh.table("debit_details").count()
    assert got[3, "cc_paid_delta"][1] == p.wh.table("credit_details").count()


def test_kept_report_equals_a_new_one_after_every_batch(spark, odd):
    t, base = SourceTables(spark, odd), new_pipeline(spark)
    p = KeptReportPipeline(base.wh, base.export_root)
    p.history_run(t.read, DAY)
    before = {}
    for number, (name, feeds) in enumerate((("first", raw_feeds(t)), ("week", parted.week_feeds(t)), ("week", parted.week_feeds(t)))):
        p.delta_run(feeds, name, DAY)
        kept = p.wh.table(KEPT_REPORT)
        anew = report.bill_report(*[p.wh.table(n) for n in ("card_details", "debit_details", "credit_details")])
        assert _rows(kept.drop("last_change")) == _rows(anew) == _rows(p.wh.table("bill_report"))
        now = {r[0]: r[1:] for r in _rows(kept)}
        changed = {c for c, r in now.items() if c not in before or r[:-1] != before[c][:-1]}
        if number == 1:
            assert changed == {c for c, r in now.items() if r[-1] == 2} != set()
        if number == 2:
            assert now == before
        before = now


def test_keyed_store_follows_its_database(spark, odd):
    got = {r[:2]: r[2:] for r in _rows(warehouse.sync_keyed_store(spark, odd))}
    t, p = SourceTables(spark, odd), new_pipeline(spark)
    for table in schemas.HISTORY:
        p.load_keyed(table, t.read(table.name))
    p.write_back(raw_feeds(t))
    for table in schemas.HISTORY:
        before, after = ({r[table.key]: r for r in source(table.name).collect()} for source in (t.read, p.keyed))
        shared = before.keys() & after.keys()
        same = sum(before[k] == after[k] for k in shared)
        assert got[1, table.name] == (len(after.keys() - before.keys()), len(shared) - same, 0, same)
        assert got[2, table.name] == (0, len(shared) - same, len(after.keys() - before.keys()), same)
        counts = p.sync_keyed(table, t.read(table.name)).first()
        assert counts.deleted == got[2, table.name][2] and _rows(p.keyed(table.name)) == _rows(t.read(table.name))


def test_refreshed_addresses_change_nothing_else(spark, odd):
    t, p = SourceTables(spark, odd), new_pipeline(spark)
    p.history_run(t.read, DAY)
    before = {r.card_number: r for r in p.wh.table("card_details").collect()}
    moved = {r.card_number: r for r in p.refresh_addresses(t.address_delta).collect()}
    after = {r.card_number: r for r in p.wh.table("card_details").collect()}
    assert moved and before.keys() == after.keys()
    assert all(after[c].asDict() == before[c].asDict() | (moved[c].asDict() if c in moved else {}) for c in before)
    assert p.refresh_addresses(t.address_delta).isEmpty()


def test_versions_as_of_a_time(spark):
    rng = random.Random(4)
    stamp = lambda: f"2024-01-0{rng.randint(1, 4)} {rng.randint(0, 3):02d}:00:00"
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), stamp() if rng.random() > .05 else None, i) for i in range(300)]
    versions = [(k, stamp(), n, f"v{k}.{n}" if n % 3 else None) for k in (1, 2, 4) for n in range(1, 15 * k)]
    got = latest_before(
        spark.createDataFrame(rows, "k int, at string, n int").selectExpr("k", "CAST(at AS timestamp_ntz) AS at", "n"),
        spark.createDataFrame(versions, "k int, since string, number int, name string")
        .selectExpr("k", "CAST(since AS timestamp_ntz) AS since", "number", "name"),
        "k", "at", "since", ["since", "number"], ["name", "number"], "found").select("n", "name", "number", "found")
    expected = []
    for k, at, n in rows:
        valid = [(since, number, name) for own, since, number, name in versions if own == k and at and since <= at]
        expected.append((n, *(max(valid)[:0:-1] if valid else (None, None)), bool(valid)))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
