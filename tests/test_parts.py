"""Tables in parts and reads in slices: what is written, what is left alone, and equal results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.jobs import parted, warehouse
from cardledger.plans import parted_cycle
from cardledger.sources import jdbc, parts, slices
from cardledger.sources.tables import SourceTables
from tests.compare import rows_of


def _rows(df):
    return rows_of(df.toPandas())


def _files(wh, name, division):
    """The stored files of each part of a table."""
    rows = wh.table(name).select(division.part.alias("part"), F.input_file_name().alias("file"))
    found = {}
    for r in rows.distinct().collect():
        found.setdefault(r.part, set()).add(r.file)
    return found


@pytest.mark.parametrize("count", [1, 3, 8])
def test_slices_are_even_and_complete(spark, odd, count):
    got = _rows(parted.load_ledger_slices(spark, odd, count))
    t = SourceTables(spark, odd)
    for table in ("cc_debit", "cc_paid"):
        own = sorted(r for r in got if r[0] == table)
        keys = sorted(r.tx_id for r in t.read(table).distinct().collect())
        assert sum(r[2] for r in own) == len(set(keys)) and [r[1] for r in own] == list(range(1, len(own) + 1))
        assert len(own) <= count and max(r[2] for r in own) <= -(-2 * len(set(keys)) // count)
        assert own[0][3] == keys[0] and own[-1][4] == keys[-1] and all(a[4] < b[3] for a, b in zip(own, own[1:]))


def test_borders_from_a_sample_and_odd_keys(spark):
    # Keys made up to repeat, to hold quotes and to be missing.
    keys = [None, "", "it's", "é", "Z", "a"] * 40 + [f"k{i:05d}" for i in range(5000)]
    rows = spark.createDataFrame([(k,) for k in keys], "k string")
    for sampled in (10**6, 500):
        borders = slices.slice_borders(rows, "k", 6, sampled)
        sizes = [rows.where(c).count() for c in slices.key_ranges("k", borders)]
        assert sum(sizes) == len(keys) and max(sizes) < 2 * len(keys) / 6 and len(sizes) == 6
    assert slices.slice_borders(rows.limit(0), "k", 6) == [] and slices.key_ranges("k", []) == ["1 = 1"]


def test_database_is_asked_for_one_row_for_each_border():
    queries = jdbc.border_queries("ledger", '"tx_id"', 1000, 4)
    assert [q.split("OFFSET ")[1].split()[0] for q in queries] == ["250", "500", "750"]
    assert all("FETCH NEXT 1 ROWS ONLY" in q for q in queries) and jdbc.border_queries("ledger", "k", 0, 4) == []


def test_monthly_ledgers_equal_whole_ones(spark, odd):
    today = dt.date.today().isoformat()
    t, p = SourceTables(spark, odd), parted.parted_pipeline(spark)
    p.history_run(t.read, today)
    feeds = warehouse.raw_feeds(t)
    p.delta_run(feeds, "first", today)
    whole = warehouse.delta_cycle(spark, odd)
    assert _rows(p.summary()) == _rows(whole)
    p.delta_run(feeds, "again", today)
    assert _rows(p.summary()) == _rows(whole)
    p.delta_run(feeds, "by id", today, by_id=True)
    assert p.wh.table("debit_details").groupBy("tx_id").count().where("count > 1").isEmpty()


def test_a_week_leaves_the_files_of_other_months(spark, odd):
    today, division = dt.date.today().isoformat(), parts.by_month()
    t, p = SourceTables(spark, odd), parted.parted_pipeline(spark)
    p.history_run(t.read, today)
    before = _files(p.wh, "debit_details", division)
    p.stage_delta(parted.week_feeds(t), "week")
    touched = set(parts.parts_of(p.wh.table("stage_debit_details"), division))
    p.publish_finals()
    after = _files(p.wh, "debit_details", division)
    assert touched and len(before) > 40
    assert all(after[m].isdisjoint(before.get(m, set())) if m in touched else after[m] == before[m] for m in after)


def test_batches_may_be_split(spark, odd):
    t, today = SourceTables(spark, odd), dt.date.today().isoformat()
    feeds, ledgers = parted.week_feeds(t), []
    for pieces in (1, 2):
        p = parted.parted_pipeline(spark)
        p.history_run(t.read, today)
        for k in range(pieces):
            p.stage_delta({n: f.where(F.pmod(F.hash(*f.columns), F.lit(pieces)) == k) for n, f in feeds.items()}, str(k))
            p.publish_finals()
        ledgers.append([_rows(p.wh.table(name)) for name in ("debit_details", "credit_details")])
    assert ledgers[0] == ledgers[1]


def test_tables_by_card_join_without_moving_stored_rows(spark, odd):
    incremental = {r[0]: r[1:] for r in _rows(parted.delta_cycle_incremental(spark, odd))}
    for count in (4, 64):
        for name, rows, _, total, written in _rows(parted.final_tables_by_card(spark, odd, count)):
            assert (rows, total) == incremental[name] and 0 < written <= count
    t = SourceTables(spark, odd)
    p = parted.parted_pipeline(spark, parted_cycle.tables_by_card(16))
    for table in schemas.LOOKUPS + schemas.HISTORY:
        p.load_keyed(table, t.read(table.name))
    p.stage_history()
    p.publish_finals()
    one = t.cc_debit_delta.where("trim(c_number) <> ''").limit(1)
    p.stage_debit_feed(one)
    before = _files(p.wh, "debit_details", parts.by_card(16))
    p.publish_debits()
    after = _files(p.wh, "debit_details", parts.by_card(16))
    assert p.written["debit_details"] == 1 == sum(before.get(k) != v for k, v in after.items())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        totals = p.wh.table("debit_details").groupBy("card_number").agg(F.sum("amount"))
        plan = p.wh.table("card_details").join(totals, "card_number", "left")._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_stored_ledger_rows_are_not_shuffled_when_a_batch_joins_their_part(spark, monkeypatch):
    p, plans = parted.parted_pipeline(spark), []
    row = ["id % 5 AS card_number", "CAST(id AS string) AS tx_id", "TIMESTAMP_NTZ'2025-01-01 00:00:00' AS tx_time",
           "id AS amount", "'fuel' AS category", "'SUCCESS' AS status"]
    write = p.wh.write_version

    def seen(name, rows, *options):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return write(name, rows, *options)

    for first in (0, 90):
        p.wh.append("stage_debit_details", spark.range(first, first + 100).selectExpr(*row))
        monkeypatch.setattr(p.wh, "write_version", seen)
        p.publish_debits()
        monkeypatch.undo()
    merge = next(plan for plan in reversed(plans) if "stored_part" in plan)
    assert merge.lstrip().startswith("Union") and p.wh.table("debit_details").count() == 190
