"""Restarts, stream batch splits and replays, JDBC reads, CSV feeds and exports."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from cardledger import schemas
from cardledger.jobs import batches, core, streams, warehouse
from cardledger.plans import merge, report, staging
from cardledger.plans.cycle import DELTA_STEPS, StopAfter
from cardledger.sources import files, jdbc
from cardledger.sources.tables import SourceTables
from cardledger.streaming import alerts, merges
from tests.compare import rows_of


def _rows(df):
    return rows_of(df.toPandas())


@pytest.fixture(scope="module")
def uninterrupted(spark, sf0001):
    return _rows(warehouse.delta_cycle(spark, sf0001))


@pytest.mark.parametrize("step", DELTA_STEPS)
def test_restart_after_any_step_gives_same_warehouse(spark, sf0001, uninterrupted, step):
    t, p = SourceTables(spark, sf0001), warehouse.new_pipeline(spark)
    p.history_run(t.read, "2025-04-01")
    raw = {n: t.feed(n) for n in warehouse.FEED_NAMES}
    with pytest.raises(StopAfter):
        p.delta_run(raw, "april", "2025-04-01", stop_after=step)
    for name in ("card_details", "debit_details", "credit_details"):
        assert p.wh.table(name).count() > 0
    p.delta_run(raw, "april", "2025-04-01")
    assert _rows(p.summary()) == uninterrupted
    export = os.path.join(p.export_root, "bill_report_2025-04-01")
    assert len([f for f in os.listdir(export.removeprefix("file:"))
                if f.endswith(".csv")]) == 1


def test_merges_are_idempotent(spark, sf0001):
    t = SourceTables(spark, sf0001)
    w, b = core.delta_warehouse(t), core.delta_batch(t)
    assert _rows(merge.merge_cards(w.cards, b.cards)) == _rows(w.cards)
    assert _rows(merge.merge_transactions(w.debits, b.debits)) == _rows(w.debits)
    assert _rows(merge.merge_transactions_by_id(
        merge.merge_transactions_by_id(w.debits, b.debits), b.debits)) == _rows(
        merge.merge_transactions_by_id(w.debits, b.debits))


def test_report_law_and_partitioning(spark, sf001):
    r = core.bill_report(spark, sf001)
    assert r.where("available_limit + outstanding_amount != card_limit").count() == 0
    t = SourceTables(spark, sf001)
    w = core.history_warehouse(t)
    shuffled = report.bill_report(w.cards.repartition(3), w.debits.repartition(5),
                                  w.credits.repartition(2))
    assert _rows(shuffled) == _rows(r)


def _split_feed(src: str, folder: str, parts: int, reverse: bool = False) -> list[str]:
    # The real feed rows, only divided into several files to arrive one by one.
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    order = range(parts - 1, -1, -1) if reverse else range(parts)
    paths = []
    for i, k in enumerate(order):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(k * size, size), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("reverse", [False, True])
def test_card_stream_equals_batch_merge_whatever_the_split(spark, odd, reverse):
    landing = tempfile.mkdtemp(prefix="cardledger-feed-")
    hold = tempfile.mkdtemp(prefix="cardledger-hold-")
    paths = _split_feed(f"{odd}/card_delta.parquet", hold, 4, reverse)
    t, p = SourceTables(spark, odd), warehouse.new_pipeline(spark)
    merges.start_card_table(p.wh, "cards", staging.stage_card_details(
        t.card, t.address, t.city, t.country))
    checkpoint = tempfile.mkdtemp(prefix="cardledger-ck-")
    for batch in (paths[:2], paths[2:] + paths[:1]):
        for path in batch:
            shutil.copy(path, os.path.join(landing, f"{len(os.listdir(landing))}-"
                                           + os.path.basename(path)))
        stream = merges.feed_stream(spark, landing, "card_delta", max_files_per_trigger=1)
        merges.merge_card_stream(stream, p.wh, "cards", t.address_delta, t.city, t.country,
                                 checkpoint)
    assert _rows(p.wh.table("cards")) == _rows(batches.merge_cards(spark, odd))


def test_stream_totals_read_only_new_parts_and_outlast_compaction(spark, odd):
    t, p = SourceTables(spark, odd), warehouse.new_pipeline(spark)
    debits = staging.stage_debit_details(t.cc_debit)
    p.wh.publish("debits", debits.where("amount < 100"))
    read = []

    def counted(ledger):
        read.append(ledger.count())
        return merges.card_totals(ledger)

    totals = merges.RunningTotals("totals", counted)
    totals.update(p.wh, "debits")
    p.wh.publish_appended("debits", debits.where("amount >= 100"))
    totals.update(p.wh, "debits")
    totals.update(p.wh, "debits")
    assert read == [debits.where("amount < 100").count(), debits.where("amount >= 100").count()]
    expected = _rows(merges.card_totals(debits.where("amount IS NOT NULL")))
    assert _rows(totals.read(p.wh, "card_number")) == expected
    p.wh.publish_appended("debits", debits.limit(0), compact_after=2)
    totals.update(p.wh, "debits")
    assert _rows(totals.read(p.wh, "card_number")) == expected


def test_debit_stream_survives_restart_and_replay(spark, odd):
    landing = tempfile.mkdtemp(prefix="cardledger-feed-")
    hold = tempfile.mkdtemp(prefix="cardledger-hold-")
    paths = _split_feed(f"{odd}/cc_debit_delta.parquet", hold, 3)
    t, p = SourceTables(spark, odd), warehouse.new_pipeline(spark)
    p.wh.publish("debits", staging.stage_debit_details(t.cc_debit))
    checkpoint = tempfile.mkdtemp(prefix="cardledger-ck-")
    for i, path in enumerate(paths + paths[:1]):
        shutil.copy(path, os.path.join(landing, f"delivery-{i}.parquet"))
        stream = merges.feed_stream(spark, landing, "cc_debit_delta")
        merges.merge_ledger_stream(stream, p.wh, "debits", staging.delta_debit_details,
                                   checkpoint)
    assert _rows(p.wh.table("debits")) == _rows(batches.merge_debits(spark, odd))


def test_limit_alerts_whatever_the_split_order_and_replay(spark, odd):
    t, p = SourceTables(spark, odd), warehouse.new_pipeline(spark)
    p.wh.publish("debit_details", staging.stage_debit_details(t.cc_debit))
    p.wh.publish("credit_details", staging.stage_credit_details(t.cc_paid, t.tx_type))
    limits = t.card.selectExpr("c_number AS card_number", "c_limit AS card_limit")
    watch = alerts.LimitAlerts(p.wh, limits)
    watch.refresh()
    feeds = {"cc_paid_delta": ("credit_details", lambda b: staging.delta_credit_details(b, t.tx_type)),
             "cc_debit_delta": ("debit_details", staging.delta_debit_details)}
    for feed, (ledger, convert) in feeds.items():
        landing, hold = tempfile.mkdtemp(prefix="cardledger-feed-"), tempfile.mkdtemp(prefix="cardledger-hold-")
        checkpoint = tempfile.mkdtemp(prefix="cardledger-ck-")
        paths = _split_feed(f"{odd}/{feed}.parquet", hold, 3, reverse=True)
        for i, path in enumerate(paths + paths[:1]):
            shutil.copy(path, os.path.join(landing, f"delivery-{i}.parquet"))
            if i != 1:
                watch.follow(merges.feed_stream(spark, landing, feed, max_files_per_trigger=1), ledger, convert, checkpoint)
    assert _rows(p.wh.table(alerts.ALERTS).toDF("c_number", "tx_time", "balance", "c_limit")) == \
        _rows(streams.limit_crossing_alerts(spark, odd))


def test_csv_stream_reads_like_the_csv_feed(spark, odd):
    landing = tempfile.mkdtemp(prefix="cardledger-csv-") + "/feed"
    feed = SourceTables(spark, odd).cc_debit_delta
    files.write_feed_csv(feed, landing)
    with open(f"{landing}/short.csv", "w") as fh:  # a broken line made up for this test
        fh.write(",".join(feed.columns) + "\n1,DB1\n")
    arrived = []
    merges.run_until_done(merges.feed_stream(spark, landing, "cc_debit_delta", "csv"),
                          lambda batch, _: arrived.extend(_rows(batch)),
                          tempfile.mkdtemp(prefix="cardledger-ck-"), "csv_feed")
    assert sorted(arrived, key=repr) == sorted(_rows(feed), key=repr)


def test_partitioned_jdbc_read_matches_source(spark, sf0001):
    source = jdbc.JdbcSource(f"jdbc:derby:memory:cards{os.getpid()};create=true")
    card = SourceTables(spark, sf0001).card
    jdbc.write_table(card, source, "CARD", mode="overwrite")
    whole = jdbc.read_table(spark, source, "CARD")
    sliced = jdbc.read_table(spark, source, "CARD", "C_NUMBER", num_partitions=4)
    assert sliced.rdd.getNumPartitions() == 4
    parts = jdbc.read_table(spark, source, "CARD", conditions=[
        "\"c_limit\" < 5000", "\"c_limit\" >= 5000", "\"c_limit\" IS NULL"])
    assert parts.rdd.getNumPartitions() == 3 and _rows(parts) == _rows(whole)
    lower = [c.lower() for c in whole.columns]
    assert _rows(sliced.toDF(*lower)) == _rows(card) == _rows(whole.toDF(*lower))


def test_csv_feed_roundtrip_and_header_check(spark, odd):
    folder = tempfile.mkdtemp(prefix="cardledger-csv-")
    feed = SourceTables(spark, odd).cc_debit_delta
    files.write_feed_csv(feed, f"{folder}/ok")
    assert _rows(files.read_feed_csv(spark, f"{folder}/ok", "cc_debit_delta").drop("broken_line")) == _rows(feed)
    reordered = feed.select("tx_id", "c_number", "tx_date", "amt_spend", "category", "d_status")
    files.write_feed_csv(reordered, f"{folder}/bad")
    with pytest.raises(Exception):
        files.read_feed_csv(spark, f"{folder}/bad", "cc_debit_delta").collect()


def test_export_rerun_replaces_and_empty_report_keeps_header(spark, odd):
    root = tempfile.mkdtemp(prefix="cardledger-export-")
    r = core.bill_report(spark, odd)
    files.export_report(r, root, "2025-01-31")
    folder = files.export_report(r, root, "2025-01-31")
    parts = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(parts) == 1
    assert _rows(files.read_report(spark, folder)) == _rows(r)
    empty = files.export_report(r.limit(0), root, "2025-02-01")
    (part,) = [f for f in os.listdir(empty) if f.endswith(".csv")]
    with open(os.path.join(empty, part)) as fh:
        assert fh.read().strip() == "|".join(schemas.BILL_REPORT.fieldNames())


def test_quarantine_holds_every_feed_row_with_a_problem(spark, odd):
    from cardledger.jobs import feeds as feed_jobs
    from cardledger.plans.cycle import QUARANTINE

    t, p = SourceTables(spark, odd), warehouse.new_pipeline(spark)
    p.history_run(t.read, "2025-04-02")
    p.delta_run({n: t.feed(n) for n in warehouse.FEED_NAMES}, "april", "2025-04-02")
    summary = {r.feed: r.problem_rows for r in feed_jobs.delta_batch_summary(spark, odd).collect()}
    stored = {r.feed: r["count"] for r in p.wh.table(QUARANTINE).groupBy("feed").count().collect()}
    assert stored == {k: v for k, v in summary.items() if v}


def test_history_copied_from_database_in_slices(spark, sf0001):
    from cardledger.sources.jdbc import JdbcSource, write_table

    source = JdbcSource(f"jdbc:derby:memory:history{os.getpid()};create=true")
    t = SourceTables(spark, sf0001)
    for table in schemas.HISTORY + schemas.LOOKUPS:
        write_table(t.read(table.name), source, table.name.upper(), mode="overwrite")
    p = warehouse.new_pipeline(spark)
    p.load_from_database(source, schemas.LOOKUPS + schemas.HISTORY,
                         {"card": ("C_NUMBER", 4), "cc_debit": ("AMT_SPEND", 3)})
    for table in schemas.LOOKUPS + schemas.HISTORY:
        assert _rows(p.keyed(table.name)) == _rows(t.read(table.name))


def test_report_sql_form_equals_dataframe_form(spark, sf001):
    from cardledger.plans.report_sql import bill_report_via_sql

    w = core.history_warehouse(SourceTables(spark, sf001))
    via_sql = bill_report_via_sql(spark, w.cards, w.debits, w.credits)
    assert not [t for t in spark.catalog.listTables()
                if t.isTemporary and t.name.startswith(("cards_", "debits_", "credits_"))]
    assert _rows(via_sql) == _rows(report.bill_report(w.cards, w.debits, w.credits))
