"""What staging, merges and delta runs leave in their tables, and how bad feeds are treated."""

from __future__ import annotations

import os
import tempfile

import pytest

from cardledger.jobs import batches, core, warehouse
from cardledger.plans import feeds
from cardledger.plans.cycle import QUARANTINE
from cardledger.sources import files
from cardledger.sources.tables import SourceTables
from tests.compare import rows_of


def _rows(df):
    return rows_of(df.toPandas())


@pytest.fixture
def used(monkeypatch):
    """The pipelines that the jobs of one test open."""
    opened = []

    def remember(*args, **kwargs):
        opened.append(warehouse.new_pipeline(*args, **kwargs))
        return opened[-1]

    monkeypatch.setattr(batches, "new_pipeline", remember)
    return opened


@pytest.mark.parametrize("job, table", [
    (batches.stage_card_details, "stage_card_details"),
    (batches.delta_card_details, "stage_card_details"),
    (batches.delta_address_fallback, "stage_card_details"),
    (batches.delta_debit_details, "stage_debit_details"),
    (batches.delta_credit_details, "stage_credit_details"),
    (batches.card_version_history, "card_history"),
])
def test_job_leaves_its_table(spark, odd, used, job, table):
    rows = _rows(job(spark, odd))
    (p,) = used
    assert rows and _rows(p.wh.table(table)) == rows


@pytest.mark.parametrize("job, table", [(batches.merge_cards, "card_details"),
                                        (batches.merge_debits, "debit_details"),
                                        (batches.merge_credits, "credit_details")])
def test_merge_publishes_and_clears_staging(spark, odd, used, job, table):
    rows = _rows(job(spark, odd))
    (p,) = used
    assert _rows(p.wh.table(table)) == rows
    assert p.wh.table(f"stage_{table}").isEmpty()


def test_staging_adds_to_rows_not_yet_merged(spark, odd):
    t = SourceTables(spark, odd)
    p = warehouse.new_pipeline(spark, keyed=t.read)
    p.stage_debits()
    p.stage_debit_feed(t.cc_debit_delta)
    assert p.wh.table("stage_debit_details").count() == (
        t.cc_debit.count() + t.cc_debit_delta.where("tx_id is not null").count())


def test_quarantine_keeps_one_copy_of_each_batch(spark, odd, used):
    batches.delta_feed_validation(spark, odd)
    (p,) = used
    raw = warehouse.raw_feeds(SourceTables(spark, odd))
    first = p.wh.table(QUARANTINE).count()
    p.quarantine(raw, "other")
    p.quarantine(raw, "other")
    assert first > 0 and p.wh.table(QUARANTINE).count() == 2 * first


def test_feed_without_a_declared_column_is_rejected(spark, odd):
    folder = tempfile.mkdtemp(prefix="cardledger-feed-")
    SourceTables(spark, odd).cc_debit_delta.drop("category").write.parquet(
        f"{folder}/cc_debit_delta.parquet")
    with pytest.raises(ValueError):
        SourceTables(spark, folder).feed("cc_debit_delta")


def test_csv_feed_sets_broken_lines_aside(spark):
    folder = tempfile.mkdtemp(prefix="cardledger-csv-")
    # Made up for this test: two good rows, one with awkward text, and two broken lines.
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('add_id,street,ct_id\nA1,"1, ""Old""\nRoad",007\nA2,short\nA3,,""\nA4,a,b,c\n')
    feed = files.read_feed_csv(spark, folder, "address_delta")
    good = feeds.whole_lines({"address_delta": feed})["address_delta"]
    assert sorted(map(tuple, good.collect())) == [("A1", '1, "Old"\nRoad', "007"), ("A3", None, "")]
    assert good.select("add_id").count() == 2
    bad = feeds.quarantine(feed, "address_delta").collect()
    assert sorted(r.raw_row[0].strip() for r in bad) == ["A2,short", "A4,a,b,c"]
    assert {tuple(r.problems) for r in bad} == {("line:wrong_field_count",)}


def test_switches_change_only_what_they_name(spark, odd):
    t, p = SourceTables(spark, odd), warehouse.new_pipeline(spark)
    p.history_run(t.read, "2025-04-03")
    p.delta_run(warehouse.raw_feeds(t), "april", "2025-04-03", by_id=True)
    assert _rows(p.wh.table("debit_details")) == _rows(core.merge_debits_by_id(spark, odd))
    assert _rows(p.wh.table("card_details")) == _rows(batches.merge_cards(spark, odd))
    assert _rows(p.keyed("cc_debit")) == _rows(t.cc_debit)


def test_dropped_scratch_table_leaves_the_catalog(spark):
    p = warehouse.new_pipeline(spark)
    p.wh.publish("kept", spark.range(2).toDF("x"))
    p.wh.publish("scratch", spark.range(3).toDF("x"))
    p.wh.drop("scratch")
    names = [t.name for t in spark.catalog.listTables(p.wh.database)]
    assert p.wh.table("kept").count() == 2
    assert not [n for n in names if n.startswith("scratch")]
