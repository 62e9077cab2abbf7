"""Publishing warehouse tables: all-or-nothing switches, appended parts and compaction."""

from __future__ import annotations

import uuid

from cardledger.sources.catalog import Warehouse
from cardledger.sources.files import export_report
from cardledger.sources.locations import new_work_dir


def _warehouse(spark) -> Warehouse:
    name = f"catalog_test_{uuid.uuid4().hex[:8]}"
    return Warehouse(spark, name, f"{new_work_dir(spark, 'tests')}/{name}").create()


def test_publish_switches_and_keeps_old_version_readable(spark):
    wh = _warehouse(spark)
    first = wh.publish("t", spark.range(3).toDF("x"))
    old = spark.table(wh.qualified(first))
    wh.publish("t", spark.range(5).toDF("x"))
    assert wh.table("t").count() == 5
    assert old.count() == 3


def test_appended_parts_are_compacted(spark):
    wh = _warehouse(spark)
    wh.publish("ledger", spark.range(0, 1).toDF("x"))
    for i in range(1, 7):
        wh.publish_appended("ledger", spark.range(i, i + 1).toDF("x"), compact_after=4)
        assert len(wh.parts("ledger")) <= 4
    assert sorted(r.x for r in wh.table("ledger").collect()) == list(range(7))


def test_small_batches_do_not_rewrite_a_large_history(spark):
    wh = _warehouse(spark)
    history = wh.publish("ledger", spark.range(0, 100_000).selectExpr("id AS x"))
    for i in range(40):
        wh.publish_appended("ledger", spark.range(100_000 + i, 100_001 + i).toDF("x"), compact_after=5)
        assert wh.parts("ledger")[0] == history and len(wh.parts("ledger")) <= 5
    assert sorted(r.x for r in wh.table("ledger").collect()) == list(range(100_040))


def test_append_and_clear_staging(spark):
    wh = _warehouse(spark)
    wh.append("stage", spark.range(2).toDF("x"))
    wh.append("stage", spark.range(2, 4).toDF("x"))
    assert wh.table("stage").count() == 4
    wh.clear("stage", wh.table("stage").schema)
    assert wh.table("stage").count() == 0


def test_files_are_packed_well(spark):
    wh = _warehouse(spark)
    for _ in range(2):
        wh.append("stage", spark.range(2).toDF("x"))
    files = wh.table("stage").inputFiles()
    assert len(files) > 1 and all(".zstd." in f for f in files)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_rows_stay_where_they_are(spark):
    wh = _warehouse(spark)
    wh.publish_bucketed("t", spark.range(1000).selectExpr("id AS k", "0 AS v"), "k")
    changed = wh.table("t").selectExpr("k", "IF(k = 7, 1, v) AS v").unionByName(spark.range(1000, 1003).selectExpr("id AS k", "2 AS v"))
    wh.publish_bucketed("t", changed, "k")
    assert "Exchange" not in _plan(wh.table("t").groupBy("k").count())
    assert {(r.v, r["count"]) for r in wh.table("t").groupBy("v").count().collect()} == {(0, 999), (1, 1), (2, 3)}
    # A version published in another way has no buckets: its rows are dealt out anew.
    wh.publish("t", spark.range(10).selectExpr("id AS k", "3 AS v"))
    wh.publish_bucketed("t", wh.table("t"), "k")
    assert "Exchange" not in _plan(wh.table("t").groupBy("k").count()) and wh.table("t").count() == 10


def test_stored_report_is_exported_as_one_file(spark):
    wh = _warehouse(spark)
    wh.publish("report", spark.range(0, 100, 1, 4).selectExpr("id AS card_number"))
    folder = export_report(wh.table("report"), f"{wh.location}/exports", "2025-01-31", stored=True)
    written = spark.read.option("header", "true").csv(folder)
    assert written.count() == 100 and len(written.inputFiles()) == 1
