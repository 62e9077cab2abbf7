"""Loads that move only the rows whose key repeats. The rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from cardledger import schemas
from cardledger.jobs.warehouse import new_pipeline, sync_keyed_store
from cardledger.operators import repeats
from cardledger.operators.dedup import new_distinct_rows
from cardledger.operators.latest import latest_per_key


@pytest.mark.parametrize("few", [500_000, 1])
def test_only_rows_with_a_repeated_key_are_reduced(spark, monkeypatch, few):
    monkeypatch.setattr(repeats, "FEW_KEYS", few)
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), (None, 5), (None, 5), ("c", None), ("d", 3), ("d", 3)],
                                 "k string, v int")
    seen = []

    def newest(shared: DataFrame) -> DataFrame:
        seen.append(shared.count())
        return latest_per_key(shared, "k")

    got = sorted(map(tuple, repeats.reduce_repeated(rows, "k", newest).collect()), key=str)
    assert got == sorted([("a", 1), ("b", 2), (None, 5), ("c", None), ("d", 3)], key=str)
    assert seen == [6 if few > 1 else 8]
    alone = rows.where("k IN ('a', 'c')")
    assert repeats.reduce_repeated(alone, "k", newest) is alone


def test_ledger_rows_with_null_in_another_column_are_new(spark):
    schema = "id string, a string, b string"
    stored = spark.createDataFrame([("1", "x", None), (None, "y", "z")], schema)
    batch = spark.createDataFrame([("1", None, "x"), ("1", "x", None), (None, "y", "z"), (None, "y", None)], schema)
    got = {tuple(r) for r in new_distinct_rows(stored, batch, "id").collect()}
    assert got == {("1", None, "x"), (None, "y", None)}


def test_large_batch_is_shuffled_once(spark):
    stored = spark.range(0, 100, 1, 4).selectExpr("CAST(id AS string) AS id", "id % 7 AS v")
    batch = spark.range(50, 150, 1, 4).selectExpr("CAST(id AS string) AS id", "id % 7 AS v")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = new_distinct_rows(stored, batch, "id")
        assert {int(r.id) for r in new.collect()} == set(range(100, 150))
        plan = new._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert "ReusedExchange" in plan


def test_first_load_writes_unique_rows_once_and_sync_compares_exactly(spark):
    street = "s" * 20
    rows = spark.createDataFrame([(str(i), f"{street}{i}", "c") for i in range(50)], schemas.ADDRESS.schema)
    p = new_pipeline(spark)
    p.load_keyed(schemas.ADDRESS, rows.unionByName(rows.limit(3)).unionByName(
        spark.createDataFrame([(None, "a", "b")], schemas.ADDRESS.schema)))
    assert p.keyed("address").count() == 50
    version = p._write_keyed(schemas.ADDRESS, rows)
    stored = [t.name for t in spark.catalog.listTables(p.wh.database) if t.name.startswith("address__v")]
    assert len(stored) == 3 and version in stored  # unique rows are written once, repeated ones twice
    changed = rows.where("add_id <> '7'").replace("c", None, subset=["ct_id"])
    assert tuple(p.sync_keyed(schemas.ADDRESS, changed).first()) == ("address", 0, 49, 1, 0)
    assert tuple(p.sync_keyed(schemas.ADDRESS, changed).first()) == ("address", 0, 0, 0, 49)


def test_sync_cuts_repeated_keys_of_its_source(spark):
    rows = spark.createDataFrame([("1", "a", "x"), ("1", "b", "x"), ("2", "c", None), (None, "d", "y")],
                                 schemas.ADDRESS.schema)
    p = new_pipeline(spark)
    p.load_keyed(schemas.ADDRESS, rows.where("street <> 'b'"))
    assert tuple(p.sync_keyed(schemas.ADDRESS, rows).first()) == ("address", 0, 1, 0, 1)
    assert sorted(map(tuple, p.keyed("address").collect())) == [("1", "b", "x"), ("2", "c", None)]


def test_sync_store_keeps_one_copy_of_the_first_load(spark, sf0001):
    before = {d.name for d in spark.catalog.listDatabases()}
    sync_keyed_store(spark, sf0001)
    (database,) = {d.name for d in spark.catalog.listDatabases()} - before
    # The first load, the database's changes, and what either run brought.
    assert sum(t.name.startswith("cc_debit__v") for t in spark.catalog.listTables(database)) <= 6


def test_staged_history_is_known_to_hold_each_key_once(spark):
    rows = spark.createDataFrame([("1", "t1", 5), ("2", "t2", 6)], "c string, t string, amt long").selectExpr(
        "CAST(c AS bigint) AS c_number", "t AS tx_id", "CAST(NULL AS timestamp_ntz) AS tx_date", "amt AS amt_spend",
        "'fuel' AS category", "'SUCCESS' AS d_status")
    p = new_pipeline(spark)
    p.load_keyed(schemas.CC_DEBIT, rows)
    p.stage_debits()
    assert p.wh.one_per_key("stage_debit_details")
    p.stage_debits()
    assert not p.wh.one_per_key("stage_debit_details")
    p.publish_debits()
    assert p.wh.table("debit_details").count() == 2
