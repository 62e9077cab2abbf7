"""Plan checks: no Python row functions or Cartesian products, fixed lookups broadcast,
ledger scans pruned to the columns the report needs."""

from __future__ import annotations

import pytest

from cardledger.jobs import analytics, core
from cardledger.jobs.warehouse import raw_feeds
from cardledger.operators.latest import keyed_upsert
from cardledger.plans import feeds, merge
from cardledger.sources.tables import SourceTables


def merged_cards(spark, folder):
    return core.delta_warehouse(SourceTables(spark, folder)).cards


def merged_debits(spark, folder):
    return core.delta_warehouse(SourceTables(spark, folder)).debits


def feed_problems(spark, folder):
    return feeds.all_problems(raw_feeds(SourceTables(spark, folder)))


JOBS = [core.bill_report, merged_cards, merged_debits, core.merge_credits_by_id,
        core.card_summary, feed_problems, analytics.running_balance,
        analytics.card_state_as_of, analytics.country_category_spend,
        analytics.rolling_30d_spend, analytics.amount_outliers]


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_functions_or_cartesian_products(spark, sf001, capsys, job):
    plan = _plan(job(spark, sf001), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_report_prunes_ledger_columns_and_broadcasts_lookups(spark, sf001, capsys):
    plan = _plan(core.bill_report(spark, sf001), capsys)
    assert "ReadSchema: struct<c_number:bigint,amt_spend:bigint,d_status:string>" in plan
    assert "ReadSchema: struct<c_number:bigint,amt_paid:bigint,c_status:string>" in plan
    assert plan.count("BroadcastHashJoin") >= 2


def test_newest_version_is_combined_before_the_shuffle(spark, sf001, capsys):
    plan = _plan(merged_cards(spark, sf001), capsys)
    assert "partial_max" in plan


def test_jobs_without_addresses_join_only_the_ledgers(spark, sf0001):
    from cardledger.jobs import core

    for job in (core.card_balances, core.over_limit_cards):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join ") == 2


@pytest.mark.parametrize("upsert", [merge.merge_transactions_by_id, keyed_upsert], ids=lambda f: f.__name__)
def test_upsert_shuffles_a_large_batch_once(spark, upsert):
    columns = "tx_id string, amount bigint, status string"
    stored = spark.createDataFrame([("a", 1, "SUCCESS"), ("b", 2, None)], columns)
    batch = spark.createDataFrame([("b", 3, None), ("b", 2, "FAILED"), ("c", None, None), (None, 5, "SUCCESS")], columns)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = upsert(stored, batch, "tx_id")
        rows = {tuple(r) for r in merged.collect()}
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows == {("a", 1, "SUCCESS"), ("b", 3, None), ("c", None, None)}
    assert "ReusedExchange" in plan
