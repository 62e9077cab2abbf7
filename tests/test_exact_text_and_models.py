"""Text files give back what was written, and the spending models serve their purpose.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from cardledger.plans import models
from cardledger.plans.feeds import feed_problems
from cardledger.plans.history import field_changes
from cardledger.sources import files

TEXTS = [("a", "b"), ("", None), (None, ""), ('say "hi"', "x,y"), (" padded ", "two\nlines"), ('""', "|"),
         ("\\N", "\u0001")]
DEBIT = "c_number bigint, tx_id string, tx_date timestamp_ntz, amt_spend bigint, category string, d_status string"


def test_extract_gives_back_every_text(spark, tmp_path):
    df = spark.createDataFrame(TEXTS, "p string, q string")
    files.extract_columns(df, ["p", "q"], f"{tmp_path}/x")
    assert {tuple(r) for r in files.read_extract(spark, f"{tmp_path}/x", ["p", "q"]).collect()} == set(TEXTS)


def test_text_table_gives_back_every_text(spark):
    df = spark.createDataFrame(TEXTS, "p string, q string")
    files.create_text_table(spark, "exact_text_test", df.schema)
    try:
        df.write.insertInto("exact_text_test")
        assert {tuple(r) for r in spark.table("exact_text_test").collect()} == set(TEXTS)
    finally:
        spark.sql("DROP TABLE exact_text_test")


def test_whole_numbers_of_64_bits_are_no_problem(spark):
    names = ["c_number", "full_name", "mob", "email", "issue_date", "update_date", "exp_date", "billing_date",
             "c_limit", "act_flag", "add_id", "c_type"]
    rows = [tuple({"c_number": "1", "billing_date": b}.get(n) for n in names) for b in ("3000000000", "1.5")]
    found = feed_problems(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)), "card_delta")
    assert [r.raw_value for r in found.collect()] == ["1.5"]


def test_changed_times_do_not_pass_through_the_session_zone(spark):
    schema = "card_number bigint, t timestamp_ntz"
    before, after = (spark.createDataFrame([(1, dt.datetime(2025, 3, 30, 2, m))], schema) for m in (30, 31))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert field_changes(before, after).first().old_value == "2025-03-30 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_silent_cards_forecast_close_to_nothing(spark):
    spent = [(1, f"a{m}", dt.datetime(2023, m, 5), 1000, "fuel", "SUCCESS") for m in range(1, 13)]
    spent += [(2, f"b{m}", dt.datetime(2024, m, 5), 1000, "fuel", "SUCCESS") for m in range(1, 13)]
    cards = spark.createDataFrame([(1,), (2,), (3,)], "c_number bigint")
    got = {r.c_number: r.forecast for r in models.spend_forecast(cards, spark.createDataFrame(spent, DEBIT)).collect()}
    assert got[1] < 50 and got[3] == 0 and abs(got[2] - 1000) < 1e-6


def test_segments_follow_categories_not_totals(spark):
    day = dt.datetime(2024, 1, 1)
    spent = [(c, f"t{c}", day, 10 ** (1 + c % 5), "fuel" if c < 20 else "travel", "SUCCESS") for c in range(40)]
    cards = spark.createDataFrame([(c,) for c in range(40)], "c_number bigint")
    got = models.spend_segments(cards, spark.createDataFrame(spent, DEBIT), k=2).collect()
    segments = {(r.top_category, r.segment) for r in got}
    assert len(segments) == 2 and len({s for _, s in segments}) == 2
