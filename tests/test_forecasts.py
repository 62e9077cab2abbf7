"""Forecasts of past months, held against a plain computation and against what was spent."""

from __future__ import annotations

import datetime as dt

import pytest

from cardledger.jobs import analytics
from cardledger.plans import models
from cardledger.sources.tables import SourceTables


def _expected(t):
    """Monthly totals by card, and each month's figures computed card by card."""
    cards, spent = {r.c_number for r in t.card.collect()}, {}
    for r in t.cc_debit.where("upper(d_status) = 'SUCCESS' AND tx_date IS NOT NULL AND amt_spend IS NOT NULL").collect():
        if r.c_number in cards:
            months = spent.setdefault(r.c_number, {})
            m = r.tx_date.year * 12 + r.tx_date.month - 1
            months[m] = months.get(m, 0) + r.amt_spend
    out = {}
    for target in range(2024 * 12, 2025 * 12):
        rows = []
        for months in spent.values():
            if min(months) < target:
                since = max(min(months), target - 12)
                recent = sorted((months.get(m, 0) for m in range(since, target)), reverse=True)
                usual = recent[1:2] + recent[1:] if len(recent) > 1 else recent
                rows.append((months.get(target, 0), sum(recent) / 12, max(0, sum(usual) / len(recent))))
        n = len(rows)
        out[dt.date(target // 12, target % 12 + 1, 1)] = (
            n, *(sum(c) for c in zip(*rows)), sum(abs(b - a) for a, b, _ in rows) / n, sum(abs(f - a) for a, _, f in rows) / n)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_backtest_of_every_month(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r[0]: r[1:] for r in analytics.forecast_backtest(spark, root).collect()}
    expected = _expected(SourceTables(spark, root))
    assert got.keys() == expected.keys()
    for month, row in expected.items():
        assert got[month] == pytest.approx(row)
    if folder == "sf001":
        assert sum(r[5] for r in got.values()) < 0.8 * sum(r[4] for r in got.values())


def test_backtest_gives_what_was_forecast_then(spark, odd):
    t = SourceTables(spark, odd)
    then = models.spend_forecast(t.card, t.cc_debit.where("tx_date < '2024-12-01'")).agg({"forecast": "sum"}).first()[0]
    tested = {r.month: r.forecast_total for r in analytics.forecast_backtest(spark, odd).collect()}
    assert tested[dt.date(2024, 12, 1)] == pytest.approx(then)
