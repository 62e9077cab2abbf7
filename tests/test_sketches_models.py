"""Approximate and model jobs against exact brute-force computations of their own."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cardledger.jobs import analytics, warehouse
from cardledger.jobs import reference_sql as ref
from cardledger.jobs.warehouse import new_pipeline
from cardledger.plans import sketches
from cardledger.sources.tables import SourceTables


@pytest.fixture(scope="module")
def debits(sf001):
    return pd.read_parquet(f"{sf001}/cc_debit.parquet")


def _successful(debits: pd.DataFrame) -> pd.DataFrame:
    return debits[debits["d_status"].str.upper().eq("SUCCESS").fillna(False)]


def _category(s: pd.Series) -> pd.Series:
    return s.str.strip(" ").str.lower()


def test_approx_distinct_within_five_percent(spark, sf001, debits):
    ok = _successful(debits).assign(category=lambda d: _category(d["category"]))
    exact = ok.groupby("category", dropna=False)["c_number"].nunique()
    got = analytics.approx_distinct_cards_per_category(spark, sf001).toPandas()
    assert len(got) == len(exact)
    for _, row in got.iterrows():
        key = row["category"] if row["category"] is not None else np.nan
        truth = exact[exact.index.isna()].iloc[0] if key is np.nan else exact[key]
        assert abs(row["approx_cards"] - truth) <= 0.05 * truth


def test_approx_quantiles_within_rank_tolerance(spark, sf001, debits):
    ok = _successful(debits).dropna(subset=["amt_spend"])
    ok = ok.assign(category=_category(ok["category"]))
    got = analytics.approx_amount_quantiles(spark, sf001).toPandas()
    for _, row in got.iterrows():
        grp = ok[ok["category"].isna()] if row["category"] is None else \
            ok[ok["category"] == row["category"]]
        values = np.sort(grp["amt_spend"].to_numpy())
        n = len(values)
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = np.searchsorted(values, row[col], "left") + 1
            hi = np.searchsorted(values, row[col], "right")
            assert lo <= hi, "value must be an amount of the group"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, sf001, debits):
    total = len(debits)
    counts = debits.dropna(subset=["c_number"]).groupby("c_number").size()
    got = analytics.heavy_hitter_cards(spark, sf001).toPandas().set_index("c_number")
    for card, n in counts.items():
        if n >= 0.01 * total:
            assert card in got.index
        if n < 0.009 * total:
            assert card not in got.index
    for card, row in got.iterrows():
        assert abs(row["est_rows"] - counts[card]) <= 0.001 * total


def test_sample_is_uniform_repeatable_and_unchanged(spark, sf001, debits):
    a = analytics.sampled_debits(spark, sf001, 0.01, 7).toPandas()
    b = analytics.sampled_debits(spark, sf001, 0.01, 7).toPandas()
    n = len(debits)
    assert abs(len(a) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sorted(a["tx_id"]) == sorted(b["tx_id"])
    assert set(a["tx_id"]) <= set(debits["tx_id"])
    busiest = debits["c_number"].value_counts().idxmax()
    share = (debits["c_number"] == busiest).mean()
    assert abs((a["c_number"] == busiest).mean() - share) <= 0.01 + 4 * math.sqrt(
        share * (1 - share) / max(len(a), 1))


def _components_brute_force(cards: pd.DataFrame) -> dict:
    parent = {c: c for c in cards["c_number"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    email = cards["email"].str.strip(" ").str.lower()
    for key in (cards["add_id"], email.where(email != "")):
        first = {}
        for card, k in zip(cards["c_number"], key):
            if k is None or (isinstance(k, float) and math.isnan(k)):
                continue
            if k in first:
                union(first[k], card)
            else:
                first[k] = card
    comp = {c: find(c) for c in parent}
    sizes = pd.Series(list(comp.values())).value_counts()
    return {c: (r, int(sizes[r])) for c, r in comp.items() if sizes[r] >= 2}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_link_components_match_union_find(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = _components_brute_force(pd.read_parquet(f"{root}/card.parquet"))
    got = analytics.card_link_components(spark, root).toPandas()
    assert {r.c_number: (r.component, r.size) for r in got.itertuples()} == expected


def test_trend_matches_least_squares_fit(spark, sf001, debits):
    ok = _successful(debits).dropna(subset=["c_number", "tx_date"])
    ok = ok.assign(m=(ok["tx_date"].dt.year - 2021) * 12 + ok["tx_date"].dt.month - 1)
    monthly = ok.groupby(["c_number", "m"])["amt_spend"].sum(min_count=0)
    got = analytics.spend_trend_per_card(spark, sf001).toPandas().set_index("c_number")
    checked = 0
    for card, series in monthly.groupby(level=0):
        ms = series.index.get_level_values(1)
        full = pd.Series(0.0, index=range(ms.min(), ms.max() + 1))
        full[ms] = series.to_numpy()
        if len(full) < 3:
            assert card not in got.index
            continue
        slope, intercept = np.polyfit(full.index.to_numpy(float), full.to_numpy(float), 1)
        assert got.loc[card, "months"] == len(full)
        assert got.loc[card, "slope"] == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert got.loc[card, "intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-4)
        checked += 1
    assert checked == len(got)


def test_forecast_and_segments_cover_every_card(spark, sf001):
    cards = pd.read_parquet(f"{sf001}/card.parquet")["c_number"]
    f = analytics.spend_forecast(spark, sf001).toPandas()
    assert sorted(f["c_number"]) == sorted(cards)
    assert (f["forecast"] >= 0).all()
    s = analytics.card_spend_segments(spark, sf001).toPandas()
    assert sorted(s["c_number"]) == sorted(cards)
    assert set(s["segment"]) <= set(range(-1, 5))


def test_card_reach_is_close_and_summaries_can_be_added_to(spark, sf001, duck_sf001):
    expected = {r.country if isinstance(r.country, str) else None: r.cards
                for r in duck_sf001.query(ref.CARD_REACH).itertuples()}
    t, wh = SourceTables(spark, sf001), new_pipeline(spark).wh
    for part in ("tx_date < '2024-06-01'", "tx_date >= '2024-06-01'"):
        wh.publish_appended("reach", sketches.reach_summaries(t.cc_debit.where(part), t.card, t.address, t.city, t.country))
    added = sketches.card_reach(wh.table("reach"), "2024-03-10", "2024-09-20", ["grocery", "fuel", "travel"])
    for got in (warehouse.card_reach(spark, sf001), added):
        found = {r.country: r.approx_cards for r in got.collect()}
        assert found.keys() == expected.keys()
        assert all(abs(found[c] - n) <= max(1, 0.05 * n) for c, n in expected.items())
