"""The risk of missed payments is judged by the payments that followed."""

from __future__ import annotations

import pandas as pd

from cardledger.plans.payment_risk import missed_payment_risk
from cardledger.sources.tables import SourceTables

AS_OF = "2024-10-01 00:00:00"


def test_risk_ranks_cards_and_ignores_later_rows(spark, data_dir):
    t = SourceTables(spark, f"{data_dir}/sf0.1")
    risk = missed_payment_risk(t.cc_debit, t.cc_paid, AS_OF).toPandas()
    later = t.cc_paid.where("upper(c_status) = 'SUCCESS' AND tx_date >= timestamp_ntz'2024-10-01' "
                            "AND tx_date < timestamp_ntz'2024-12-30'")
    paid = {r[0] for r in later.select("c_number").distinct().collect()}
    missed = ~risk.c_number.isin(paid)
    assert risk.c_number.is_unique and risk.risk.between(0, 1).all() and len(risk) >= 1000
    ranks, n = risk.risk.rank(), missed.sum()
    area = (ranks[missed].sum() - n * (n + 1) / 2) / (n * (~missed).sum())
    assert area >= 0.8, area
    assert abs(risk.risk.mean() - missed.mean()) <= 0.05
    before = "tx_date < timestamp_ntz'2024-10-01'"
    again = missed_payment_risk(t.cc_debit.where(before), t.cc_paid.where(before), AS_OF).toPandas()
    both = risk.merge(again, on="c_number", how="outer")
    pd.testing.assert_series_equal(both.risk_x, both.risk_y, check_names=False)


def test_risk_without_history(spark, odd):
    t = SourceTables(spark, odd)
    assert missed_payment_risk(t.cc_debit.limit(0), t.cc_paid.limit(0), AS_OF).count() == 0
