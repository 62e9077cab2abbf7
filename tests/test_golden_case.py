"""A hand-made history and delta batch whose balance report was worked out by hand.

Every row below is made up for the test. Each card pins one rule: a dated
version beats an undated one, a stale version loses, a tie goes to the batch,
replayed rows collapse while corrected ones count twice, status case is
ignored, the flag is case-sensitive, cards that only spent are not reported,
and a missing country blanks the whole address label.
"""

from __future__ import annotations

import io

import pandas as pd
import pytest

from cardledger import schemas
from cardledger.functions.conversions import conform_feed
from cardledger.plans import merge, report, staging

T = " 00:00:00"

SOURCES = {
    "country": "cn_id,cn_name\nC1,Norland\n",
    "city": "ct_id,ct_name,cn_id\nT1,Easton,C1\nT2,Weston,C9\n",
    "tx_type": "tx_type_id,tx_type_desc\nP1,Transfer\n",
    "address": 'add_id,street,ct_id\nA1,"1 Main St, Flat 2",T1\nA2,2 Side St,T2\n',
    "card": (
        "c_number,full_name,mob,email,issue_date,update_date,exp_date,billing_date,c_limit,"
        "act_flag,add_id,c_type\n"
        f"1,Updated,101,1@example.com,2020-01-01{T},,2030-01-01{T},5,1000,A,A1,GOLD\n"
        f"2,NeverPaid,102,2@example.com,2020-01-01{T},2021-01-01{T},2030-01-01{T},5,1000,A,A1,GOLD\n"
        f"3,Settled,103,3@example.com,2020-01-01{T},2021-01-01{T},2030-01-01{T},5,1000,A,A1,GOLD\n"
        f"4,Overpaid,104,4@example.com,2020-01-01{T},,2030-01-01{T},5,1000,A,A2,GOLD\n"
        f"5,LowerFlag,105,5@example.com,2020-01-01{T},2021-01-01{T},2030-01-01{T},5,1000,a,A1,GOLD\n"
        f"6,NoLimit,106,6@example.com,2020-01-01{T},2021-01-01{T},2030-01-01{T},5,,A,A1,GOLD\n"
        f"7,Corrected,107,7@example.com,2020-01-01{T},2021-01-01{T},2030-01-01{T},5,1000,A,A1,GOLD\n"
        f"8,Expired,108,8@example.com,2020-01-01{T},2021-01-01{T},2021-06-01{T},5,1000,A,A1,GOLD\n"
        f"9,Tied,109,9@example.com,2020-01-01{T},2021-01-01{T},2030-01-01{T},5,1000,A,A1,GOLD\n"),
    "cc_debit": (
        "c_number,tx_id,tx_date,amt_spend,category,d_status\n"
        f"1,D1,2022-01-01{T},300,food,Success\n1,D2,2022-01-02{T},999,food,FAILED\n"
        f"1,D3,2022-01-03{T},50,fuel,PENDING\n2,D4,2022-01-01{T},400,food,SUCCESS\n"
        f"3,D5,2022-01-01{T},200,food,SUCCESS\n4,D6,2022-01-01{T},100,food,success\n"
        f"5,D7,2022-01-01{T},100,food,SUCCESS\n6,D8,2022-01-01{T},100,food,SUCCESS\n"
        f"7,D9,2022-01-01{T},100,food,SUCCESS\n8,D10,2022-01-01{T},1500,travel,SUCCESS\n"
        f"99,D11,2022-01-01{T},70,food,SUCCESS\n"),
    "cc_paid": (
        "c_number,tx_id,tx_date,amt_paid,c_status,tx_type_id\n"
        f"1,R1,2022-01-10{T},100,SUCCESS,P1\n2,R2,2022-01-10{T},400,FAILED,P1\n"
        f"3,R3,2022-01-10{T},200,SUCCESS,P1\n4,R4,2022-01-10{T},150,SUCCESS,P9\n"
        f"5,R5,2022-01-10{T},10,SUCCESS,P1\n6,R6,2022-01-10{T},10,SUCCESS,P1\n"
        f"7,R7,2022-01-10{T},20,SUCCESS,P1\n8,R8,2022-01-10{T},100,SUCCESS,P1\n"
        f"9,R9,2022-01-10{T},30,SUCCESS,P1\n"),
}

FEEDS = {
    "card_delta": (
        "c_number,full_name,mob,email,issue_date,update_date,exp_date,billing_date,c_limit,"
        "act_flag,add_id,c_type\n"
        f"1,Updated,101,1@example.com,2020-01-01{T},2022-02-01{T},2030-01-01{T},5,2000,A,A3,GOLD\n"
        f"7,Corrected,107,7@example.com,2020-01-01{T},2022-02-01{T},2030-01-01{T},5,1000,A,A1,GOLD\n"
        f"8,Expired,108,8@example.com,2020-01-01{T},2020-06-01{T},2021-06-01{T},5,1,I,A3,GOLD\n"
        f"9,Tied,109,9@example.com,2020-01-01{T},2021-01-01{T},2030-01-01{T},5,900,A,A3,GOLD\n"
        f"10,New,110,10@example.com,2022-02-01{T},,2030-01-01{T},5,1000,A,A3,GOLD\n"),
    "address_delta": "add_id,street,ct_id\nA3,3 New Rd,T1\n",
    "cc_debit_delta": (
        "c_number,tx_id,tx_date,amt_spend,category,d_status\n"
        f"1,D1,2022-01-01{T},300,food,Success\n1,D3,2022-01-03{T},50,fuel,SUCCESS\n"
        f"7,D9,2022-01-01{T},120,food,SUCCESS\n"),
    "cc_paid_delta": (
        "c_number,tx_id,tx_date,amt_paid,c_status,tx_type_id\n"
        f"4,R4,2022-01-10{T},150,SUCCESS,P9\n1,R10,2022-02-10{T},25,success,P1\n"),
}


def _text(spark, csv: str, columns: list[str]):
    pdf = pd.read_csv(io.StringIO(csv), dtype=str, keep_default_na=False)
    pdf = pdf.astype(object).where(pdf != "", None)
    return spark.createDataFrame(pdf[columns].to_dict("records"),
                                 ", ".join(f"{c} string" for c in columns))


@pytest.fixture(scope="module")
def result(spark):
    src = {n: conform_feed(_text(spark, csv, schemas.KEYED_TABLES[n].columns),
                           schemas.KEYED_TABLES[n]) for n, csv in SOURCES.items()}
    raw = {n: _text(spark, csv, schemas.FEEDS[n].columns) for n, csv in FEEDS.items()}
    cards = merge.latest_cards(staging.stage_card_details(
        src["card"], src["address"], src["city"], src["country"]))
    debits = staging.stage_debit_details(src["cc_debit"])
    credits = staging.stage_credit_details(src["cc_paid"], src["tx_type"])
    cards = merge.merge_cards(cards, staging.delta_card_details(
        raw["card_delta"], raw["address_delta"], src["city"], src["country"]))
    debits = merge.merge_transactions(debits, staging.delta_debit_details(raw["cc_debit_delta"]))
    credits = merge.merge_transactions(credits, staging.delta_credit_details(
        raw["cc_paid_delta"], src["tx_type"]))
    return cards, debits, credits


def test_table_sizes(result):
    cards, debits, credits = result
    assert (cards.count(), debits.count(), credits.count()) == (10, 13, 10)


def test_report(result):
    rows = sorted(tuple(r) for r in report.bill_report(*result).collect())
    assert rows == [
        (1, "GOLD", "Updated", 101, "1@example.com", "3 New Rd_Easton_Norland", 5, 2000, 1775, 225),
        (4, "GOLD", "Overpaid", 104, "4@example.com", None, 5, 1000, 1050, -50),
        (7, "GOLD", "Corrected", 107, "7@example.com", None, 5, 1000, 800, 200),
        (8, "GOLD", "Expired", 108, "8@example.com", "1 Main St, Flat 2_Easton_Norland", 5, 1000,
         -400, 1400),
    ]


def test_missing_as_zero_adds_one_sided_cards(result):
    rows = {r.card_number: r.outstanding_amount
            for r in report.bill_report(*result, missing_as_zero=True).collect()}
    assert rows[2] == 400 and rows[9] == -30 and len(rows) == 6


def test_epoch_stored_and_tie_goes_to_batch(result):
    cards = {r.card_number: r for r in result[0].collect()}
    assert str(cards[4].update_date) == "1970-01-01 00:00:00"
    assert cards[9].card_limit == 900
    assert cards[8].card_limit == 1000 and cards[8].active_flag == "A"
