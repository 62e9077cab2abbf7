"""The probability that a card with debt makes no payment in the next ninety days."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.predicates import is_success
from cardledger.sources.locations import write_and_reread

HORIZON_DAYS = 90
# Spans, in days before the reference time, over which payments are counted.
RECENT_DAYS = (90, 365)


def _days(moment: Column, days: int) -> Column:
    return moment + F.make_dt_interval(F.lit(days))


def owing_cards(cc_debit: DataFrame, cc_paid: DataFrame, moment: Column) -> DataFrame:
    """Cards that owe at ``moment``, with the habits that earlier transactions show.

    ``missed`` is 1 if the card makes no payment within the horizon from ``moment`` on; it
    is known only if the ledgers reach that far.
    """
    paid = cc_paid.where(is_success("c_status")).select(
        "c_number", "tx_date", (-F.col("amt_paid")).alias("owed"), F.lit(True).alias("payment"))
    spent = cc_debit.where(is_success("d_status")).select(
        "c_number", "tx_date", F.col("amt_spend").alias("owed"), F.lit(False).alias("payment"))
    rows = paid.unionByName(spent).where(F.col("c_number").isNotNull()
                                         & (F.col("tx_date") < _days(moment, HORIZON_DAYS)))
    before = F.col("tx_date") < moment
    habits = {"payments": before & F.col("payment"), "charges": before & ~F.col("payment")}
    for days in RECENT_DAYS:
        habits[f"payments_{days}"] = habits["payments"] & (F.col("tx_date") >= _days(moment, -days))
    return (rows.groupBy("c_number").agg(
        F.sum(F.when(before, F.col("owed"))).alias("owed"),
        F.coalesce(F.max((~before & F.col("payment")).cast("int")), F.lit(0)).alias("paid_after"),
        *[F.log1p(F.count_if(seen)).alias(name) for name, seen in habits.items()])
        .where("owed > 0").withColumn("missed", 1 - F.col("paid_after")).drop("paid_after", "owed"))


def missed_payment_risk(cc_debit: DataFrame, cc_paid: DataFrame, as_of: str) -> DataFrame:
    """Per card that owes at ``as_of``: probability of no payment in the next ninety days.

    A logistic regression learns from the ninety days before ``as_of``, whose outcome is
    known by then, so no later row has any influence. Without a card that owed at their
    beginning there is nothing to learn from, and every risk is 0.5.
    """
    moment = F.lit(as_of).cast("timestamp_ntz")
    debits, payments = (ledger.where(F.col("tx_date") < moment) for ledger in (cc_debit, cc_paid))
    past = write_and_reread(owing_cards(debits, payments, _days(moment, -HORIZON_DAYS)), "payment-habits")
    now = owing_cards(debits, payments, moment).drop("missed")
    if past.isEmpty():
        return now.select("c_number", F.lit(0.5).alias("risk"))
    vectors = VectorAssembler(inputCols=[c for c in now.columns if c != "c_number"], outputCol="features")
    model = LogisticRegression(labelCol="missed", regParam=1e-4).fit(vectors.transform(past))
    return model.transform(vectors.transform(now)).select(
        "c_number", vector_to_array("probability")[1].alias("risk"))
