"""Debt of single cards: its age, and where the warehouse and the keyed ledgers disagree on it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.predicates import is_success
from cardledger.operators.latest import latest_per_key
from cardledger.plans.merge import touched_transactions

# Youngest age in days and name of each age band, oldest first: the order in which debts are paid.
AGE_BANDS = [(91, "days_over_90"), (61, "days_61_90"), (31, "days_31_60"), (1, "days_1_30")]


def receivables_aging(cc_debit: DataFrame, cc_paid: DataFrame, as_of: str) -> DataFrame:
    """Per card with an unpaid rest before the day ``as_of``: the rest, split by age of the charge.

    Settlements pay the oldest charges first. What is left of an age band follows from the
    total of all settlements and the charges up to that band, so one sum per card and band
    is enough and no transaction is ordered. Refunds (negative debits) settle; returned
    payments (negative ones) are charges.
    """
    def signed(ledger: DataFrame, amount: str, status: str, sign: int) -> DataFrame:
        return (ledger.where(is_success(status) & F.col("c_number").isNotNull())
                .where(F.col("tx_date") < F.lit(as_of).cast("date").cast("timestamp_ntz"))
                .select("c_number", "tx_date", (F.col(amount) * sign).alias("charge")))

    rows = (signed(cc_debit, "amt_spend", "d_status", 1)
            .unionByName(signed(cc_paid, "amt_paid", "c_status", -1)))
    age = F.datediff(F.lit(as_of).cast("date"), F.to_date("tx_date"))
    band = F.coalesce(*[F.when(age >= youngest, F.lit(name)) for youngest, name in AGE_BANDS])
    charge = F.col("charge")
    per_card = rows.withColumn("band", band).groupBy("c_number").agg(
        F.sum(F.when(charge < 0, -charge).otherwise(0)).alias("settled"),
        *[F.sum(F.when((charge > 0) & (F.col("band") == name), charge).otherwise(0)).alias(name)
          for _, name in AGE_BANDS])
    charged, unpaid = F.lit(0), {}
    for _, name in AGE_BANDS:
        charged = charged + F.col(name)
        unpaid[name] = F.greatest(F.lit(0), F.least(F.col(name), charged - F.col("settled")))
    return (per_card.where(charged > F.col("settled"))
            .select("c_number", (charged - F.col("settled")).alias("outstanding"),
                    *[unpaid[name].alias(name) for _, name in reversed(AGE_BANDS)]))


@dataclass(frozen=True)
class LedgerBatch:
    """A stored ledger and the batch merged into it, as the warehouse and the keyed store see them.

    The warehouse keeps every distinct row under warehouse names; the keyed store keeps one
    row per transaction id, the batch's replacing the stored one.
    """

    stored: DataFrame
    batch: DataFrame
    keyed_batch: DataFrame


def _touched_totals(ledger: LedgerBatch) -> DataFrame:
    """Per card and transaction id that the batch names: successful total stored before, in
    the warehouse and in the keyed store."""
    ids = ledger.batch.select("tx_id").distinct()
    c_number, tx_id, _, amount, *_ = ledger.keyed_batch.columns
    (status,) = [c for c in ledger.keyed_batch.columns if c.endswith("_status")]
    keyed = latest_per_key(ledger.keyed_batch, tx_id, drop_null_keys=True).select(
        F.col(c_number).alias("card_number"), tx_id, F.col(amount).alias("amount"),
        F.col(status).alias("status"))
    sides = {"stored": ledger.stored.join(ids, "tx_id", "left_semi"),
             "warehouse": touched_transactions(ledger.stored, ledger.batch),
             "source": keyed}
    rows = None
    for side, part in sides.items():
        part = part.where(is_success("status")).select(
            "card_number", "tx_id", *[(F.col("amount") if s == side else F.lit(0).cast("bigint")).alias(s)
                                      for s in sides])
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("card_number", "tx_id").agg(
        *[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sides])


def balance_reconciliation(debits: LedgerBatch, credits: LedgerBatch) -> DataFrame:
    """Cards with a transaction whose total differs between the warehouse and the keyed store.

    Both hold the same rows but for transactions that the batch names. Only these are
    compared one by one; the stored totals are then summed for the departing cards alone.
    """
    touched, stored = None, None
    for kind, ledger in (("debits", debits), ("credits", credits)):
        totals = _touched_totals(ledger)
        departs = (F.col("warehouse") != F.col("source")).cast("bigint")
        zero = F.lit(0).cast("bigint")
        part = totals.select("card_number", departs.alias("departs"), *[
            ((F.col(side) - F.col("stored")) if k == kind else zero).alias(f"{side}_{k}")
            for k in ("debits", "credits") for side in ("warehouse", "source")])
        touched = part if touched is None else touched.unionByName(part)
        rows = ledger.stored.where(is_success("status")).select("card_number", *[
            (F.col("amount") if k == kind else zero).alias(k) for k in ("debits", "credits")])
        stored = rows if stored is None else stored.unionByName(rows)
    sides = [c for c in touched.columns if c not in ("card_number", "departs")]
    cards = (touched.where(F.col("card_number").isNotNull()).groupBy("card_number")
             .agg(F.sum("departs").alias("transactions"), *[F.sum(c).alias(c) for c in sides])
             .where("transactions > 0"))
    before = stored.groupBy("card_number").agg(F.sum("debits").alias("debits"),
                                               F.sum("credits").alias("credits"))
    totals = cards.join(before, "card_number", "left").select("card_number", "transactions", *[
        (F.col(c) + F.coalesce(F.col(c.split("_")[1]), F.lit(0))).alias(c) for c in sides])
    return totals.select(
        "card_number", "warehouse_debits", "source_debits", "warehouse_credits", "source_credits",
        "transactions", F.expr("(warehouse_debits - warehouse_credits) - (source_debits - source_credits)")
        .alias("difference"))
