"""Spending and payment analytics over the stored ledgers.

Every aggregate over transactions is grouped first on (card, day) or finer keys
with map-side combining, so the busiest card costs at most one row per day per
task before any join or window sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions.predicates import is_active, is_success, normalised_category
from cardledger.operators.asof import latest_before
from cardledger.operators.running import running_sum
from cardledger.plans.staging import resolve_addresses


def successful_debits(cc_debit: DataFrame) -> DataFrame:
    return cc_debit.where(is_success("d_status"))


def successful_payments(cc_paid: DataFrame) -> DataFrame:
    return cc_paid.where(is_success("c_status"))


def daily_spend(cc_debit: DataFrame) -> DataFrame:
    """Per calendar day: successful debits, their total and the distinct cards."""
    return (successful_debits(cc_debit).where(F.col("tx_date").isNotNull())
            .groupBy(F.to_date("tx_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amt_spend").alias("total_amount"),
                 F.count_distinct("c_number").alias("cards")))


def spend_by_category(cc_debit: DataFrame) -> DataFrame:
    """Per normalised category: successful debits, their total and the distinct cards."""
    return (successful_debits(cc_debit)
            .groupBy(normalised_category("category").alias("category"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amt_spend").alias("total_amount"),
                 F.count_distinct("c_number").alias("cards")))


def country_category_spend(cc_debit: DataFrame, card: DataFrame, address: DataFrame,
                           city: DataFrame, country: DataFrame) -> DataFrame:
    """Successful spending per cardholder country and normalised category.

    Debits are summed per card and category first, so the join to the cards
    carries one row per card and category, not one per debit.
    """
    per_card = (successful_debits(cc_debit)
                .groupBy("c_number", normalised_category("category").alias("category"))
                .agg(F.count(F.lit(1)).alias("__n"), F.sum("amt_spend").alias("__total")))
    countries = resolve_addresses(card.select("c_number", "add_id"), address, city, country)
    located = per_card.join(countries.select(F.col("c_number").alias("__c"), "cn_name"),
                            F.col("c_number") == F.col("__c"), "left")
    return (located.groupBy(F.col("cn_name").alias("country"), "category")
            .agg(F.sum("__n").cast("bigint").alias("tx_count"),
                 F.sum("__total").alias("total_amount")))


def _dated(ledger: DataFrame, amount: str) -> DataFrame:
    return ledger.where(F.col("c_number").isNotNull() & F.col("tx_date").isNotNull()).select(
        "c_number", "tx_date", "tx_id", F.col(amount).alias("amount"))


def monthly_card_statement(cc_debit: DataFrame, cc_paid: DataFrame) -> DataFrame:
    """Per card and calendar month: successful spending, payments and the net change."""
    month = F.trunc("tx_date", "month").alias("month")
    d = _dated(successful_debits(cc_debit), "amt_spend").select(
        "c_number", month, F.col("amount").alias("d"), F.lit(None).cast("bigint").alias("p"),
        F.lit(1).alias("dn"), F.lit(0).alias("pn"))
    p = _dated(successful_payments(cc_paid), "amt_paid").select(
        "c_number", month, F.lit(None).cast("bigint").alias("d"), F.col("amount").alias("p"),
        F.lit(0).alias("dn"), F.lit(1).alias("pn"))
    g = (d.unionByName(p).groupBy("c_number", "month")
         .agg(F.coalesce(F.sum("d"), F.lit(0)).alias("debit_total"),
              F.coalesce(F.sum("p"), F.lit(0)).alias("credit_total"),
              F.sum("dn").cast("bigint").alias("debit_count"),
              F.sum("pn").cast("bigint").alias("credit_count")))
    return g.withColumn("net", F.col("debit_total") - F.col("credit_total"))


def billing_cycle_statement(card: DataFrame, cc_debit: DataFrame, cc_paid: DataFrame) -> DataFrame:
    """Per card and billing cycle (closing on the card's billing day): spent, paid, net."""
    day = F.to_date("tx_date").alias("day")
    d = (_dated(successful_debits(cc_debit), "amt_spend").groupBy("c_number", day)
         .agg(F.sum("amount").alias("d"), F.lit(None).cast("bigint").alias("p")))
    p = (_dated(successful_payments(cc_paid), "amt_paid").groupBy("c_number", day)
         .agg(F.lit(None).cast("bigint").alias("d"), F.sum("amount").alias("p")))
    days = d.unionByName(p)
    billing = card.where(F.col("billing_date").between(1, 28)).select("c_number", "billing_date")
    dated = days.join(billing, "c_number")
    close_this_month = F.make_date(F.year("day"), F.month("day"), F.col("billing_date"))
    cycle_end = F.when(F.dayofmonth("day") <= F.col("billing_date"), close_this_month) \
        .otherwise(F.add_months(close_this_month, 1))
    return (dated.groupBy("c_number", cycle_end.alias("cycle_end"))
            .agg(F.coalesce(F.sum("d"), F.lit(0)).alias("spent"),
                 F.coalesce(F.sum("p"), F.lit(0)).alias("paid"))
            .withColumn("net", F.col("spent") - F.col("paid")))


def running_balance(cc_debit: DataFrame, cc_paid: DataFrame) -> DataFrame:
    """Each successful transaction with the card's balance after it, in time order."""
    def signed(ledger: DataFrame, amount: str, name: str, sign: int) -> DataFrame:
        rows = _dated(ledger, amount).where(F.col("amount").isNotNull())
        return rows.select("c_number", F.lit(name).alias("ledger"), "tx_id",
                           F.col("tx_date").alias("tx_time"), "amount",
                           (F.col("amount") * sign).alias("__signed"))

    rows = (signed(successful_debits(cc_debit), "amt_spend", "debit", 1)
            .unionByName(signed(successful_payments(cc_paid), "amt_paid", "credit", -1)))
    # Hour buckets: a card's rows of one hour share a window, earlier hours an offset.
    out = running_sum(rows, "c_number", ["tx_time", "tx_id"], "__signed",
                      F.date_trunc("hour", "tx_time"), "balance")
    return out.select("c_number", "ledger", "tx_id", "tx_time", "amount", "balance")


def rolling_30d_spend(cc_debit: DataFrame) -> DataFrame:
    """Per card and spending day: that day's and the trailing thirty days' spending."""
    per_day = (_dated(successful_debits(cc_debit), "amt_spend")
               .groupBy("c_number", F.to_date("tx_date").alias("day"))
               .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("day_total")))
    trailing = (Window.partitionBy("c_number").orderBy(F.unix_date("day"))
                .rangeBetween(-29, Window.currentRow))
    return per_day.withColumn("rolling_30d", F.sum("day_total").over(trailing))


def top_spenders(cc_debit: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` cards with the largest successful spending, ranked 1..n."""
    totals = (successful_debits(cc_debit).where(F.col("c_number").isNotNull())
              .groupBy("c_number").agg(F.sum("amt_spend").alias("total"))
              .where(F.col("total").isNotNull()))
    top = totals.orderBy(F.col("total").desc(), F.col("c_number").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("c_number").asc()))
    return top.select(rank.alias("rank"), "c_number", "total")


def amount_outliers(cc_debit: DataFrame, min_rows: int = 10, z: float = 3.0) -> DataFrame:
    """Successful debits more than ``z`` standard deviations from their card's mean."""
    rows = successful_debits(cc_debit).where(F.col("c_number").isNotNull()
                                             & F.col("amt_spend").isNotNull())
    stats = (rows.groupBy("c_number")
             .agg(F.count(F.lit(1)).alias("__n"), F.avg("amt_spend").alias("mean"),
                  F.stddev_pop("amt_spend").alias("stddev"))
             .where((F.col("__n") >= min_rows) & (F.col("stddev") > 0)))
    scored = rows.join(stats, "c_number").withColumn(
        "z", (F.col("amt_spend") - F.col("mean")) / F.col("stddev"))
    return (scored.where(F.abs("z") > z)
            .select("tx_id", "c_number", F.col("amt_spend").alias("amount"), "mean", "stddev", "z"))


def card_activity_span(cc_debit: DataFrame, cc_paid: DataFrame) -> DataFrame:
    """Per card seen in either ledger: first and last transaction, count, active days."""
    rows = (cc_debit.select("c_number", "tx_date")
            .unionByName(cc_paid.select("c_number", "tx_date"))
            .where(F.col("c_number").isNotNull()))
    return rows.groupBy("c_number").agg(
        F.min("tx_date").alias("first_tx"), F.max("tx_date").alias("last_tx"),
        F.count(F.lit(1)).alias("tx_count"),
        F.count_distinct(F.to_date("tx_date")).alias("active_days"))


def inactive_cards(card: DataFrame, cc_debit: DataFrame, as_of: str, days: int = 90) -> DataFrame:
    """Active cards without successful spending in the ``days`` before ``as_of``."""
    at = F.lit(as_of).cast(T.TimestampNTZType())
    start = at - F.expr(f"INTERVAL {int(days)} DAYS")
    before = successful_debits(cc_debit).where(F.col("tx_date") < at)
    per_card = before.groupBy("c_number").agg(
        F.max("tx_date").alias("last_debit"),
        F.max(F.when(F.col("tx_date") >= start, 1).otherwise(0)).alias("__recent"))
    return (card.where(is_active("act_flag")).select("c_number")
            .join(per_card, "c_number", "left")
            .where(F.coalesce(F.col("__recent"), F.lit(0)) == 0)
            .select("c_number", "last_debit"))


def repeated_charges(cc_debit: DataFrame, hours: int = 24) -> DataFrame:
    """Successful debits that repeat an alike one at most ``hours`` earlier.

    Charges are alike when card, amount and category (blanks around it and case ignored)
    are equal. Each is compared with the one before it, so a busy card is spread over
    tasks by its amounts and categories.
    """
    charges = cc_debit.where(is_success("d_status") & F.col("c_number").isNotNull()
                             & F.col("tx_date").isNotNull() & F.col("amt_spend").isNotNull())
    alike = Window.partitionBy("c_number", "amt_spend", F.lower(F.trim("category"))
                               ).orderBy("tx_date", "tx_id")
    return (charges.withColumn("previous_tx_id", F.lag("tx_id").over(alike))
            .withColumn("__previous", F.lag("tx_date").over(alike))
            .where(F.col("tx_date") <= F.col("__previous") + F.make_dt_interval(hours=F.lit(hours)))
            .select("tx_id", "c_number", "tx_date", F.col("amt_spend").alias("amount"),
                    "previous_tx_id"))


def spend_by_details_at_purchase(debits: DataFrame, versions: DataFrame, address: DataFrame, city: DataFrame,
                                 country: DataFrame) -> DataFrame:
    """Successful purchases by the cardholder's country and card status when they were made.

    ``debits`` is a final ledger and ``versions`` the dated card history. ``version_found`` is false,
    and country and status NULL, for purchases before the first version of their card.
    """
    purchases = debits.where(is_success("status") & F.col("card_number").isNotNull() & F.col("tx_time").isNotNull())
    located = resolve_addresses(versions, address, city, country).select(
        F.col("c_number").alias("card_number"), "valid_from", "version", "act_flag", F.col("cn_name").alias("country"))
    dated = latest_before(purchases.select("card_number", "tx_time", "amount"), located, "card_number", "tx_time",
                          "valid_from", ["valid_from", "version"], ["country", "act_flag"], "version_found")
    # Summed per card first, so that distinct cards need no list of their own.
    groups = ["version_found", "country", "act_flag"]
    per_card = dated.groupBy(*groups, "card_number").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    return per_card.groupBy(*groups).agg(F.sum("n").alias("purchases"), F.count(F.lit(1)).alias("cards"),
                                         F.sum("total").alias("total_amount"))
