"""The outstanding-balance report and the per-card totals behind it.

For one card let D be the sum of its successful debits and P the sum of its
successful payments (NULL amounts skipped; NULL when nothing is summed).
The report lists each card whose flag is exactly 'A', whose limit, D and P
are all known and where D differs from P:

* ``outstanding_amount = D - P`` (negative when overpaid);
* ``available_limit = card_limit - D + P``.

A card that only spent or only paid is therefore absent unless
``missing_as_zero`` is set. Each ledger is summed per card before it meets the
cards, so the two ledgers can never multiply each other's rows; the sums are
combined on the map side, so one card holding a large share of all rows costs
one partial row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.predicates import address_label, is_active, is_success

REPORT_COLUMNS = ["card_number", "card_type", "full_name", "mobile", "email", "cust_address",
                  "billing_day", "card_limit", "available_limit", "outstanding_amount"]


def successful_total(ledger: DataFrame, total: str, count: str | None = None,
                     key: str = "card_number", amount: str = "amount",
                     status: str = "status") -> DataFrame:
    """Per key: sum of non-NULL amounts of successful rows (and optionally their count).

    Only keys with at least one successful row appear; a NULL key is its own group.
    """
    aggs = [F.sum(amount).alias(total)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return ledger.where(is_success(status)).groupBy(key).agg(*aggs)


def card_totals(cards: DataFrame, debits: DataFrame, credits: DataFrame) -> DataFrame:
    """Cards with their successful debit total D and payment total P (NULL if none)."""
    d = successful_total(debits, "debit_total")
    p = successful_total(credits, "credit_total")
    return cards.join(d, "card_number", "left").join(p, "card_number", "left")


def reported_cards(cards: DataFrame, debits: DataFrame, credits: DataFrame,
                   missing_as_zero: bool = False) -> DataFrame:
    """The final cards that the report lists, with ``available_limit`` and ``outstanding_amount``."""
    t = card_totals(cards, debits, credits)
    d, p = F.col("debit_total"), F.col("credit_total")
    if missing_as_zero:
        has_activity = d.isNotNull() | p.isNotNull()
        d, p = F.coalesce(d, F.lit(0)), F.coalesce(p, F.lit(0))
        keep = has_activity & (d != p)
    else:
        keep = d.isNotNull() & p.isNotNull() & (d != p)
    return (t.where(is_active("active_flag") & F.col("card_limit").isNotNull() & keep)
            .withColumns({"available_limit": F.col("card_limit") - d + p, "outstanding_amount": d - p}))


def bill_report(cards: DataFrame, debits: DataFrame, credits: DataFrame,
                missing_as_zero: bool = False) -> DataFrame:
    """The balance report over final cards, debits and credits."""
    return reported_cards(cards, debits, credits, missing_as_zero).select(
        "card_number", "card_type", "full_name", F.col("contact_number").alias("mobile"), "email",
        address_label("address", "city", "country").alias("cust_address"),
        "billing_day", "card_limit", "available_limit", "outstanding_amount")


def card_balances(cards: DataFrame, debits: DataFrame, credits: DataFrame) -> DataFrame:
    """Every final card with D, P and the balance, without the report's filters."""
    t = card_totals(cards, debits, credits)
    d, p = F.col("debit_total"), F.col("credit_total")
    return t.select("card_number", "active_flag", "card_limit", "debit_total", "credit_total",
                    (F.col("card_limit") - d + p).alias("available_limit"),
                    (d - p).alias("outstanding_amount"))


def successful_totals(cc_debit: DataFrame, cc_paid: DataFrame) -> DataFrame:
    """Per ledger and card: total of successful amounts and number of successful rows."""
    d = successful_total(cc_debit, "total", "tx_count", key="c_number", amount="amt_spend",
                         status="d_status")
    p = successful_total(cc_paid, "total", "tx_count", key="c_number", amount="amt_paid",
                         status="c_status")
    return (d.select(F.lit("debit").alias("ledger"), F.col("c_number").alias("card_number"),
                     "total", "tx_count")
            .unionByName(p.select(F.lit("credit").alias("ledger"),
                                  F.col("c_number").alias("card_number"), "total", "tx_count")))


def address_labels(card_details: DataFrame) -> DataFrame:
    """card_number and the single-line label ``address_city_country``."""
    return card_details.select("card_number",
                               address_label("address", "city", "country").alias("cust_address"))


def active_cards(card_details: DataFrame) -> DataFrame:
    """Cards whose flag is exactly 'A'."""
    return card_details.where(is_active("active_flag"))


def over_limit_cards(report: DataFrame) -> DataFrame:
    """Report rows whose outstanding amount exceeds the credit limit."""
    return (report.where(F.col("outstanding_amount") > F.col("card_limit"))
            .select("card_number", "card_limit", "outstanding_amount"))


def country_outstanding(cards: DataFrame, debits: DataFrame, credits: DataFrame) -> DataFrame:
    """Report rows summed per country of the card's stored address."""
    return (reported_cards(cards, debits, credits).groupBy("country")
            .agg(F.count(F.lit(1)).alias("cards"),
                 F.sum("outstanding_amount").alias("outstanding_total"),
                 F.count(F.when(F.col("outstanding_amount") < 0, 1)).alias("negative_cards")))


def last_payment_age(report: DataFrame, credits: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Latest successful payment of each reported card and its age in days at ``as_of``."""
    last = (credits.where(is_success("status")).groupBy("card_number")
            .agg(F.max("tx_time").alias("last_payment")))
    return (report.select("card_number").join(last, "card_number", "left")
            .select("card_number", "last_payment",
                    F.datediff(F.lit(as_of).cast("date"), F.to_date("last_payment"))
                    .alias("days_since")))


def card_summary(cards: DataFrame, debits: DataFrame, credits: DataFrame) -> DataFrame:
    """One profile row per final card: totals, counts of successful rows, last activity."""

    def per_card(ledger: DataFrame, total: str, count: str, last: str) -> DataFrame:
        ok = is_success("status")
        return ledger.groupBy("card_number").agg(
            F.sum(F.when(ok, F.col("amount"))).alias(total),
            F.count(F.when(ok, 1)).alias(count),
            F.max("tx_time").alias(last))

    d = per_card(debits, "debit_total", "debit_count", "__last_d")
    p = per_card(credits, "credit_total", "credit_count", "__last_p")
    t = cards.join(d, "card_number", "left").join(p, "card_number", "left")
    return t.select("card_number", "card_type", "country", "active_flag", "card_limit",
                    "debit_total", "credit_total",
                    F.coalesce("debit_count", F.lit(0)).alias("debit_count"),
                    F.coalesce("credit_count", F.lit(0)).alias("credit_count"),
                    F.greatest("__last_d", "__last_p").alias("last_tx"))


def payment_type_mix(credits: DataFrame) -> DataFrame:
    """Successful payments per payment type with their share of the value."""
    per_type = (credits.where(is_success("status")).groupBy("paid_by")
                .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total")))
    # One row per payment type, so the grand total is a window over a tiny table.
    grand = F.sum("total").over(Window.partitionBy())
    return per_type.select("paid_by", "payments", "total",
                           F.try_divide(F.col("total"), grand).cast("double").alias("share"))


def report_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cards whose report row was added, removed or changed (all columns, NULL equal NULL)."""
    cols = [c for c in REPORT_COLUMNS if c != "card_number"]
    b = before.select("card_number", *[F.col(c).alias(f"__b_{c}") for c in cols],
                      F.lit(True).alias("__in_b"))
    a = after.select("card_number", *[F.col(c).alias(f"__a_{c}") for c in cols],
                     F.lit(True).alias("__in_a"))
    joined = b.join(a, "card_number", "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"__b_{c}").eqNullSafe(F.col(f"__a_{c}"))
    change = (F.when(F.col("__in_b").isNull(), "added")
              .when(F.col("__in_a").isNull(), "removed")
              .when(~same, "changed"))
    return (joined.select("card_number", change.alias("change"),
                          F.col("__b_outstanding_amount").alias("old_outstanding"),
                          F.col("__a_outstanding_amount").alias("new_outstanding"))
            .where(F.col("change").isNotNull()))


def card_balance_as_of(debits: DataFrame, credits: DataFrame, as_of: str) -> DataFrame:
    """Per card: successful debits and payments dated before ``as_of`` and the balance.

    For reconciling a past statement with the ledgers: only rows with a
    transaction time strictly before ``as_of`` count (the date filter reaches the
    Parquet scan), totals are NULL when nothing is summed, and a card appears when
    it has a successful row of either kind before that time.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    d = successful_total(debits.where(F.col("tx_time") < at), "debit_total")
    p = successful_total(credits.where(F.col("tx_time") < at), "credit_total")
    return (d.join(p, "card_number", "full").where(F.col("card_number").isNotNull())
            .select("card_number", "debit_total", "credit_total",
                    (F.col("debit_total") - F.col("credit_total")).alias("outstanding_amount")))
