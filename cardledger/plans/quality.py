"""Data-quality findings over the stored tables and the merged ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions.predicates import is_active


def orphan_transactions(card: DataFrame, ledger: DataFrame, name: str, amount: str) -> DataFrame:
    """Ledger rows naming a card number that no stored card has (NULL numbers excluded)."""
    return (ledger.where(F.col("c_number").isNotNull())
            .join(card.select("c_number"), "c_number", "left_anti")
            .select(F.lit(name).alias("ledger"), "tx_id", F.col("c_number").alias("card_number"),
                    F.col("tx_date").alias("tx_time"), F.col(amount).alias("amount")))


def unresolved_addresses(card: DataFrame, address: DataFrame, city: DataFrame,
                         country: DataFrame) -> DataFrame:
    """Cards whose address chain breaks, with the first level that fails."""
    a = address.select(F.col("add_id").alias("__a_id"), F.col("ct_id").alias("__a_ct"))
    ci = city.select(F.col("ct_id").alias("__ci_id"),
                                         F.col("cn_id").alias("__ci_cn"))
    co = country.select(F.col("cn_id").alias("__co_id"))
    chain = (card.select("c_number", "add_id")
             .join(a, F.col("add_id") == F.col("__a_id"), "left")
             .join(ci, F.col("__a_ct") == F.col("__ci_id"), "left")
             .join(co, F.col("__ci_cn") == F.col("__co_id"), "left"))
    level = (F.when(F.col("__a_id").isNull(), "address")
             .when(F.col("__ci_id").isNull(), "city")
             .when(F.col("__co_id").isNull(), "country"))
    return (chain.select("c_number", "add_id", level.alias("missing_level"))
            .where(F.col("missing_level").isNotNull()))


def card_type_limit_breach(card: DataFrame, card_type: DataFrame) -> DataFrame:
    """Cards whose limit exceeds the maximum of their card type (exact type match)."""
    types = card_type.select(F.col("c_type").alias("__t"), "max_limit")
    return (card.join(types, F.col("c_type") == F.col("__t"))
            .where(F.col("c_limit") > F.col("max_limit"))
            .select("c_number", "c_type", "c_limit", "max_limit"))


def expired_active_cards(card: DataFrame, as_of: str) -> DataFrame:
    """Cards flagged exactly 'A' whose expiry date is before ``as_of``."""
    at = F.lit(as_of).cast(T.TimestampNTZType())
    return card.where(is_active("act_flag") & (F.col("exp_date") < at)).select("c_number",
                                                                                "exp_date")


def duplicate_transaction_ids(ledger: DataFrame, name: str) -> DataFrame:
    """Transaction ids held by two or more rows, with distinct amounts and statuses."""
    return (ledger.groupBy("tx_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("amount").alias("distinct_amounts"),
                 F.count_distinct("status").alias("distinct_statuses"))
            .where(F.col("copies") >= 2)
            .select(F.lit(name).alias("ledger"), "tx_id", "copies", "distinct_amounts",
                    "distinct_statuses"))


def status_transitions(ledger: DataFrame, name: str) -> DataFrame:
    """Transaction ids stored with two or more distinct statuses, listed in code-point order.

    Statuses are made distinct per id first, so the list gathered per id holds at
    most one entry per distinct status text.
    """
    statuses = ledger.where(F.col("status").isNotNull()).select("tx_id", "status").distinct()
    return (statuses.groupBy("tx_id")
            .agg(F.array_sort(F.collect_list("status")).alias("statuses"))
            .where(F.size("statuses") >= 2)
            .select(F.lit(name).alias("ledger"), "tx_id", "statuses"))
