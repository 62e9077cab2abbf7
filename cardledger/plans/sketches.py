"""Approximate summaries of the debit ledger with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.predicates import normalised_category
from cardledger.plans.spending import successful_debits
from cardledger.plans.staging import resolve_addresses

# Relative standard deviation of the distinct-count sketch (HyperLogLog++). A 5%
# error bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Counts from sketches of 2^14 places are off by 0.8 % (one standard deviation), small ones by less.
REACH_LOG_SIZE = 14
# Rank accuracy of the quantile sketch: ranks are off by at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cards_per_category(cc_debit: DataFrame) -> DataFrame:
    """Estimated distinct cards per normalised category of successful debits."""
    return (successful_debits(cc_debit)
            .groupBy(normalised_category("category").alias("category"))
            .agg(F.approx_count_distinct("c_number", rsd=DISTINCT_RSD).alias("approx_cards")))


def approx_amount_quantiles(cc_debit: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful amounts per category."""
    rows = successful_debits(cc_debit).where(F.col("amt_spend").isNotNull())
    q = F.percentile_approx("amt_spend", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (rows.groupBy(normalised_category("category").alias("category"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("category", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def heavy_hitter_cards(cc_debit: DataFrame, share: float = 0.01,
                       tolerance: float = 0.001) -> DataFrame:
    """Cards holding at least ``share`` of all debit rows, with their row counts.

    Counts are exact (a map-side-combined count per card), so each estimate has no
    error; the cut is placed halfway inside the tolerated band below ``share``,
    which keeps every card at or above ``share`` and none below
    ``share - tolerance``.
    """
    total = cc_debit.agg(F.count(F.lit(1))).scalar()
    per_card = (cc_debit.where(F.col("c_number").isNotNull()).groupBy("c_number")
                .agg(F.count(F.lit(1)).alias("est_rows")))
    return per_card.where(F.col("est_rows") >= total * F.lit(share - tolerance / 2))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision hashes the whole row with the seed, so the same seed and input
    give the same rows however the input is split into partitions or files, and
    the filter runs inside the scan's code-generated stage.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    uniform = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(uniform < F.lit(fraction))


def reach_summaries(cc_debit: DataFrame, card: DataFrame, address: DataFrame, city: DataFrame,
                    country: DataFrame) -> DataFrame:
    """The cards that spent successfully per country, normalised category and day, as sketches.

    Sketches of any days and categories can be united later without counting a card twice.
    """
    rows = successful_debits(cc_debit).where(F.col("c_number").isNotNull() & F.col("tx_date").isNotNull())
    spent = rows.select("c_number", normalised_category("category").alias("category"),
                        F.to_date("tx_date").alias("day")).distinct()
    countries = resolve_addresses(card.select("c_number", "add_id"), address, city, country)
    located = spent.join(countries.select("c_number", F.col("cn_name").alias("country")), "c_number", "left")
    return located.groupBy("country", "category", "day").agg(
        F.hll_sketch_agg("c_number", F.lit(REACH_LOG_SIZE)).alias("cards"))


def card_reach(summaries: DataFrame, first_day: str, last_day: str, categories: list[str]) -> DataFrame:
    """Estimated distinct cards per country in a period and some categories, from stored summaries."""
    wanted = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
                             & F.col("category").isin(categories))
    return wanted.groupBy("country").agg(F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("approx_cards"))
