"""Per-card spending models: linear trend, next-month forecast with its test, and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.predicates import normalised_category
from cardledger.plans.spending import successful_debits
from cardledger.sources.locations import write_and_reread

# Month index origin: months are counted from January 2021.
ORIGIN_YEAR = 2021
# Feature places that spending categories are hashed to.
CATEGORY_PLACES = 64


def _month_index(ts) -> F.Column:
    return (F.year(ts) - ORIGIN_YEAR) * 12 + F.month(ts) - 1


def monthly_spend(cc_debit: DataFrame) -> DataFrame:
    """Per card and month with a successful debit: month index ``m`` and total ``y``."""
    rows = successful_debits(cc_debit).where(F.col("c_number").isNotNull()
                                             & F.col("tx_date").isNotNull())
    return (rows.groupBy("c_number", _month_index(F.col("tx_date")).alias("m"))
            .agg(F.coalesce(F.sum("amt_spend"), F.lit(0)).cast("double").alias("y")))


def _sum_squares(k: F.Column) -> F.Column:
    """1^2 + ... + k^2 as a polynomial, valid for every integer k (k = 0 gives 0)."""
    k = k.cast("double")
    return k * (k + 1) * (2 * k + 1) / 6


def spend_trend(cc_debit: DataFrame, min_months: int = 3) -> DataFrame:
    """Least-squares line of monthly spending per card, months without spending as 0.

    The months between a card's first and last spending month form the series.
    The zero months add nothing to the sums of y and m*y, and the sums of m and
    m^2 over a run of consecutive months have closed forms, so the fit needs one
    aggregation per card and never materialises the empty months.
    """
    per_card = monthly_spend(cc_debit).groupBy("c_number").agg(
        F.min("m").alias("m0"), F.max("m").alias("m1"), F.sum("y").alias("sy"),
        F.sum(F.col("m") * F.col("y")).alias("smy"))
    n = (F.col("m1") - F.col("m0") + 1).cast("double")
    sm = n * (F.col("m0") + F.col("m1")) / 2
    smm = _sum_squares(F.col("m1")) - _sum_squares(F.col("m0") - 1)
    slope = (n * F.col("smy") - sm * F.col("sy")) / (n * smm - sm * sm)
    fitted = per_card.select("c_number", n.alias("__n"), slope.alias("slope"),
                             ((F.col("sy") - slope * sm) / n).alias("intercept"), "m1", "sy")
    return fitted.where(F.col("__n") >= min_months).select(
        "c_number", F.col("__n").cast("bigint").alias("months"), "slope", "intercept")


def _counted_spend(cc_debit: DataFrame) -> DataFrame:
    return monthly_spend(cc_debit.where(F.col("amt_spend").isNotNull()))


def _usual_month(target: F.Column) -> F.Column:
    """A card's usual month before ``target``, from all its monthly rows before it.

    The mean of the last twelve months, or of those since its first, in which the largest
    counts like the second largest: one exceptional purchase is no sign of the next month.
    """
    recent = F.sort_array(F.collect_list(F.when(F.col("m") >= target - 12, F.col("y"))), asc=False)
    months = F.least(F.lit(12), F.max(target) - F.min("m"))
    total = F.aggregate(recent, F.lit(0.0), lambda a, y: a + y)
    excess = F.when(months > 1, F.coalesce(F.get(recent, F.lit(0)) - F.coalesce(F.get(recent, F.lit(1)), F.lit(0.0)),
                                           F.lit(0.0))).otherwise(0.0)
    return F.greatest(F.lit(0.0), (total - excess) / months)


def _month_start(m: F.Column) -> F.Column:
    return F.make_date(F.lit(ORIGIN_YEAR) + F.floor(m / 12).cast("int"), (m % 12 + 1).cast("int"), F.lit(1))


def spend_forecast(card: DataFrame, cc_debit: DataFrame) -> DataFrame:
    """Next month's successful spending per card: its usual month (see ``_usual_month``).

    The month forecast is the one after the latest month in the ledger. Months without
    spending count as 0, so a card that stopped spending falls towards 0; refunds never take
    a forecast below it. Cards without successful spending forecast 0.
    """
    monthly = _counted_spend(cc_debit)
    target = monthly.agg(F.max("m") + 1).scalar()
    model = monthly.withColumn("target", target).groupBy("c_number").agg(_usual_month(F.col("target")).alias("forecast"))
    return (card.select("c_number").join(model, "c_number", "left")
            .select("c_number", _month_start(target).alias("forecast_month"),
                    F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
                    F.when(F.col("forecast").isNull(), "no history").otherwise("usual month").alias("method")))


def forecast_backtest(card: DataFrame, cc_debit: DataFrame, last_month: str = "2024-12-01", months: int = 12) -> DataFrame:
    """How the forecasts of past months compare with what cards then spent.

    For each of the ``months`` months up to ``last_month``, every card with earlier spending is
    forecast from the rows before that month alone; its baseline is a twelfth of its last
    twelve months. Errors are mean absolute differences per card.
    """
    monthly = _counted_spend(cc_debit).join(card.select("c_number"), "c_number", "left_semi")
    last = _month_index(F.lit(last_month).cast("date"))
    # Each month's total serves all later months under test: the ledger is summed once.
    later = F.filter(F.sequence(last - (months - 1), last), lambda t: t > F.col("m"))
    known = monthly.withColumn("target", F.explode(later)).groupBy("c_number", "target").agg(
        _usual_month(F.col("target")).alias("forecast"),
        (F.sum(F.when(F.col("m") >= F.col("target") - 12, F.col("y")).otherwise(0.0)) / 12).alias("baseline"))
    spent = monthly.select("c_number", F.col("m").alias("target"), F.col("y").alias("actual"))
    compared = known.join(spent, ["c_number", "target"], "left").withColumn("actual", F.coalesce("actual", F.lit(0.0)))
    return compared.groupBy("target").agg(
        F.count(F.lit(1)).alias("cards"), F.sum("actual").cast("bigint").alias("actual_total"),
        F.sum("baseline").alias("baseline_total"), F.sum("forecast").alias("forecast_total"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error")).select(
        _month_start(F.col("target")).alias("month"), "cards", "actual_total", "baseline_total", "forecast_total",
        "baseline_error", "forecast_error")


def spend_segments(card: DataFrame, cc_debit: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Group cards by the mix of their successful spending across categories.

    Features are the shares of a card's spending per category, hashed to a fixed number
    of places, so that any number of category texts works; how much a card spends does
    not count. k-means (Spark ML, distributed) assigns each card with spending to one of
    ``k`` segments. Cards without successful spending form segment -1.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    rows = successful_debits(cc_debit).where(F.col("c_number").isNotNull()
                                             & (F.col("amt_spend") > 0))
    per_cat = (rows.groupBy("c_number", F.coalesce(normalised_category("category"),
                                                   F.lit("unknown")).alias("category"))
               .agg(F.sum("amt_spend").alias("spend"))
               .withColumn("place", F.pmod(F.xxhash64("category"), F.lit(CATEGORY_PLACES))))
    per_card = per_cat.groupBy("c_number").agg(
        F.sum("spend").alias("total_spend"), F.max(F.struct("spend", "category")).alias("top"),
        F.array(*[F.sum(F.when(F.col("place") == i, F.col("spend")).otherwise(0))
                  for i in range(CATEGORY_PLACES)]).alias("spends"))
    shares = F.transform("spends", lambda x: x / F.col("total_spend"))
    features = per_card.withColumn("features", array_to_vector(shares))
    # Stored once: the fit reads them several times, and the ledger is large.
    features = write_and_reread(features, "card-features")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(features)
    segmented = model.transform(features).select(
        "c_number", F.col("segment").cast("int").alias("segment"), "total_spend",
        F.col("top.category").alias("top_category"))
    return (card.select("c_number").join(segmented, "c_number", "left")
            .select("c_number", F.coalesce("segment", F.lit(-1)).alias("segment"),
                    F.coalesce("total_spend", F.lit(0)).alias("total_spend"), "top_category"))
