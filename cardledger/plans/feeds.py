"""Checks of raw delta feeds before they are staged.

Every problem is computed per row and column in one pass over the feed, as an
array of problem records that is exploded and counted; a value that breaks the
schema in a third of all rows is combined on the map side before the count is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger import schemas
from cardledger.functions.conversions import convert

MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
WRONG_FIELD_COUNT = "wrong_field_count"


def _problem(column: str, raw: Column, problem: str, when: Column) -> Column:
    return F.when(when, F.struct(F.lit(column).alias("column_name"), raw.alias("raw_value"),
                                 F.lit(problem).alias("problem")))


def problem_list(table: schemas.KeyedTable) -> Column:
    """Array of (column_name, raw_value, problem) for one raw feed row; NULLs removed."""
    checks: list[Column] = []
    for field in table.schema.fields:
        raw = F.col(f"`{field.name}`")
        blank = F.coalesce(F.trim(raw) == F.lit(""), F.lit(True))
        if field.name == table.key:
            checks.append(_problem(field.name, raw, MISSING_KEY, blank))
        if isinstance(field.dataType, (T.LongType, T.IntegerType, T.TimestampNTZType)):
            # Whole numbers may have up to 64 bits in a feed, whatever the stored column holds.
            kind = T.LongType() if isinstance(field.dataType, T.IntegerType) else field.dataType
            bad = ~blank & convert(raw, kind).isNull()
            checks.append(_problem(field.name, raw, BAD_VALUE, bad))
        elif field.name in table.text_lengths:
            too_long = F.coalesce(F.length(raw) > F.lit(table.text_lengths[field.name]),
                                  F.lit(False))
            checks.append(_problem(field.name, raw, TOO_LONG, too_long))
    return F.filter(F.array(*checks), lambda p: p.isNotNull())


def feed_problems(feed: DataFrame, feed_name: str) -> DataFrame:
    """One row per column, raw value and problem found in the feed, with its row count."""
    table = schemas.FEEDS[feed_name]
    found = feed.select(F.explode(problem_list(table)).alias("p")).select("p.*")
    return (found.groupBy("column_name", "raw_value", "problem").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(feed_name).alias("feed"), "column_name", "raw_value", "problem", "rows"))


def all_problems(raw: dict[str, DataFrame]) -> DataFrame:
    """``feed_problems`` of several feeds in one table."""
    out = None
    for name, feed in raw.items():
        found = feed_problems(feed, name)
        out = found if out is None else out.unionByName(found)
    return out


def quarantine(feed: DataFrame, feed_name: str) -> DataFrame:
    """The feed rows with at least one problem: their values as given and the problems.

    A problem is written ``column:problem``, in code-point order. A CSV line with a wrong
    number of fields is kept whole as the only value, with ``line:wrong_field_count``.
    """
    table = schemas.FEEDS[feed_name]
    values = F.array(*[F.col(f"`{c}`") for c in table.columns])
    problems = F.array_sort(F.transform(
        problem_list(table), lambda p: F.concat_ws(":", p["column_name"], p["problem"])))
    if schemas.BROKEN_LINE in feed.columns:
        broken = F.col(schemas.BROKEN_LINE).isNotNull()
        values = F.when(broken, F.array(schemas.BROKEN_LINE)).otherwise(values)
        problems = F.when(broken, F.array(F.lit(f"line:{WRONG_FIELD_COUNT}"))).otherwise(problems)
    return (feed.select(F.lit(feed_name).alias("feed"), values.alias("raw_row"),
                        problems.alias("problems")).where(F.size("problems") > 0))


def whole_lines(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The feeds without the CSV lines that had a wrong number of fields."""
    return {name: feed.where(F.col(schemas.BROKEN_LINE).isNull()).drop(schemas.BROKEN_LINE)
            if schemas.BROKEN_LINE in feed.columns else feed for name, feed in raw.items()}


def _staged_key(feed_name: str) -> Column:
    table = schemas.FEEDS[feed_name]
    key = F.col(table.key)
    if isinstance(table.schema[table.key].dataType, T.LongType):
        return convert(key, T.LongType()).isNotNull()
    return key.isNotNull()


def batch_summary(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows read, distinct rows, rows that staging takes up, rows with problems."""
    parts = []
    for name, feed in feeds.items():
        table = schemas.FEEDS[name]
        counts = feed.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(_staged_key(name), 1)).alias("staged_rows"),
            F.count(F.when(F.size(problem_list(table)) > 0, 1)).alias("problem_rows"))
        distinct = feed.dropDuplicates().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(counts.select(F.lit(name).alias("feed"), "rows_read",
                                   F.lit(0).cast("bigint").alias("distinct_rows"),
                                   "staged_rows", "problem_rows"))
        parts.append(distinct.select(F.lit(name).alias("feed"),
                                     F.lit(0).cast("bigint").alias("rows_read"),
                                     "distinct_rows",
                                     F.lit(0).cast("bigint").alias("staged_rows"),
                                     F.lit(0).cast("bigint").alias("problem_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("feed").agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                     ("rows_read", "distinct_rows", "staged_rows",
                                      "problem_rows")])


def duplicate_keys(feed: DataFrame, feed_name: str) -> DataFrame:
    """Trimmed key values found in two or more feed rows, with rows and distinct versions.

    Counted in two levels, per distinct row first, so that many exact copies of one
    row collapse on the map side before the key is counted.
    """
    table = schemas.FEEDS[feed_name]
    key = F.trim(F.col(table.key))
    per_row = (feed.where(key != F.lit("")).withColumn("__key", key)
               .groupBy("__key", *table.columns).agg(F.count(F.lit(1)).alias("__n")))
    return (per_row.groupBy("__key")
            .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2)
            .select(F.lit(feed_name).alias("feed"), F.col("__key").alias("key_value"),
                    "rows", "versions"))


def late_transactions(stored: DataFrame, converted_feed: DataFrame, ledger: str) -> DataFrame:
    """New feed transactions dated before the newest stored transaction of the ledger.

    ``stored`` and ``converted_feed`` carry ``tx_id`` and ``tx_date``. The newest
    stored date is a scalar subquery. Only stored ids that the feed names can match, so
    they are picked out first, which Spark does without a shuffle while the feed is small.
    """
    newest = stored.agg(F.max("tx_date")).scalar()
    dated = converted_feed.where(F.col("tx_id").isNotNull() & F.col("tx_date").isNotNull())
    known = stored.select("tx_id").join(dated.select("tx_id").distinct(), "tx_id", "left_semi")
    late = dated.join(known, "tx_id", "left_anti").where(F.col("tx_date") < newest)
    return (late.groupBy("tx_id").agg(F.min("tx_date").alias("tx_time"),
                                      F.count(F.lit(1)).alias("rows"))
            .select(F.lit(ledger).alias("ledger"), "tx_id", "tx_time", "rows"))
