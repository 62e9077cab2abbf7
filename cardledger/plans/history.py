"""Card version history and audits of what a card merge changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions.conversions import epoch
from cardledger.operators.running import number_with_next

VERSION_ATTRIBUTES = ["full_name", "mob", "email", "billing_date", "c_limit", "act_flag",
                      "add_id", "c_type"]


def card_versions(stored: DataFrame, feed_cards: DataFrame) -> DataFrame:
    """Dated versions of each card from the stored cards and the converted card feed.

    A version is a distinct (c_number, update_date, attributes) combination, a
    missing update time read as the epoch; one found in both sources counts as
    stored. Versions of a card are numbered by update_date, then stored before
    feed, then the attributes ascending with NULL first; each is valid until
    the next one starts. The numbering works per card and day of validity, so a
    card with very many versions is spread over many tasks.
    """
    def versions(df: DataFrame, source: int) -> DataFrame:
        return df.select("c_number", F.coalesce("update_date", epoch()).alias("valid_from"),
                         *VERSION_ATTRIBUTES, F.lit(source).alias("__source"))

    both = versions(stored, 0).unionByName(versions(feed_cards.where(
        F.col("c_number").isNotNull()), 1))
    distinct = (both.groupBy("c_number", "valid_from", *VERSION_ATTRIBUTES)
                .agg(F.min("__source").alias("__source")))
    order = [F.col("valid_from"), F.col("__source"),
             *[F.col(c).asc_nulls_first() for c in VERSION_ATTRIBUTES]]
    numbered = number_with_next(distinct, "c_number", order, F.to_date("valid_from"),
                                "valid_from", "version", "valid_to")
    return numbered.select("c_number", "version", "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), *VERSION_ATTRIBUTES)


def card_state_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """The version of each card valid at ``as_of`` (a ``yyyy-MM-dd HH:mm:ss`` text)."""
    at = F.lit(as_of).cast(T.TimestampNTZType())
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).select("c_number", "version", "valid_from", *VERSION_ATTRIBUTES)


def stale_versions(stored: DataFrame, feed_cards: DataFrame) -> DataFrame:
    """Feed versions older than the stored version of the same card (NULL read as the epoch)."""
    s = stored.select("c_number", F.coalesce("update_date", epoch()).alias("stored_update"))
    f = (feed_cards.where(F.col("c_number").isNotNull())
         .select("c_number", F.coalesce("update_date", epoch()).alias("feed_update")))
    return (f.join(s, "c_number").where(F.col("feed_update") < F.col("stored_update"))
            .groupBy("c_number", "stored_update", "feed_update")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("c_number").alias("card_number"), "stored_update", "feed_update",
                    "rows"))


def _as_text(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return F.substring(c.cast(T.StringType()), 1, 19)
    return c.cast(T.StringType())


def field_changes(before: DataFrame, after: DataFrame, key: str = "card_number",
                  not_older_by: str | None = None) -> DataFrame:
    """One row per key present before and column whose value changed (NULL-safe).

    With ``not_older_by``, rows of ``after`` that are older by that column change nothing.
    """
    cols = [f for f in before.schema.fields if f.name != key]
    b = before.select(key, *[F.col(f.name).alias(f"__old_{f.name}") for f in cols])
    a = after.select(key, *[F.col(f.name).alias(f"__new_{f.name}") for f in cols])
    joined = b.join(a, key)
    if not_older_by:
        joined = joined.where(F.col(f"__new_{not_older_by}") >= F.col(f"__old_{not_older_by}"))
    changes = F.array(*[
        F.when(~F.col(f"__old_{f.name}").eqNullSafe(F.col(f"__new_{f.name}")),
               F.struct(F.lit(f.name).alias("column_name"),
                        _as_text(F.col(f"__old_{f.name}"), f.dataType).alias("old_value"),
                        _as_text(F.col(f"__new_{f.name}"), f.dataType).alias("new_value")))
        for f in cols])
    return (joined.select(key, F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c"))
            .select(key, "c.column_name", "c.old_value", "c.new_value"))
