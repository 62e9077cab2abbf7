"""Merging a staged batch into the final warehouse tables.

* Cards are a type 1 dimension: the newest version of each card replaces the
  whole row. A missing update time is stored as the epoch, so any dated version
  beats it. On equal update times a batch row beats a stored row; rows of one
  side are ordered by their other columns, greater first, NULL last, so the
  result never depends on row order or partitioning.
* Debits and payments are ledgers deduplicated on the whole row: an exact
  replay collapses, a replay with any changed column stays as a second row.
  The ``by_id`` option keeps one row per transaction id instead, the batch
  version winning.

Every merge is idempotent: merging the same batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.conversions import epoch
from cardledger.operators.dedup import distinct_union, merge_distinct, new_distinct_rows
from cardledger.operators.latest import latest_per_key, upsert_by_key
from cardledger.operators.repeats import reduce_repeated

_BATCH = "__batch"


def fill_update_date(cards: DataFrame) -> DataFrame:
    """Replace a NULL update_date by 1970-01-01 00:00:00, keeping column order."""
    return cards.withColumn("update_date", F.coalesce(F.col("update_date"), epoch()))


def merge_cards(current: DataFrame, batch: DataFrame,
                stored_numbers: DataFrame | None = None) -> DataFrame:
    """Newest version per card_number over the stored cards and a staged batch.

    ``current`` holds one row per card (a final card table). The batch is cut to its
    newest row per card and joined to the stored cards once; each stored row is then kept
    or replaced in place, and cards that are not stored are added. Adaptive execution
    broadcasts the batch when it is small, so the stored table is scanned but not
    shuffled. ``stored_numbers`` (column ``card_number``) may give the stored card
    numbers where they can be read more cheaply than from ``current``.
    """
    cols = current.columns
    newest = latest_cards(batch.select(*cols))
    side = newest.select(F.col("card_number").alias("__key"), F.struct(*cols).alias(_BATCH))
    joined = fill_update_date(current).join(side, F.col("card_number") == F.col("__key"), "left")
    replaced = F.coalesce(F.col(f"{_BATCH}.update_date") >= F.col("update_date"), F.lit(False))
    # The card number is the same on both sides. Taken as stored, it tells Spark that no row changes its bucket.
    kept = joined.select(*[F.when(replaced, F.col(f"{_BATCH}.{c}")).otherwise(F.col(c)).alias(c)
                           if c != "card_number" else c for c in cols])
    numbers = (current if stored_numbers is None else stored_numbers).select("card_number")
    known = numbers.join(newest.select("card_number"), "card_number", "left_semi")
    return kept.unionByName(newest.join(known, "card_number", "left_anti").select(*cols))


def latest_cards(batch: DataFrame) -> DataFrame:
    """A first load: the newest version per card of a staged batch alone."""
    return latest_per_key(fill_update_date(batch), "card_number", [F.col("update_date")])


def first_load(final: str, staged: DataFrame, one_per_key: bool = False) -> DataFrame:
    """What merging a stored staging table into the empty table ``final`` gives.

    Rows with a card number or transaction id of their own are not shuffled. With
    ``one_per_key`` all are known to have one, and no repeated keys are looked for.
    """
    if one_per_key:
        return fill_update_date(staged) if final == "card_details" else staged
    if final == "card_details":
        return reduce_repeated(fill_update_date(staged), "card_number", latest_cards)
    return reduce_repeated(staged, "tx_id", DataFrame.dropDuplicates)


def newest_versions(versions: DataFrame, origin: str) -> DataFrame:
    """One version per card of a table that remembers which rows came from a feed.

    ``origin`` is 1 for rows that came from any feed batch and 0 for history rows.
    Comparing that flag, rather than "this batch against the table", makes the
    result independent of how feed rows are split into batches: a feed row beats a
    history row on a tie, and two feed rows are ordered by their columns
    whichever batch brought them.
    """
    return latest_per_key(fill_update_date(versions), "card_number",
                          [F.col("update_date"), F.col(origin)])


def merge_transactions(current: DataFrame, batch: DataFrame, key: str = "tx_id") -> DataFrame:
    """Distinct whole rows of the stored ledger and a staged batch.

    ``current`` is a merged ledger, so it holds no exact copies; only the batch's
    rows that are not already stored are added (see ``new_transactions``).
    """
    return merge_distinct(current, batch, key)


def new_transactions(current: DataFrame, batch: DataFrame, key: str = "tx_id") -> DataFrame:
    """The batch's distinct rows that the merged ledger does not hold yet."""
    return new_distinct_rows(current, batch, key)


def touched_transactions(current: DataFrame, batch: DataFrame, key: str = "tx_id") -> DataFrame:
    """The merged ledger's rows of those transaction ids that the batch names."""
    ids = batch.select(key).distinct()
    return distinct_union(current.join(ids, key, "left_semi").select(*current.columns), batch)


def merge_transactions_by_id(current: DataFrame, batch: DataFrame,
                             key: str = "tx_id") -> DataFrame:
    """One row per non-NULL transaction id, a batch row replacing the stored one.

    Among several batch rows of one id the greatest by the other columns in table
    order wins (NULL last). Stored rows whose id the batch does not touch pass
    through an anti join unchanged.
    """
    cut = latest_per_key(batch.select(*current.columns), key, drop_null_keys=True, one_shuffle=True)
    return upsert_by_key(current.where(F.col(key).isNotNull()), cut, key)
