"""Whole-row deduplication of transaction ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardledger.operators.repeats import MARKS, marked_distinct, row_marks


def distinct_union(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct rows of ``current`` and ``batch``, matched by column name.

    Rows are equal when every column is equal, NULL equal to NULL. The distinct is
    a hash aggregation on all columns, combined on the map side, so a row repeated
    many times (a re-delivered file) collapses before the shuffle.
    """
    return current.unionByName(batch.select(*current.columns)).dropDuplicates()


def new_distinct_rows(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Distinct rows of ``batch`` that ``current`` does not already hold.

    Whole rows, NULL equal to NULL, are compared by a digest of all columns and a hash of
    ``key``, so a large batch moves only these of the stored rows. Those of a small batch are
    sent to every task by adaptive execution, and the stored ledger is scanned but not shuffled.
    """
    rows = marked_distinct(batch.select(*current.columns), key)
    # Both joins take the batch from the same shuffle.
    known = current.select(*row_marks(current.columns, key)).join(rows.select(*MARKS), MARKS, "left_semi")
    return rows.join(known, MARKS, "left_anti").select(*current.columns)


def merge_distinct(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``distinct_union`` for a ``current`` without exact copies: the stored rows pass
    through untouched and only the batch's new rows are added."""
    return current.unionByName(new_distinct_rows(current, batch, key))
