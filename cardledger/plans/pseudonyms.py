"""Copies of the final tables without card numbers and holders, for analysts."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.sources.catalog import Warehouse

HOLDER_COLUMNS = ("full_name", "contact_number", "email", "address")
_BLOCK = 64  # bytes that SHA-256 works on at a time


def keyed_token(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of the value's text, in hex; NULL stays NULL.

    A plain digest could be undone by trying all card numbers; this one needs the secret.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = value.cast("string").cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def pseudonymised(table: DataFrame, secret: bytes) -> DataFrame:
    """The table with ``card_token`` in place of the card number and without the holder."""
    kept = [c for c in table.columns if c not in ("card_number", *HOLDER_COLUMNS)]
    return table.select(keyed_token(F.col("card_number"), secret).alias("card_token"), *kept)


def publish_copies(wh: Warehouse, tables: dict[str, DataFrame], secret: bytes) -> None:
    """Publish a pseudonymised copy of each table in ``wh``, best a namespace of its own.

    The secret enters no copy, but Spark's query plans show it: guard event logs like it.
    """
    if not secret:
        raise ValueError("an empty secret protects nothing")
    for name, table in tables.items():
        wh.publish(name, pseudonymised(table, secret))


def cards_with_activity(wh: Warehouse) -> DataFrame:
    """The copied cards, each with the number of its rows in the two copied ledgers."""
    cards = wh.table("card_details")
    for ledger, rows in (("debit_details", "debit_rows"), ("credit_details", "credit_rows")):
        counts = wh.table(ledger).groupBy("card_token").agg(F.count(F.lit(1)).alias(rows))
        cards = cards.join(counts, "card_token", "left").fillna(0, [rows])
    return cards
