"""Warehouse tables in parts, of which a publish writes only those that change.

The rows of a table are divided by an expression, for instance the month of a transaction
or a bucket of card numbers. Each version table holds some parts, as Spark's own
partitions, and the table's view takes every part from the version that wrote it last. So
a publish leaves the files of all other parts alone and still switches readers at once.

Parts by card can also be bucketed: Spark then joins and sums such tables by card without
moving a stored row.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.sources.catalog import Warehouse

LAYOUT_PROPERTY = "cardledger.layout"
PART = "stored_part"
NO_MONTH = "none"


@dataclass(frozen=True)
class Division:
    """How a table is divided: a text for each row, and the bucketing that it follows, if any."""

    part: Column
    buckets: tuple[int, str] | None = None


def by_month(time: str = "tx_time") -> Division:
    """A part for each calendar month, and one for the rows without a time."""
    return Division(F.coalesce(F.date_format(time, "yyyy-MM"), F.lit(NO_MONTH)))


def by_card(parts: int = 64, card: str = "card_number") -> Division:
    """Parts by card number, each of which is one of Spark's buckets."""
    return Division(F.pmod(F.hash(card), F.lit(parts)).cast("string"), (parts, card))


def layout(wh: Warehouse, name: str) -> dict[str, list[str]]:
    """The parts that a table takes from each of its version tables."""
    stored = wh.property_of(name, LAYOUT_PROPERTY) if wh.exists(name) else None
    return json.loads(stored) if stored else {}


def parts_of(rows: DataFrame, division: Division) -> list[str]:
    """The parts that hold any of the rows."""
    return sorted(r[0] for r in rows.select(division.part).distinct().collect())


def _select(wh: Warehouse, version: str, columns: list[str], parts: list[str]) -> str:
    names = ", ".join(f"`{c}`" for c in columns)
    values = ", ".join(f'"{p}"' for p in parts)
    return f"SELECT {names} FROM {wh.qualified(version)} WHERE {PART} IN ({values})"


def read_parts(wh: Warehouse, name: str, parts: list[str]) -> DataFrame:
    """The rows of some parts; no file of another part is read."""
    wanted = {v: [p for p in own if p in set(parts)] for v, own in layout(wh, name).items()}
    columns = wh.table(name).columns
    selects = [_select(wh, v, columns, own) for v, own in wanted.items() if own]
    return wh.spark.sql(" UNION ALL ".join(selects)) if selects else wh.table(name).limit(0)


def publish_parts(wh: Warehouse, name: str, rows: DataFrame, division: Division,
                  parts: list[str] | None = None, staying: DataFrame | None = None) -> None:
    """Replace the given parts by ``rows``, which must lie in them; without ``parts``, the whole table.

    ``staying`` are rows read from the parts that remain beside ``rows``. They are not shuffled.
    """
    before = {} if parts is None else layout(wh, name)
    # Parts are evened out by size, so that a card or month with many rows is written by many tasks.
    divided = rows.withColumn(PART, division.part).hint("rebalance", F.col(PART))
    if staying is not None:
        divided = staying.withColumn(PART, division.part).unionByName(divided)
    version = wh.write_version(name, divided, PART, division.buckets)
    if parts is None:
        parts = sorted(r[0] for r in wh.table(version).select(PART).distinct().collect()) or [NO_MONTH]
    kept = {v: [p for p in own if p not in set(parts)] for v, own in before.items()}
    shown = {v: own for v, own in kept.items() if own} | {version: parts}
    wh.point(name, list(shown), [_select(wh, v, rows.columns, own) for v, own in shown.items()],
             {LAYOUT_PROPERTY: json.dumps(shown)})
