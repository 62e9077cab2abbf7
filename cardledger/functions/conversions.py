"""Strict conversion of feed text into typed columns.

Delta feeds arrive as text. A value converts only when it is exactly what the
type promises; anything else becomes NULL instead of being guessed:

* surrounding blanks are ignored;
* an integer is an optional minus followed by decimal digits, within the range
  of the target type (``+5``, ``1e3``, ``12,50`` and ``2000.00`` do not convert);
* a timestamp is ``yyyy-MM-dd HH:mm:ss`` naming a real calendar time
  (``2025-02-30 10:00:00`` does not convert).

Text columns are kept exactly as given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.schemas import KeyedTable

# "$" would also match before a line break at the end.
INTEGER_TEXT = r"^-?[0-9]+\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Stored in place of a missing card update time, so that any dated version wins.
EPOCH_TEXT = "1970-01-01 00:00:00"


def epoch() -> Column:
    """The epoch as a TIMESTAMP_NTZ literal."""
    return F.lit(EPOCH_TEXT).cast(T.TimestampNTZType())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: Column | str) -> Column:
    """Text to BIGINT; NULL unless an optional minus and digits within 64 bits."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(T.LongType()))


def parse_int(c: Column | str) -> Column:
    """Text to INT; NULL unless an optional minus and digits within 32 bits."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(T.IntegerType()))


def parse_timestamp(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` to TIMESTAMP_NTZ; NULL unless a real calendar time."""
    t = F.trim(_col(c))
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast(T.TimestampNTZType()))


def convert(c: Column | str, target: T.DataType) -> Column:
    """Convert one text column to ``target`` with the strict rules above."""
    if isinstance(target, T.LongType):
        return parse_long(c)
    if isinstance(target, T.IntegerType):
        return parse_int(c)
    if isinstance(target, T.TimestampNTZType):
        return parse_timestamp(c)
    return _col(c)


def conform_feed(feed: DataFrame, table: KeyedTable) -> DataFrame:
    """Give a raw text feed the types of ``table``, column by column, by name."""
    return feed.select(*[convert(f.name, f.dataType).alias(f.name) for f in table.schema.fields])
