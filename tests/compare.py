"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ["country", "city", "card_type", "tx_type", "address", "card", "cc_debit",
                 "cc_paid", "card_delta", "address_delta", "cc_debit_delta", "cc_paid_delta",
                 "cc_debit_week", "cc_paid_week"]


class DuckTables:
    """A DuckDB connection with every source table of ``root`` as a view of its own name."""

    def __init__(self, root: str):
        self.con = duckdb.connect()
        for name in SOURCE_TABLES:
            path = os.path.join(root, f"{name}.parquet")
            if os.path.exists(path):
                self.con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")

    def query(self, sql: str) -> pd.DataFrame:
        return self.con.execute(sql).df()


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x, digits) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if v is pd.NaT or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _sort_key(row: tuple, digits: int) -> tuple:
    return tuple((x is None, repr(round(x, digits) if isinstance(x, float) else x)) for x in row)


def rows_of(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    records = pdf.astype(object).itertuples(index=False, name=None)
    rows = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(rows, key=lambda r: _sort_key(r, digits))


def _same(x, y, digits: int) -> bool:
    if x is y:
        return True
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and \
            isinstance(x, (float, int)):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=10.0 ** -digits)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b, digits) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    """Same columns in the same order, and the same multiset of rows."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows_of(got, digits), rows_of(expected, digits)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert _same(x, y, digits), f"{x} != {y}"
