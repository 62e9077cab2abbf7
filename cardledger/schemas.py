"""Table schemas of the card-account warehouse.

Three families of tables exist:

* keyed source tables, copied from the operational database, one row per key;
* raw delta feeds, the same columns delivered as text (CSV without types);
* warehouse tables (staging and final), under warehouse column names.

The declared text lengths come from the operational DDL and are only checked
(by feed validation), never enforced by truncation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class KeyedTable:
    """A source table with a single-column primary key."""

    name: str
    key: str
    schema: T.StructType
    # Declared maximum length, in characters, of each text column.
    text_lengths: dict[str, int]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def text_schema(self) -> T.StructType:
        """Schema of the raw feed: every column as text, same names and order."""
        return _struct(*[(n, S) for n in self.columns])


COUNTRY = KeyedTable("country", "cn_id", _struct(("cn_id", S), ("cn_name", S)),
                     {"cn_id": 10, "cn_name": 45})
CITY = KeyedTable("city", "ct_id", _struct(("ct_id", S), ("ct_name", S), ("cn_id", S)),
                  {"ct_id": 10, "ct_name": 45, "cn_id": 10})
CARD_TYPE = KeyedTable("card_type", "c_type", _struct(("c_type", S), ("max_limit", L)),
                       {"c_type": 10})
TX_TYPE = KeyedTable("tx_type", "tx_type_id", _struct(("tx_type_id", S), ("tx_type_desc", S)),
                     {"tx_type_id": 10, "tx_type_desc": 45})
ADDRESS = KeyedTable("address", "add_id", _struct(("add_id", S), ("street", S), ("ct_id", S)),
                     {"add_id": 10, "street": 45, "ct_id": 10})
CARD = KeyedTable(
    "card", "c_number",
    _struct(("c_number", L), ("full_name", S), ("mob", L), ("email", S), ("issue_date", TS),
            ("update_date", TS), ("exp_date", TS), ("billing_date", I), ("c_limit", L),
            ("act_flag", S), ("add_id", S), ("c_type", S)),
    {"full_name": 45, "email": 45, "act_flag": 20, "add_id": 10, "c_type": 10})
CC_DEBIT = KeyedTable(
    "cc_debit", "tx_id",
    _struct(("c_number", L), ("tx_id", S), ("tx_date", TS), ("amt_spend", L), ("category", S),
            ("d_status", S)),
    {"tx_id": 45, "category": 45, "d_status": 10})
CC_PAID = KeyedTable(
    "cc_paid", "tx_id",
    _struct(("c_number", L), ("tx_id", S), ("tx_date", TS), ("amt_paid", L), ("c_status", S),
            ("tx_type_id", S)),
    {"tx_id": 45, "c_status": 45, "tx_type_id": 10})

LOOKUPS = (COUNTRY, CITY, CARD_TYPE, TX_TYPE)
HISTORY = (ADDRESS, CARD, CC_DEBIT, CC_PAID)
KEYED_TABLES = {t.name: t for t in LOOKUPS + HISTORY}

# Raw delta feeds: feed name -> the keyed table whose columns it carries.
FEEDS = {
    "card_delta": CARD,
    "address_delta": ADDRESS,
    "cc_debit_delta": CC_DEBIT,
    "cc_paid_delta": CC_PAID,
    "cc_debit_week": CC_DEBIT,
    "cc_paid_week": CC_PAID,
}

# Column in which a CSV reader keeps a line that has too few or too many fields.
BROKEN_LINE = "broken_line"

# Warehouse tables (staging and final share these columns).
CARD_DETAILS = _struct(
    ("card_number", L), ("card_type", S), ("full_name", S), ("contact_number", L), ("email", S),
    ("address", S), ("city", S), ("country", S), ("issue_date", TS), ("update_date", TS),
    ("billing_day", I), ("card_limit", L), ("active_flag", S))
DEBIT_DETAILS = _struct(
    ("card_number", L), ("tx_id", S), ("tx_time", TS), ("amount", L), ("category", S),
    ("status", S))
CREDIT_DETAILS = _struct(
    ("card_number", L), ("tx_id", S), ("tx_time", TS), ("amount", L), ("status", S),
    ("paid_by", S))
BILL_REPORT = _struct(
    ("card_number", L), ("card_type", S), ("full_name", S), ("mobile", L), ("email", S),
    ("cust_address", S), ("billing_day", I), ("card_limit", L), ("available_limit", L),
    ("outstanding_amount", L))

WAREHOUSE_TABLES = {
    "card_details": CARD_DETAILS,
    "debit_details": DEBIT_DETAILS,
    "credit_details": CREDIT_DETAILS,
}
