"""Staging transforms: keyed tables or raw feeds to warehouse-shaped rows.

The same transforms serve the history load and the delta feeds. Card rows are
denormalised with their address, city and country; debits are renamed;
payments get their payment type description. Values are copied unchanged
(no trimming, no case change) and NULLs are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.functions.conversions import conform_feed
from cardledger.operators.latest import latest_per_key, upsert_by_key
from cardledger.operators.lookup import left_lookup

CARD_TO_DETAILS = {
    "c_number": "card_number", "c_type": "card_type", "full_name": "full_name",
    "mob": "contact_number", "email": "email", "street": "address", "ct_name": "city",
    "cn_name": "country", "issue_date": "issue_date", "update_date": "update_date",
    "billing_date": "billing_day", "c_limit": "card_limit", "act_flag": "active_flag",
}
DEBIT_TO_DETAILS = {
    "c_number": "card_number", "tx_id": "tx_id", "tx_date": "tx_time", "amt_spend": "amount",
    "category": "category", "d_status": "status",
}
PAID_TO_DETAILS = {
    "c_number": "card_number", "tx_id": "tx_id", "tx_date": "tx_time", "amt_paid": "amount",
    "c_status": "status", "tx_type_desc": "paid_by",
}


def _rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def resolve_addresses(cards: DataFrame, address: DataFrame, city: DataFrame,
                      country: DataFrame) -> DataFrame:
    """Add street, ct_name and cn_name to rows carrying ``add_id``.

    The chain card -> address -> city -> country uses exact string equality; a
    missing or NULL id at any level leaves that level and all later ones NULL.
    No join carries a hint: Spark broadcasts a side only when its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold`` (the small, fixed-size city and
    country lookups), and adaptive execution re-plans with the sizes seen at run
    time. Addresses grow with the cards, so at scale that join is a shuffle join
    whose skewed household keys adaptive execution splits.
    """
    with_street = left_lookup(cards, address, "add_id", "add_id",
                              {"street": "street", "ct_id": "__ct_id"})
    with_city = left_lookup(with_street, city, "__ct_id", "ct_id",
                            {"ct_name": "ct_name", "cn_id": "__cn_id"})
    with_country = left_lookup(with_city, country, "__cn_id", "cn_id",
                               {"cn_name": "cn_name"})
    return with_country.drop("__ct_id", "__cn_id")


def stage_card_details(card: DataFrame, address: DataFrame, city: DataFrame,
                       country: DataFrame) -> DataFrame:
    """One card_details row per card row; expiry date and lookup ids dropped."""
    return _rename(resolve_addresses(card, address, city, country), CARD_TO_DETAILS)


def card_amounts(card: DataFrame) -> DataFrame:
    """Card details with NULL address columns, for jobs that use none of them: no lookup is joined."""
    no_address = {c: F.lit(None).cast("string") for c in ("street", "ct_name", "cn_name")}
    return _rename(card.withColumns(no_address), CARD_TO_DETAILS)


def stage_debit_details(cc_debit: DataFrame) -> DataFrame:
    """One debit_details row per stored debit, every status kept."""
    return _rename(cc_debit, DEBIT_TO_DETAILS)


def stage_credit_details(cc_paid: DataFrame, tx_type: DataFrame) -> DataFrame:
    """One credit_details row per stored payment; the type id becomes its description."""
    with_desc = left_lookup(cc_paid, tx_type, "tx_type_id", "tx_type_id",
                            {"tx_type_desc": "tx_type_desc"})
    return _rename(with_desc, PAID_TO_DETAILS)


def credit_amounts(cc_paid: DataFrame) -> DataFrame:
    """Stored payments under warehouse names without the payment type lookup.

    For jobs that only sum or date payments: the scan then reads no type id and
    no lookup join is planned.
    """
    return _rename(cc_paid, {k: v for k, v in PAID_TO_DETAILS.items() if v != "paid_by"})


def convert_card_feed(card_delta: DataFrame) -> DataFrame:
    """Typed card rows from the raw card feed; rows without a card number dropped."""
    return conform_feed(card_delta, schemas.CARD).where(F.col("c_number").isNotNull())


def convert_address_feed(address_delta: DataFrame) -> DataFrame:
    """The address feed is all text already; kept exactly as given."""
    return conform_feed(address_delta, schemas.ADDRESS)


def convert_debit_feed(cc_debit_delta: DataFrame) -> DataFrame:
    """Typed debit rows from the raw debit feed; rows without a tx_id dropped."""
    return conform_feed(cc_debit_delta, schemas.CC_DEBIT).where(F.col("tx_id").isNotNull())


def convert_paid_feed(cc_paid_delta: DataFrame) -> DataFrame:
    """Typed payment rows from the raw payment feed; rows without a tx_id dropped."""
    return conform_feed(cc_paid_delta, schemas.CC_PAID).where(F.col("tx_id").isNotNull())


def cut_address_feed(address_delta: DataFrame) -> DataFrame:
    """One address feed row per non-NULL add_id: greatest other columns, NULL last."""
    return latest_per_key(convert_address_feed(address_delta), "add_id", drop_null_keys=True)


def delta_card_details(card_delta: DataFrame, address_delta: DataFrame, city: DataFrame,
                       country: DataFrame, stored_address: DataFrame | None = None) -> DataFrame:
    """Stage a batch of card feed rows.

    By default only the address feed is consulted: each card row joins every feed
    address with an equal ``add_id`` (a repeated address id repeats the card row),
    and a card whose address is not in the feed gets NULL address, city and country.

    With ``stored_address`` the feed is first cut to one row per id and upserted
    over the stored addresses, and the cards look their address up there; no card
    row is then repeated.
    """
    cards = convert_card_feed(card_delta)
    if stored_address is None:
        addresses = convert_address_feed(address_delta)
    else:
        addresses = upsert_by_key(stored_address.where(F.col("add_id").isNotNull()),
                                  cut_address_feed(address_delta), "add_id")
    return _rename(resolve_addresses(cards, addresses, city, country), CARD_TO_DETAILS)


def delta_debit_details(cc_debit_delta: DataFrame) -> DataFrame:
    """Stage a batch of debit feed rows, repeats included, under warehouse names."""
    return stage_debit_details(convert_debit_feed(cc_debit_delta))


def delta_credit_details(cc_paid_delta: DataFrame, tx_type: DataFrame) -> DataFrame:
    """Stage a batch of payment feed rows with the stored payment type description."""
    return stage_credit_details(convert_paid_feed(cc_paid_delta), tx_type)
