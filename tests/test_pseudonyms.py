"""Pseudonymised copies: keyed tokens, no holder data, tables still joinable."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from cardledger.jobs import core, warehouse
from cardledger.plans import pseudonyms
from cardledger.sources.tables import SourceTables

SECRET = b"made up for this test"


def test_copies_replace_numbers_by_keyed_tokens(spark, odd):
    final = core.history_warehouse(SourceTables(spark, odd))
    token = {n: hmac.new(SECRET, str(n).encode(), hashlib.sha256).hexdigest()
             for n, in final.cards.select("card_number").collect()}
    debits = final.debits.groupBy("card_number").count().collect()
    per_card = {r.card_number: r["count"] for r in debits}
    copy = warehouse.pseudonymised_copy(spark, odd, SECRET)
    assert not {"card_number", *pseudonyms.HOLDER_COLUMNS} & set(copy.columns)
    assert ({r.card_token: r.debit_rows for r in copy.collect()}
            == {t: per_card.get(n, 0) for n, t in token.items()})
    ledger = pseudonyms.pseudonymised(final.debits, SECRET)
    assert ledger.columns == ["card_token", *final.debits.columns[1:]]
    assert ledger.where("card_token IS NULL").count() == per_card.get(None, 0)


def test_long_secrets_are_hashed_first(spark):
    secret = SECRET * 10
    row = spark.range(7, 8).select(pseudonyms.keyed_token(F.col("id"), secret)).first()
    assert row[0] == hmac.new(secret, b"7", hashlib.sha256).hexdigest()
