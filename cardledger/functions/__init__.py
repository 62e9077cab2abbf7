"""Column expressions shared by the jobs: strict text conversion and ledger predicates.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from cardledger.functions.conversions import (
    EPOCH_TEXT,
    conform_feed,
    epoch,
    parse_int,
    parse_long,
    parse_timestamp,
)
from cardledger.functions.predicates import (
    address_label,
    is_active,
    is_success,
    normalised_category,
    success_amount,
)

__all__ = [
    "EPOCH_TEXT",
    "address_label",
    "conform_feed",
    "epoch",
    "is_active",
    "is_success",
    "normalised_category",
    "parse_int",
    "parse_long",
    "parse_timestamp",
    "success_amount",
]
