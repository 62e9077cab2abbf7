"""Business predicates and labels of the balance report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status that marks a transaction as successful, compared after upper-casing.
SUCCESS = "SUCCESS"
# Active-card flag, compared exactly (case and blanks matter).
ACTIVE = "A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_success(status: Column | str) -> Column:
    """Status equals SUCCESS ignoring case; blanks are not trimmed; NULL is not successful."""
    return F.coalesce(F.upper(_col(status)) == F.lit(SUCCESS), F.lit(False))


def success_amount(status: Column | str, amount: Column | str) -> Column:
    """The amount of a successful row, else NULL (for conditional sums)."""
    return F.when(is_success(status), _col(amount))


def is_active(flag: Column | str) -> Column:
    """Filter: active flag is exactly 'A'; 'a', 'A ', 'ACTIVE' and NULL are not active.

    A plain comparison, NULL for a NULL flag, so that it reaches the Parquet scan.
    """
    return _col(flag) == F.lit(ACTIVE)


def normalised_category(category: Column | str) -> Column:
    """Spending category without surrounding blanks, lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(category)))


def address_label(street: Column | str, city: Column | str, country: Column | str) -> Column:
    """``street_city_country``; NULL when any part is NULL (``concat`` semantics)."""
    return F.concat(_col(street), F.lit("_"), _col(city), F.lit("_"), _col(country))
