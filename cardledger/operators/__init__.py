"""General DataFrame operators the card jobs are built from.

Each takes and returns DataFrames and adds no action of its own, except the
component search, which checks after each round whether the labels settled, and the
reduction of repeated keys, which looks for them first.
"""

from cardledger.operators.dedup import distinct_union
from cardledger.operators.latest import keyed_upsert, latest_per_key, upsert_by_key
from cardledger.operators.lookup import left_lookup
from cardledger.operators.running import running_sum

__all__ = [
    "distinct_union",
    "keyed_upsert",
    "latest_per_key",
    "left_lookup",
    "running_sum",
    "upsert_by_key",
]
