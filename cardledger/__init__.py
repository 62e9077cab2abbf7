"""cardledger: a Spark-native warehouse for card accounts.

It loads cards, spending and payments from an operational database and from
CSV delta feeds, enriches them with lookup tables, merges each batch into
Parquet warehouse tables (newest version per card, exact copies of
transactions removed), and computes and exports an outstanding-balance
report, together with monitoring, audit and spending analytics over the
same tables. Every job is a composition of DataFrame transforms.
"""

__all__ = ["schemas"]
