"""The warehouse cycle over final tables in parts, so that a run costs what its batch touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cardledger import schemas
from cardledger.plans import merge
from cardledger.plans.cycle import STAGING_OF, CardPipeline
from cardledger.sources import parts
from cardledger.sources.catalog import Warehouse


def monthly_ledgers() -> dict[str, parts.Division]:
    """Both ledgers by calendar month; cards stay in one piece."""
    return {"debit_details": parts.by_month(), "credit_details": parts.by_month()}


def tables_by_card(count: int = 64) -> dict[str, parts.Division]:
    """All three final tables in the same buckets of card numbers."""
    return {name: parts.by_card(count) for name in schemas.WAREHOUSE_TABLES}


class PartedPipeline(CardPipeline):
    """A ``CardPipeline`` whose merges read and write only the parts that hold a staged row.

    Equal ledger rows, and all versions of a card, lie in one part, so each part can be merged
    by itself. Only the option that keeps one row per transaction id compares rows across
    parts; it writes the whole ledger.
    """

    def __init__(self, warehouse: Warehouse, export_root: str, keyed: Callable[[str], DataFrame] | None = None,
                 divisions: dict[str, parts.Division] | None = None):
        super().__init__(warehouse, export_root, keyed)
        self.divisions = monthly_ledgers() if divisions is None else divisions
        self.written: dict[str, int] = {}  # parts that the latest merge wrote, by table

    def _publish(self, final: str, merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
                 whole: bool = False) -> None:
        if final not in self.divisions:
            super()._publish(final, merge_fn)
            return
        schema, stage, division = schemas.WAREHOUSE_TABLES[final], STAGING_OF[final], self.divisions[final]
        batch = self.wh.table_or_empty(stage, schema)
        if whole or not self.wh.exists(final):
            parts.publish_parts(self.wh, final, self._merged(final, merge_fn, batch), division)
        elif touched := parts.parts_of(batch, division):
            stored = parts.read_parts(self.wh, final, touched)
            if merge_fn is merge.merge_transactions:
                parts.publish_parts(self.wh, final, merge.new_transactions(stored, batch), division, touched, stored)
            else:
                parts.publish_parts(self.wh, final, merge_fn(stored, batch), division, touched)
            self.written[final] = len(touched)
        self.wh.clear(stage, schema)

    def _publish_ledger(self, final: str, by_id: bool) -> None:
        if final not in self.divisions:
            super()._publish_ledger(final, by_id)
        elif by_id:
            self._publish(final, merge.merge_transactions_by_id, whole=True)
        else:
            self._publish(final, merge.merge_transactions)
