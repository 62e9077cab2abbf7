"""Taking a wrong batch back out of the final tables, while later batches stay.

Beside each final table stands a record of what every batch brought. A ledger row goes with
its batch unless the history or another batch holds it too. For a card, the record keeps
the version of each batch and the one stored before the first of them, so the newest of
the rest can return. Feeds are not needed again. The record also names the parts of a ledger
that are older than the batch: they hold none of its rows and are left as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger import schemas
from cardledger.operators.latest import latest_per_key
from cardledger.operators.repeats import MARKS, held_marks, marked_distinct, row_marks
from cardledger.plans import merge
from cardledger.plans.cycle import STAGING_OF, CardPipeline

HISTORY = ""  # the batch name of card versions that no recorded batch brought


def record_of(final: str) -> str:
    return f"{final}_record"


class RecordedPipeline(CardPipeline):
    """A pipeline that remembers its batches by name, so that ``withdraw`` can undo one."""

    batch: str | None = None

    def delta_run(self, raw: dict[str, DataFrame], batch: str, *args, **options) -> None:
        if batch == HISTORY:
            raise ValueError("a batch needs a name")
        self.batch = batch
        try:
            super().delta_run(raw, batch, *args, **options)
        finally:
            self.batch = None

    def _publish(self, final: str, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        if self.batch is not None:
            staged = self.wh.table_or_empty(STAGING_OF[final], schemas.WAREHOUSE_TABLES[final])
            if final == "card_details":
                record = self._card_record(staged).withColumn("batch", F.coalesce("batch", F.lit(self.batch)))
                self.wh.publish_appended(record_of(final), record)
            else:
                self._record_ledger(final, staged)
        super()._publish(final, merge_fn)

    def _new_transactions(self, final: str, batch: DataFrame) -> DataFrame:
        return super()._new_transactions(final, batch) if self.batch is None else self._record_ledger(final, batch)

    def _recorded(self, final: str) -> DataFrame:
        """The record: card versions with their ``sequence``, or ledger rows.

        Of these it tells whether they were ``known`` before any recorded batch, which ``merge`` brought
        them, whether that one ``added`` them, and which parts of the ledger are ``older``.
        """
        extra = "sequence int" if final == "card_details" else "known boolean, added boolean, merge string, older string"
        empty = self.wh.spark.createDataFrame([], f"{extra}, batch string").schema
        return self.wh.table_or_empty(record_of(final), T.StructType(schemas.WAREHOUSE_TABLES[final].fields + empty.fields))

    def _record_ledger(self, final: str, staged: DataFrame) -> DataFrame:
        """Put the staged rows on record; returns those that the ledger lacks."""
        run, columns, ledger = uuid.uuid4().hex, staged.columns, self.wh.table(final).select(*staged.columns)
        brought = self._recorded(final).where("NOT known").select(*columns)
        stored, brought = (held_marks(rows, staged, "tx_id").distinct().withColumn(flag, F.lit(True))
                           for rows, flag in ((ledger, "__stored"), (brought, "__brought")))
        held = marked_distinct(staged, "tx_id").join(stored, MARKS, "left").join(brought, MARKS, "left")
        self.wh.publish_appended(record_of(final), held.select(
            *columns, F.expr("__stored IS NOT NULL AND __brought IS NULL").alias("known"),
            F.col("__stored").isNull().alias("added"), F.lit(run).alias("merge"),
            F.lit(",".join(self.wh.parts(final))).alias("older"), F.lit(self.batch).alias("batch")))
        return self.wh.table(record_of(final)).where((F.col("merge") == run) & F.col("added")).select(*columns)

    def _card_record(self, staged: DataFrame) -> DataFrame:
        """The batch's version of each card, and the stored one of cards recorded for the first time."""
        record = self._recorded("card_details")
        own = record.where(F.col("batch") == self.batch).agg(F.max("sequence")).first()[0]
        number = own or (record.agg(F.max("sequence")).first()[0] or 0) + 1
        newest = merge.latest_cards(staged)
        first = newest.select("card_number").join(record, "card_number", "left_anti")
        before = merge.fill_update_date(self.wh.table("card_details")).join(first, "card_number", "left_semi")
        return (newest.withColumns({"sequence": F.lit(number), "batch": F.lit(None).cast("string")})
                .unionByName(before.withColumns({"sequence": F.lit(0), "batch": F.lit(HISTORY)})))

    def withdraw(self, batch: str, run_date: str | None = None) -> None:
        """Bring final tables and report to what they were without ``batch``.

        A batch that is not on record, or was withdrawn before, changes nothing. A stopped
        withdrawal can be run again: the record is cut only after the table.
        """
        for final in ("debit_details", "credit_details", "card_details"):
            record = self._recorded(final)
            if record.where(F.col("batch") == batch).isEmpty():
                continue
            if final == "card_details":
                self._withdraw_cards(record, batch)
            else:
                self._withdraw_rows(final, record, batch)
            self.wh.publish(record_of(final), record.where(F.col("batch") != batch))
        self.compute_report()
        self.export(run_date)

    def _withdraw_rows(self, final: str, record: DataFrame, batch: str) -> None:
        columns, own = self.wh.table(final).columns, F.col("batch") == batch
        marks = row_marks(columns, "tx_id")
        gone = (record.select(*marks, (F.col("known") | ~own).alias("stays")).groupBy(*MARKS)
                .agg(F.max("stays").alias("stays")).where("NOT stays").select(*MARKS))
        merges = [set(r.older.split(",")) for r in record.where(own).select("older").distinct().collect()]
        older = set.intersection(*merges)
        parts = self.wh.parts(final)
        newer = [self.wh.table(p).select(*columns) for p in parts if p not in older]
        if newer:
            kept = (reduce(DataFrame.unionByName, newer).select("*", *marks)
                    .join(gone, MARKS, "left_anti").select(*columns))
            self.wh.point(final, [p for p in parts if p in older] + [self.wh.write_version(final, kept)])

    def _withdraw_cards(self, record: DataFrame, batch: str) -> None:
        cards = self.wh.table("card_details")
        named = record.where(F.col("batch") == batch).select("card_number").distinct()
        rest = record.where(F.col("batch") != batch).join(named, "card_number", "left_semi").drop("batch")
        newest = latest_per_key(rest, "card_number", [F.col("update_date"), F.col("sequence")]).select(*cards.columns)
        self._replace_cards(cards.join(named, "card_number", "left_anti").select(*cards.columns).unionByName(newest))
