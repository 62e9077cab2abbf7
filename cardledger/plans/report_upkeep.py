"""The balance report as a stored table that each batch brings up to date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.plans import report
from cardledger.plans.cycle import STAGING_OF, CardPipeline

KEPT_REPORT = "kept_report"
NAMED_CARDS = "kept_report_cards"
BATCHES = "kept_report_batches"


class KeptReportPipeline(CardPipeline):
    """A pipeline that recomputes the report only for cards that a batch names.

    The stored report has one more column, ``last_change``: the number of the latest batch that
    added the card's row or changed it, 0 for the history load. Batches are numbered in the
    order in which their names first come. The cards of a batch are on record before its
    staged rows go, and until the report is up to date, so a stopped run loses none.
    """

    batch: str | None = None

    def stage_delta(self, raw: dict[str, DataFrame], batch: str, address_fallback: bool = False) -> None:
        super().stage_delta(raw, batch, address_fallback)
        self.batch = batch
        named = reduce(DataFrame.unionByName, [self.wh.table(s).select("card_number") for s in STAGING_OF.values()])
        self.wh.append(NAMED_CARDS, named.distinct())

    def _batch_number(self) -> int:
        if self.batch is None:
            return 0
        known = self.wh.table(BATCHES) if self.wh.exists(BATCHES) else None
        found = [] if known is None else known.where(F.col("batch") == self.batch).collect()
        if found:
            return found[0].number
        number = 1 if known is None else known.count() + 1
        self.wh.append(BATCHES, self.wh.spark.createDataFrame([(self.batch, number)], "batch string, number int"))
        return number

    def compute_report(self, missing_as_zero: bool = False) -> None:
        number, kept = self._batch_number(), None
        final = [self.wh.table(name) for name in ("card_details", "debit_details", "credit_details")]
        if self.wh.exists(KEPT_REPORT):
            named = self.wh.table(NAMED_CARDS).where("card_number IS NOT NULL").distinct()
            kept = self.wh.table(KEPT_REPORT)
            final = [rows.join(named, "card_number", "left_semi") for rows in final]
        fresh = report.bill_report(*final, missing_as_zero=missing_as_zero)
        if kept is None:
            rows = fresh.withColumn("last_change", F.lit(number))
        else:
            rows = (kept.join(named, "card_number", "left_anti").select(*kept.columns)
                    .unionByName(self._with_last_change(fresh, kept.join(named, "card_number", "left_semi"), number)))
        version = self.wh.publish(KEPT_REPORT, rows)
        columns = ", ".join(report.REPORT_COLUMNS)
        self.wh.point("bill_report", [version], [f"SELECT {columns} FROM {self.wh.qualified(version)}"])
        if self.wh.exists(NAMED_CARDS):
            self.wh.clear(NAMED_CARDS, self.wh.table(NAMED_CARDS).schema)

    def _with_last_change(self, fresh: DataFrame, before: DataFrame, number: int) -> DataFrame:
        old = before.select(*[F.col(c).alias(f"__{c}") for c in before.columns])
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in report.REPORT_COLUMNS])
        return fresh.join(old, F.col("card_number") == F.col("__card_number"), "left").select(
            *report.REPORT_COLUMNS, F.when(same, F.col("__last_change")).otherwise(number).alias("last_change"))
