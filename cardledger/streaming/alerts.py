"""Alerts for cards whose balance passes their credit limit, kept right as transactions stream in."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.predicates import is_success
from cardledger.operators.running import running_sum
from cardledger.plans import merge
from cardledger.sources.catalog import Warehouse
from cardledger.streaming.merges import PART, RunningTotals, run_until_done

ALERTS = "limit_alerts"


@dataclass(frozen=True)
class LimitAlerts:
    """One alert for each time, from ``alerts_from`` on, at which a card's balance passes its limit.

    ``limits`` has ``card_number`` and ``card_limit``. Both ledgers are summed per card and
    instant, and everything before ``alerts_from`` to one opening balance, each part of a
    ledger once. A micro-batch then reads only the sums of the cards that it names. A late
    row counts at its own time: alerts that it causes are added, and those it undoes go.
    """

    wh: Warehouse
    limits: DataFrame
    alerts_from: str = "2025-01-01 00:00:00"

    def _moves(self, ledger: str) -> RunningTotals:
        opening = F.lit(self.alerts_from).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")

        def summarise(rows: DataFrame) -> DataFrame:
            counted = rows.where(is_success("status") & F.col("card_number").isNotNull()
                                 & F.col("tx_time").isNotNull() & F.col("amount").isNotNull())
            at = F.when(F.col("tx_time") < self.alerts_from, opening).otherwise(F.col("tx_time"))
            return counted.groupBy("card_number", at.alias("tx_time")).agg(F.sum("amount").alias("total"))

        return RunningTotals(f"{ledger}_moves", summarise)

    def refresh(self, cards: DataFrame | None = None) -> None:
        """Compute the alerts anew: those of ``cards`` (column ``card_number``), or of all."""
        moves = None
        for ledger, sign in (("debit_details", 1), ("credit_details", -1)):
            totals = self._moves(ledger)
            totals.update(self.wh, ledger)
            rows = self.wh.table(totals.table).drop(PART).withColumn("total", sign * F.col("total"))
            moves = rows if moves is None else moves.unionByName(rows)
        if cards is not None:
            cards = cards.where("card_number IS NOT NULL").distinct()
            moves = moves.join(cards, "card_number", "left_semi")
        nets = (moves.groupBy("card_number", "tx_time").agg(F.sum("total").alias("net"))
                .join(self.limits.where("card_limit IS NOT NULL"), "card_number"))
        balances = running_sum(nets, "card_number", ["tx_time"], "net", F.to_date("tx_time"), "balance")
        crossed = balances.where((F.col("tx_time") >= F.lit(self.alerts_from).cast("timestamp_ntz"))
                                 & (F.col("balance") > F.col("card_limit"))
                                 & (F.col("balance") - F.col("net") <= F.col("card_limit")))
        alerts = crossed.select("card_number", "tx_time", "balance", "card_limit")
        if cards is not None and self.wh.exists(ALERTS):
            alerts = self.wh.table(ALERTS).join(cards, "card_number", "left_anti").select(*alerts.columns).unionByName(alerts)
        self.wh.publish(ALERTS, alerts)

    def follow(self, stream: DataFrame, ledger: str, convert: Callable[[DataFrame], DataFrame], checkpoint: str) -> None:
        """Merge a feed stream into its ledger and publish the alerts after every micro-batch.

        A micro-batch that is replayed after a failure finds its rows merged and gives the
        same alerts.
        """
        def per_batch(batch: DataFrame, batch_id: int) -> None:
            rows = convert(batch)
            self.wh.publish_appended(ledger, merge.new_transactions(self.wh.table(ledger), rows))
            self.refresh(rows.select("card_number"))

        run_until_done(stream, per_batch, checkpoint, f"{self.wh.database}_{ledger}_alerts")
