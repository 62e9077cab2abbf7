"""Feed merges and daily spending as Structured Streaming queries.

Feed files are read as a file stream; the checkpoint records which files were
processed, so a restarted query skips them. Each micro-batch is converted
exactly as the batch jobs convert a feed and merged into a warehouse table,
which is published all-or-nothing (see ``cardledger.sources.catalog``). The
merges are idempotent, so a micro-batch replayed after a failure, or a file
delivered twice, changes nothing; no watermark is used, so a row is never
dropped for being late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.functions.predicates import is_success
from cardledger.plans import merge, staging
from cardledger.sources.catalog import Warehouse
from cardledger.sources.files import read_feed_csv

ORIGIN = "from_feed"
PART = "ledger_part"


def feed_stream(spark: SparkSession, path: str, feed_name: str, fmt: str = "parquet",
                base_path: str | None = None, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A stream of raw feed rows from the files matching ``path`` (a folder or a glob).

    CSV files are read as the batch jobs read them; lines with a wrong number of fields
    are left out.
    """
    reader = spark.readStream
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        lines = read_feed_csv(spark, path, feed_name, reader)
        return lines.where(F.col(schemas.BROKEN_LINE).isNull()).drop(schemas.BROKEN_LINE)
    return reader.schema(schemas.FEEDS[feed_name].text_schema).format(fmt).load(path)


def run_until_done(stream: DataFrame, per_batch: Callable[[DataFrame, int], None],
                   checkpoint: str, name: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _versions(table: str) -> str:
    return f"{table}_versions"


def start_card_table(wh: Warehouse, table: str, history_cards: DataFrame) -> None:
    """Publish the stored cards as the stream's starting state, unless it exists.

    ``table`` shows the newest version per card of ``<table>_versions``.
    """
    if not wh.exists(_versions(table)):
        wh.publish(_versions(table), merge.latest_cards(history_cards).withColumn(ORIGIN, F.lit(0)))
    if not wh.exists(table):
        wh.publish_newest(table, _versions(table), "card_number", ["update_date", ORIGIN],
                          history_cards.columns)


def merge_card_stream(stream: DataFrame, wh: Warehouse, table: str, address_delta: DataFrame,
                      city: DataFrame, country: DataFrame, checkpoint: str) -> None:
    """Merge card feed micro-batches into ``table``, begun by ``start_card_table``.

    A micro-batch only adds its own newest versions. They remember that they came from
    the feed, so ties are broken the same way whatever the batch split: newest update
    time, then a feed row over a history row, then the other columns, greater first.
    """
    def newest(versions: DataFrame) -> DataFrame:
        return merge.newest_versions(versions, ORIGIN)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        staged = staging.delta_card_details(batch, address_delta, city, country)
        wh.publish_appended(_versions(table), newest(staged.withColumn(ORIGIN, F.lit(1))), compact=newest)

    run_until_done(stream, per_batch, checkpoint, f"{wh.database}_{table}_merge")


def card_totals(ledger: DataFrame) -> DataFrame:
    """Per non-NULL card: total of non-NULL amounts of successful rows."""
    return (ledger.where(F.col("card_number").isNotNull() & is_success("status"))
            .groupBy("card_number").agg(F.sum("amount").alias("total")))


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Per day: number and total amount of successful rows."""
    return (ledger.where(F.col("tx_time").isNotNull() & is_success("status"))
            .groupBy(F.to_date("tx_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount")))


@dataclass(frozen=True)
class RunningTotals:
    """Totals of a growing ledger, stored for each of its parts and added up on reading.

    Only parts that have no totals yet are read. So a micro-batch costs what it brings,
    and totals missing after a failure are added by the next one.
    """

    table: str
    summarise: Callable[[DataFrame], DataFrame]

    def update(self, wh: Warehouse, ledger: str) -> None:
        parts = wh.parts(ledger)
        stored = wh.table(self.table) if wh.exists(self.table) else None
        # At most a few names: a ledger's parts are compacted regularly.
        summed = set() if stored is None else {r[0] for r in stored.select(PART).distinct().collect()}
        fresh = [self.summarise(wh.table(p)).withColumn(PART, F.lit(p)) for p in parts if p not in summed]
        if not fresh:
            return
        rows = reduce(DataFrame.unionByName, fresh)
        if summed <= set(parts):
            wh.publish_appended(self.table, rows)
        else:
            wh.publish(self.table, stored.where(F.col(PART).isin(parts)).unionByName(rows))

    def read(self, wh: Warehouse, key: str) -> DataFrame:
        rows = wh.table(self.table).drop(PART)
        return rows.groupBy(key).agg(*[F.sum(c).alias(c) for c in rows.columns if c != key])


def merge_ledger_stream(stream: DataFrame, wh: Warehouse, table: str,
                        convert: Callable[[DataFrame], DataFrame], checkpoint: str,
                        totals: RunningTotals | None = None) -> None:
    """Merge ledger feed micro-batches into ``table``, keeping distinct whole rows.

    Each micro-batch writes only its rows that the ledger does not hold yet, as a
    new part of the table (see ``Warehouse.publish_appended``), and then brings
    ``totals`` up to date.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        wh.publish_appended(table, merge.new_transactions(wh.table(table), convert(batch)))
        if totals:
            totals.update(wh, table)

    if totals:
        totals.update(wh, table)
    run_until_done(stream, per_batch, checkpoint, f"{wh.database}_{table}_merge")
