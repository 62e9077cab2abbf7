"""Delta runs over feed folders that keep growing: every file is merged once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.plans.cycle import CardPipeline
from cardledger.sources.files import read_feed_csv

MERGED_FILES = "merged_files"
DELIVERED_ADDRESSES = "delivered_addresses"
FILE = ["feed", "path", "modified", "bytes"]


class FolderPipeline(CardPipeline):
    """A pipeline that takes from its feed folders only the files not merged before.

    A file is known by its name, size and time of change, so one that was replaced is taken
    again. Files go on record when their run has finished; those of a stopped run are
    taken again, which changes nothing that was merged already. Addresses are kept, since
    a card may arrive after its address.
    """

    def new_files(self, folders: dict[str, str]) -> DataFrame:
        """``feed``, ``path``, ``modified`` and ``bytes`` of the CSV files that no finished run has merged."""
        found = None
        for feed, folder in folders.items():
            # Only the listing is read, not the files.
            files = self.wh.spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select(
                F.lit(feed).alias("feed"), "path", F.col("modificationTime").alias("modified"), F.col("length").alias("bytes"))
            found = files if found is None else found.unionByName(files)
        return found.join(self.wh.table(MERGED_FILES), FILE, "left_anti") if self.wh.exists(MERGED_FILES) else found

    def stage_card_feed(self, card_delta: DataFrame, address_delta: DataFrame, address_fallback: bool = False) -> None:
        if self.wh.exists(DELIVERED_ADDRESSES):
            address_delta = address_delta.unionByName(self.wh.table(DELIVERED_ADDRESSES)).distinct()
        super().stage_card_feed(card_delta, address_delta, address_fallback)

    def run_folders(self, folders: dict[str, str], batch: str, run_date: str | None = None, **options) -> dict[str, int]:
        """A delta run over the new files of each feed's folder; returns the rows read by feed."""
        # A listing of the new files alone, as long as what arrived since the last run.
        files = self.new_files(folders).collect()
        raw, rows = {}, {}
        for feed in folders:
            paths = [f.path for f in files if f.feed == feed]
            schema = schemas.FEEDS[feed].text_schema
            raw[feed] = read_feed_csv(self.wh.spark, paths, feed) if paths else self.wh.spark.createDataFrame([], schema)
            rows[feed] = raw[feed].count() if paths else 0
        if files:
            self.delta_run(raw, batch, run_date, **options)
            addresses = raw["address_delta"].select(*schemas.ADDRESS.columns).where("add_id IS NOT NULL")
            self.wh.append(DELIVERED_ADDRESSES, addresses.distinct())
            self.wh.append(MERGED_FILES, self.wh.spark.createDataFrame(
                files, "feed string, path string, modified timestamp, bytes bigint"))
        return rows
