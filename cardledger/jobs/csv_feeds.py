"""Delta runs that start from folders of CSV files, as feeds are delivered.

The folder's feed tables are first written as such files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardledger.jobs.warehouse import FEED_NAMES, new_pipeline
from cardledger.plans.deliveries import FolderPipeline
from cardledger.sources.files import read_feed_csv, write_feed_csv
from cardledger.sources.locations import new_work_dir
from cardledger.sources.tables import SourceTables

FINAL_OF = {"card_delta": "card_details", "cc_debit_delta": "debit_details", "cc_paid_delta": "credit_details"}


def deliver(t: SourceTables, landing: str, names: dict[str, str]) -> None:
    """Write feed tables as new CSV files into the folders of the given feeds."""
    for name, feed in names.items():
        write_feed_csv(t.feed(name), f"{landing}/{feed}", mode="append")


def delta_cycle_csv(spark: SparkSession, root: str) -> DataFrame:
    """The delta cycle over feeds delivered as CSV."""
    t, p = SourceTables(spark, root), new_pipeline(spark)
    landing, today = new_work_dir(spark, "csv-feeds"), dt.date.today().isoformat()
    deliver(t, landing, {name: name for name in FEED_NAMES})
    p.history_run(t.read, today)
    p.delta_run({n: read_feed_csv(spark, f"{landing}/{n}", n) for n in FEED_NAMES}, today, today)
    return p.summary()


def delta_cycle_new_files(spark: SparkSession, root: str) -> DataFrame:
    """Three runs over the same folders: all feeds, then a week's new files, then nothing new.

    Per run and feed, the rows read from files not merged before and those of the final table.
    """
    t, base, today = SourceTables(spark, root), new_pipeline(spark), dt.date.today().isoformat()
    p, landing = FolderPipeline(base.wh, base.export_root), new_work_dir(spark, "csv-feeds")
    p.history_run(t.read, today)
    arrivals = [{name: name for name in FEED_NAMES},
                {"cc_debit_week": "cc_debit_delta", "cc_paid_week": "cc_paid_delta"}, {}]
    out = []
    for run, names in enumerate(arrivals, 1):
        deliver(t, landing, names)
        rows = p.run_folders({feed: f"{landing}/{feed}" for feed in FEED_NAMES}, f"run {run}", today)
        final = {feed: p.wh.table(table).count() for feed, table in FINAL_OF.items()}
        out += [(run, feed, n, final.get(feed)) for feed, n in rows.items()]
    return spark.createDataFrame(out, "run int, feed string, rows_read bigint, final_rows bigint")
