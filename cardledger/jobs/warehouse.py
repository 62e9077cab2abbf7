"""Jobs that write: the keyed store, whole cycles, exports and catalog tables.

Each run works in a fresh warehouse namespace under the cluster's shared
folder, reads the source tables of the given folder as its operational
database, and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.jobs.core import delta_warehouse, history_warehouse
from cardledger.plans import pseudonyms, report, sketches, staging
from cardledger.plans.cycle import QUARANTINE, STAGING_OF, CardPipeline, StopAfter
from cardledger.sources import files
from cardledger.sources.catalog import Warehouse
from cardledger.sources.locations import new_work_dir
from cardledger.sources.tables import SourceTables

FEED_NAMES = ("card_delta", "address_delta", "cc_debit_delta", "cc_paid_delta")


def new_pipeline(spark: SparkSession,
                 keyed: Callable[[str], DataFrame] | None = None) -> CardPipeline:
    """A pipeline over a new, empty warehouse namespace with its own export folder."""
    root = new_work_dir(spark, "warehouse")
    database = f"cardledger_{uuid.uuid4().hex[:12]}"
    wh = Warehouse(spark, database, f"{root}/{database}").create()
    return CardPipeline(wh, f"{root}/exports", keyed)


def raw_feeds(t: SourceTables) -> dict[str, DataFrame]:
    return {name: t.feed(name) for name in FEED_NAMES}


def _today() -> str:
    return dt.date.today().isoformat()


# Keyed store --------------------------------------------------------------------------------


def load_lookups(spark: SparkSession, root: str) -> DataFrame:
    t, p = SourceTables(spark, root), new_pipeline(spark)
    for table in schemas.LOOKUPS:
        p.load_keyed(table, t.read(table.name))
    return p.keyed_summary(schemas.LOOKUPS)


def load_history(spark: SparkSession, root: str) -> DataFrame:
    t, p = SourceTables(spark, root), new_pipeline(spark)
    for table in schemas.HISTORY:
        p.load_keyed(table, t.read(table.name))
    return p.keyed_summary(schemas.HISTORY)


def keyed_upsert_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The address feed upserted into the stored addresses by add_id."""
    t, p = SourceTables(spark, root), new_pipeline(spark)
    p.load_keyed(schemas.ADDRESS, t.address)
    p.load_keyed(schemas.ADDRESS, staging.convert_address_feed(t.address_delta))
    return p.keyed("address")


def delta_write_back(spark: SparkSession, root: str) -> DataFrame:
    """The four converted feeds upserted into the keyed tables; returns the card table."""
    t, p = SourceTables(spark, root), new_pipeline(spark)
    for table in schemas.HISTORY:
        p.load_keyed(table, t.read(table.name))
    p.write_back(raw_feeds(t))
    return p.keyed("card")


def sync_keyed_store(spark: SparkSession, root: str) -> DataFrame:
    """The keyed store brought in line with a database that took in the feeds, and was then restored."""
    t, p = SourceTables(spark, root), new_pipeline(spark)
    for table in schemas.HISTORY:
        p.load_keyed(table, t.read(table.name))
    loaded = {table.name: p.wh.version(table.name) for table in schemas.HISTORY}
    # The database's changed tables are the versions that a write-back leaves; the store returns to its own.
    p.write_back(raw_feeds(t))
    changed = {name: p.wh.table(p.wh.version(name)) for name in loaded}
    for name, version in loaded.items():
        p.wh.point(name, [version])
    runs = [p.sync_keyed(table, source(table.name)).select(F.lit(run).alias("run"), "*")
            for run, source in enumerate((changed.get, t.read), 1) for table in schemas.HISTORY]
    return reduce(DataFrame.unionByName, runs)


def address_change_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose final address changed because the address feed names it."""
    t, p = SourceTables(spark, root), new_pipeline(spark)
    for table in schemas.LOOKUPS + schemas.HISTORY:
        if table not in (schemas.CC_DEBIT, schemas.CC_PAID):
            p.load_keyed(table, t.read(table.name))
    p.stage_cards()
    p.publish_cards()
    return p.refresh_addresses(t.address_delta)


# Whole cycles -------------------------------------------------------------------------------


def history_cycle(spark: SparkSession, root: str) -> DataFrame:
    t, p = SourceTables(spark, root), new_pipeline(spark)
    p.history_run(t.read, _today())
    return p.summary()


def delta_cycle(spark: SparkSession, root: str) -> DataFrame:
    t, p = SourceTables(spark, root), new_pipeline(spark)
    p.history_run(t.read, _today())
    p.delta_run(raw_feeds(t), _today(), _today())
    return p.summary()


def delta_cycle_options(spark: SparkSession, root: str) -> DataFrame:
    """The delta cycle with its four switches on; the keyed tables are summed up too."""
    t, p = SourceTables(spark, root), new_pipeline(spark)
    p.history_run(t.read, _today())
    p.delta_run(raw_feeds(t), _today(), _today(), address_fallback=True, by_id=True,
                missing_as_zero=True, write_back=True)
    return p.summary(keyed=True)


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The feed rows that a delta run set aside for repair, with their problems."""
    t, p = SourceTables(spark, root), new_pipeline(spark)
    p.history_run(t.read, _today())
    p.delta_run(raw_feeds(t), _today(), _today())
    return p.wh.table(QUARANTINE).select("feed", "raw_row", "problems")


def cycle_restart(spark: SparkSession, root: str, stop_after: str = "publish_debits") -> DataFrame:
    """A delta run stopped after ``stop_after`` and then run again from its start."""
    t, p = SourceTables(spark, root), new_pipeline(spark)
    p.history_run(t.read, _today())
    try:
        p.delta_run(raw_feeds(t), _today(), _today(), stop_after=stop_after)
    except StopAfter:
        pass
    p.delta_run(raw_feeds(t), _today(), _today())
    return p.summary()


def bill_report_change(spark: SparkSession, root: str) -> DataFrame:
    """Cards added to, removed from or changed in the report by the delta batch."""
    t = SourceTables(spark, root)
    h, d = history_warehouse(t), delta_warehouse(t)
    return report.report_change(report.bill_report(h.cards, h.debits, h.credits),
                                report.bill_report(d.cards, d.debits, d.credits))


# Files and catalog tables -------------------------------------------------------------------


def export_bill_report(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    w = history_warehouse(SourceTables(spark, root))
    folder = files.export_report(report.bill_report(w.cards, w.debits, w.credits),
                                 new_work_dir(spark, "exports"), run_date)
    return files.read_report(spark, folder)


def csv_extract(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{new_work_dir(spark, 'extracts')}/city"
    files.extract_columns(SourceTables(spark, root).city, ["ct_id", "ct_name"], folder)
    return files.read_extract(spark, folder, ["ct_id", "ct_name"])


def text_table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Staged cards stored in a comma-delimited text table and read back by name."""
    p = new_pipeline(spark)
    name = p.wh.qualified("card_details_text")
    files.create_text_table(spark, name, schemas.CARD_DETAILS)
    t = SourceTables(spark, root)
    staging.stage_card_details(t.card, t.address, t.city, t.country).write.insertInto(name)
    return spark.table(name)


def table_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Create the namespace and tables, stage and merge once, clear staging, drop a scratch
    table; returns every table name of the namespace with its kind and rows."""
    t, p = SourceTables(spark, root), new_pipeline(spark)
    for name, schema in schemas.WAREHOUSE_TABLES.items():
        p.wh.clear(name, schema)
        p.wh.clear(f"stage_{name}", schema)
    for table in schemas.LOOKUPS + schemas.HISTORY:
        p.load_keyed(table, t.read(table.name))
    p.stage_history()
    p.publish_cards()
    p.publish_debits()
    p.publish_credits()
    p.wh.publish("scratch_card_numbers", p.wh.table("card_details").select("card_number"))
    p.wh.drop("scratch_card_numbers")
    names = [n for n in list(schemas.WAREHOUSE_TABLES) +
             [f"stage_{n}" for n in schemas.WAREHOUSE_TABLES]]
    parts = [p.wh.table(n).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"),
                     F.lit("staging" if n.startswith("stage_") else "final").alias("kind"),
                     "rows") for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reclaim_storage(spark: SparkSession, root: str) -> DataFrame:
    """What final and staging tables show and what is stored for them, after two delta runs
    with the same feeds and the removal of everything they replaced."""
    t, p = SourceTables(spark, root), new_pipeline(spark)
    p.history_run(t.read, _today())
    for _ in range(2):
        p.delta_run(raw_feeds(t), _today(), _today())
    p.wh.reclaim()
    sides = []
    for final, stage in STAGING_OF.items():
        for table, shown in ((final, final), (stage, f"{final}_staging")):
            name = F.lit(shown).alias("table_name")
            sides += [p.wh.table(table).agg(F.count(F.lit(1)).alias("rows"), F.lit(0).alias("stored_rows"))
                      .select(name, "rows", "stored_rows"),
                      p.wh.stored_files(table).agg(F.lit(0).alias("rows"), F.count(F.lit(1)).alias("stored_rows"))
                      .select(name, "rows", "stored_rows")]
    return (reduce(DataFrame.unionByName, sides).groupBy("table_name")
            .agg(F.sum("rows").alias("rows"), F.sum("stored_rows").alias("stored_rows")))


def pseudonymised_copy(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """Copies of the final tables for analysts; without a ``secret`` the tokens are new in each run."""
    final, copies = history_warehouse(SourceTables(spark, root)), new_pipeline(spark).wh
    pseudonyms.publish_copies(copies, {"card_details": final.cards, "debit_details": final.debits,
                                       "credit_details": final.credits},
                              secrets.token_bytes(32) if secret is None else secret)
    return pseudonyms.cards_with_activity(copies)


def card_reach(spark: SparkSession, root: str, first_day: str = "2024-03-10", last_day: str = "2024-09-20",
               categories: tuple[str, ...] = ("grocery", "fuel", "travel")) -> DataFrame:
    """Estimated spending cards per country in a period, from summaries stored in the warehouse."""
    t, p = SourceTables(spark, root), new_pipeline(spark)
    p.wh.publish("card_reach", sketches.reach_summaries(t.cc_debit, t.card, t.address, t.city, t.country))
    return sketches.card_reach(p.wh.table("card_reach"), first_day, last_day, list(categories))
