"""The warehouse cycle: keyed store, staging, merge, publish, report and export.

One ``CardPipeline`` drives one warehouse namespace. Each step reads what the
previous step published, so the steps can run as separate applications, and a
run stopped after any step and started again from the beginning gives the same
warehouse: staging is appended, the merges are idempotent (re-merging rows
already merged changes nothing), every final table switches all-or-nothing,
staging is cleared only after the table it feeds has been published, the
quarantine holds one copy of each batch, and the export replaces the day's folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators.latest import keyed_upsert, latest_per_key
from cardledger.operators.repeats import reduce_repeated, row_digest
from cardledger.plans import feeds, merge, report, staging
from cardledger.sources.catalog import Warehouse
from cardledger.sources.files import export_report
from cardledger.sources.jdbc import JdbcSource
from cardledger.sources.jdbc import read_table as read_jdbc_table

STAGING_OF = {
    "card_details": "stage_card_details",
    "debit_details": "stage_debit_details",
    "credit_details": "stage_credit_details",
}
QUARANTINE = "feed_quarantine"

# Steps of a delta run, in order; a run can be stopped after any of them.
DELTA_STEPS = ("stage_feeds", "publish_cards", "publish_debits", "publish_credits",
               "compute_report", "export_report", "write_back")


class StopAfter(Exception):
    """Raised to stop a run after a named step (used to rehearse restarts)."""


class CardPipeline:
    """The steps over one warehouse.

    Keyed tables are read from the warehouse itself, unless ``keyed`` reads them from
    elsewhere by name, for instance from a folder that already holds them.
    """

    def __init__(self, warehouse: Warehouse, export_root: str,
                 keyed: Callable[[str], DataFrame] | None = None):
        self.wh = warehouse
        self.export_root = export_root
        self.keyed = keyed or warehouse.table

    # Keyed store --------------------------------------------------------------------------

    def load_keyed(self, table: schemas.KeyedTable, rows: DataFrame) -> None:
        """Upsert source rows into the keyed table by primary key (NULL keys rejected)."""
        order = [F.col("update_date")] if table is schemas.CARD else []
        rows = rows.select(*table.columns)
        if self.wh.exists(table.name):
            self.wh.publish(table.name, keyed_upsert(self.wh.table(table.name), rows, table.key, order))
        else:
            # A first load has nothing to replace: the rows cut to one per key.
            self.wh.point(table.name, [self._write_keyed(table, rows, order)])

    def _write_keyed(self, table: schemas.KeyedTable, rows: DataFrame, order: Sequence[Column] = ()) -> str:
        """Write source rows, cut to one per key, as a version that no reader sees yet.

        The source is read once. Its rows are written as they come, and again only if keys repeat.
        """
        return self._cut_keyed(table, self.wh.write_version(table.name, rows.where(F.col(table.key).isNotNull())), order)

    def _cut_keyed(self, table: schemas.KeyedTable, version: str, order: Sequence[Column] = ()) -> str:
        """The version itself if it holds each key once, or else one with its rows cut to one per key."""
        stored = self.wh.table(version)
        cut = reduce_repeated(stored, table.key, lambda shared: latest_per_key(shared, table.key, order))
        return version if cut is stored else self.wh.write_version(table.name, cut)

    def load_from_database(self, source: JdbcSource, tables: tuple[schemas.KeyedTable, ...],
                           slices: dict[str, tuple[str, int]] | None = None) -> None:
        """Copy whole tables of the operational database into the keyed store.

        ``slices`` maps a table name to (column, number of slices) for a parallel read;
        the column holds numbers or texts. Other tables are read in one query. Columns are matched by
        name, whatever case the database reports them in.
        """
        slices = slices or {}
        for table in tables:
            column, parts = slices.get(table.name, (None, 1))
            rows = read_jdbc_table(self.wh.spark, source, table.name, column, parts)
            by_name = {c.lower(): c for c in rows.columns}
            rows = rows.select(*[F.col(f"`{by_name[f.name]}`").cast(f.dataType).alias(f.name)
                                 for f in table.schema.fields])
            self.load_keyed(table, rows)

    def write_back(self, raw: dict[str, DataFrame]) -> None:
        """Upsert the four converted feeds into the keyed tables."""
        raw = feeds.whole_lines(raw)
        self.load_keyed(schemas.CARD, staging.convert_card_feed(raw["card_delta"]))
        self.load_keyed(schemas.ADDRESS, staging.convert_address_feed(raw["address_delta"]))
        self.load_keyed(schemas.CC_DEBIT, staging.convert_debit_feed(raw["cc_debit_delta"]))
        self.load_keyed(schemas.CC_PAID, staging.convert_paid_feed(raw["cc_paid_delta"]))

    def sync_keyed(self, table: schemas.KeyedTable, rows: DataFrame) -> DataFrame:
        """Make the keyed table equal to ``rows``, deletions included; returns the numbers of keys.

        Unlike an upsert, this needs all rows of the source. They are written whole before
        readers are switched, so a source that breaks off deletes nothing.
        """
        present = rows.select(*table.columns).where(F.col(table.key).isNotNull())
        version = self.wh.write_version(table.name, present)
        counts = self._compare_keyed(table, version)
        if counts.repeated:
            version = self._cut_keyed(table, version)
            counts = self._compare_keyed(table, version)
        self.wh.point(table.name, [version])
        updated = counts["keys"] - counts.inserted - counts.deleted - counts.unchanged
        return self.wh.spark.createDataFrame(
            [(table.name, counts.inserted, updated, counts.deleted, counts.unchanged)],
            "table_name string, inserted bigint, updated bigint, deleted bigint, unchanged bigint")

    def _compare_keyed(self, table: schemas.KeyedTable, version: str) -> Row:
        """How many keys of a keyed table a new version adds, drops, keeps as they are, or ``repeated``.

        Only a hash of each key and a digest of its row are shuffled, once for each side.
        """
        key, digest = F.xxhash64(table.key).alias("key"), row_digest(table.columns)
        old = self.wh.table_or_empty(table.name, table.schema).select(key, digest.alias("old"))
        new = (self.wh.table(version).select(key, digest.alias("new")).groupBy("key")
               .agg(F.count(F.lit(1)).alias("rows"), F.min("new").alias("new")))
        states = {"inserted": F.col("old").isNull(), "deleted": F.col("new").isNull(),
                  "unchanged": F.col("old") == F.col("new"), "repeated": F.col("rows") > 1}
        return old.join(new, "key", "full").agg(*[F.count_if(when).alias(name) for name, when in states.items()],
                                                F.count(F.lit(1)).alias("keys")).first()

    def refresh_addresses(self, address_delta: DataFrame) -> DataFrame:
        """Carry changed addresses into the final cards, also of cards that no feed names.

        The stored addresses are updated, and every stored card is looked up again. Returns the
        cards whose address, city or country changed, with the new ones.
        """
        self.load_keyed(schemas.ADDRESS, staging.convert_address_feed(address_delta))
        k, cards = self.keyed, self.wh.table("card_details")
        found = staging.resolve_addresses(k("card").select("c_number", "add_id"), k("address"), k("city"), k("country"))
        new = found.select(F.col("c_number").alias("card_number"),
                           F.struct(F.col("street").alias("address"), F.col("ct_name").alias("city"),
                                    F.col("cn_name").alias("country")).alias("new"))
        place = ["address", "city", "country"]
        moved = cards.select("card_number", F.struct(*place).alias("old")).join(new, "card_number").where(
            ~F.col("old").eqNullSafe(F.col("new")))
        self.wh.publish("moved_cards", moved.select("card_number", "new.*"))
        changes = self.wh.table("moved_cards").select("card_number", F.struct(*place).alias("new"))
        self._replace_cards(cards.join(changes, "card_number", "left").select(*[
            F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in place else c
            for c in cards.columns]))
        return self.wh.table("moved_cards")

    def keyed_summary(self, tables: tuple[schemas.KeyedTable, ...]) -> DataFrame:
        """Per keyed table: stored rows and distinct key values."""
        parts = [self.keyed(t.name).agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct(t.key).alias("distinct_keys"))
                 .select(F.lit(t.name).alias("table_name"), "rows", "distinct_keys")
                 for t in tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # Staging ------------------------------------------------------------------------------

    def _stage_keyed(self, stage: str, rows: DataFrame) -> None:
        """Stage rows of keyed tables. Those that ``load_keyed`` wrote hold each key once."""
        self.wh.append(stage, rows, one_per_key=self.keyed == self.wh.table)

    def stage_cards(self) -> None:
        k = self.keyed
        self._stage_keyed("stage_card_details", staging.stage_card_details(
            k("card"), k("address"), k("city"), k("country")))

    def stage_debits(self) -> None:
        self._stage_keyed("stage_debit_details", staging.stage_debit_details(self.keyed("cc_debit")))

    def stage_credits(self) -> None:
        self._stage_keyed("stage_credit_details", staging.stage_credit_details(
            self.keyed("cc_paid"), self.keyed("tx_type")))

    def stage_history(self) -> None:
        self.stage_cards()
        self.stage_debits()
        self.stage_credits()

    def quarantine(self, raw: dict[str, DataFrame], batch: str) -> None:
        """Store the feed rows with problems under the batch's name.

        A batch delivered or run again replaces its own rows; those of other batches stay.
        """
        rows = None
        for name, feed in raw.items():
            bad = feeds.quarantine(feed, name)
            rows = bad if rows is None else rows.unionByName(bad)
        rows = rows.withColumn("batch", F.lit(batch))
        if self.wh.exists(QUARANTINE):
            stored = self.wh.table(QUARANTINE)
            if not stored.where(F.col("batch") == batch).isEmpty():
                self.wh.publish(QUARANTINE, stored.where(F.col("batch") != batch).unionByName(rows))
                return
        self.wh.append(QUARANTINE, rows)

    def stage_card_feed(self, card_delta: DataFrame, address_delta: DataFrame,
                        address_fallback: bool = False) -> None:
        k = self.keyed
        self.wh.append("stage_card_details", staging.delta_card_details(
            card_delta, address_delta, k("city"), k("country"),
            k("address") if address_fallback else None))

    def stage_debit_feed(self, cc_debit_delta: DataFrame) -> None:
        self.wh.append("stage_debit_details", staging.delta_debit_details(cc_debit_delta))

    def stage_credit_feed(self, cc_paid_delta: DataFrame) -> None:
        self.wh.append("stage_credit_details", staging.delta_credit_details(
            cc_paid_delta, self.keyed("tx_type")))

    def stage_delta(self, raw: dict[str, DataFrame], batch: str,
                    address_fallback: bool = False) -> None:
        """Quarantine the feed rows with problems, then stage the converted feeds.

        The quarantine reads every feed whole, so a file with a wrong header stops the
        run before anything is staged.
        """
        self.quarantine(raw, batch)
        raw = feeds.whole_lines(raw)
        self.stage_card_feed(raw["card_delta"], raw["address_delta"], address_fallback)
        self.stage_debit_feed(raw["cc_debit_delta"])
        self.stage_credit_feed(raw["cc_paid_delta"])

    # Merge and publish --------------------------------------------------------------------

    def _merged(self, final: str, merge_fn: Callable[[DataFrame, DataFrame], DataFrame], batch: DataFrame) -> DataFrame:
        """The whole final table with the staged batch merged into it."""
        if self.wh.exists(final) or merge_fn is merge.merge_transactions_by_id:
            return merge_fn(self.wh.table_or_empty(final, schemas.WAREHOUSE_TABLES[final]), batch)
        return merge.first_load(final, batch, self.wh.one_per_key(STAGING_OF[final]))

    def _new_transactions(self, final: str, batch: DataFrame) -> DataFrame:
        """The rows that merging the staged batch adds to a ledger."""
        if self.wh.exists(final):
            return merge.new_transactions(self.wh.table(final), batch)
        return merge.first_load(final, batch, self.wh.one_per_key(STAGING_OF[final]))

    def _replace_cards(self, cards: DataFrame) -> None:
        """Publish the final cards in buckets of card numbers: merges and reports join them where they lie."""
        self.wh.publish_bucketed("card_details", cards, "card_number")

    def _publish(self, final: str, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        schema = schemas.WAREHOUSE_TABLES[final]
        stage = STAGING_OF[final]
        batch = self.wh.table_or_empty(stage, schema)
        merged = self._merged(final, merge_fn, batch)
        if final == "card_details":
            self._replace_cards(merged)
        else:
            self.wh.publish(final, merged)
        self.wh.clear(stage, schema)

    def publish_cards(self) -> None:
        self._publish("card_details", merge.merge_cards)

    def _publish_ledger(self, final: str, by_id: bool) -> None:
        """Add the batch's new rows to a ledger as one more part; history is not rewritten.

        With ``by_id`` a batch row replaces the stored one of its id, so the ledger is
        written anew.
        """
        if by_id:
            self._publish(final, merge.merge_transactions_by_id)
            return
        schema = schemas.WAREHOUSE_TABLES[final]
        stage = STAGING_OF[final]
        batch = self.wh.table_or_empty(stage, schema)
        self.wh.publish_appended(final, self._new_transactions(final, batch))
        self.wh.clear(stage, schema)

    def publish_debits(self, by_id: bool = False) -> None:
        self._publish_ledger("debit_details", by_id)

    def publish_credits(self, by_id: bool = False) -> None:
        self._publish_ledger("credit_details", by_id)

    def publish_finals(self) -> None:
        """Merge what is staged into all three final tables."""
        self.publish_cards()
        self.publish_debits()
        self.publish_credits()

    # Report -------------------------------------------------------------------------------

    def compute_report(self, missing_as_zero: bool = False) -> None:
        self.wh.publish("bill_report", report.bill_report(
            self.wh.table("card_details"), self.wh.table("debit_details"),
            self.wh.table("credit_details"), missing_as_zero=missing_as_zero))

    def export(self, run_date: str | None = None) -> str:
        return export_report(self.wh.table("bill_report"), self.export_root, run_date, stored=True)

    # Whole runs ---------------------------------------------------------------------------

    def history_run(self, source: Callable[[str], DataFrame], run_date: str | None = None) -> None:
        """Copy the source tables into the keyed store, then stage, merge, report, export."""
        for table in schemas.LOOKUPS + schemas.HISTORY:
            self.load_keyed(table, source(table.name))
        self.stage_history()
        self.publish_finals()
        self.compute_report()
        self.export(run_date)

    def delta_run(self, raw: dict[str, DataFrame], batch: str, run_date: str | None = None,
                  stop_after: str | None = None, *, address_fallback: bool = False,
                  by_id: bool = False, missing_as_zero: bool = False,
                  write_back: bool = False) -> None:
        """Stage the feeds, merge them into the published tables, report and export.

        ``batch`` names the delivery; a run repeated under the same name replaces its
        quarantined rows. Four switches, each independent of the others:

        * ``address_fallback``: look addresses up in the stored ones updated by the feed;
        * ``by_id``: keep one ledger row per transaction id, the batch's version winning;
        * ``missing_as_zero``: report cards that only spent or only paid;
        * ``write_back``: upsert the feeds into the keyed tables at the end.
        """
        steps = {
            "stage_feeds": lambda: self.stage_delta(raw, batch, address_fallback),
            "publish_cards": self.publish_cards,
            "publish_debits": lambda: self.publish_debits(by_id),
            "publish_credits": lambda: self.publish_credits(by_id),
            "compute_report": lambda: self.compute_report(missing_as_zero),
            "export_report": lambda: self.export(run_date),
            "write_back": lambda: self.write_back(raw) if write_back else None,
        }
        for name in DELTA_STEPS:
            steps[name]()
            if name == stop_after:
                raise StopAfter(name)

    def summary(self, keyed: bool = False) -> DataFrame:
        """Rows and amount total of each final table and of the report.

        With ``keyed`` also those of the keyed tables that a delta run can update.
        """
        measures = {"card_details": "card_limit", "debit_details": "amount",
                    "credit_details": "amount", "bill_report": "outstanding_amount"}
        if keyed:
            measures |= {"card": "c_limit", "address": None, "cc_debit": "amt_spend",
                         "cc_paid": "amt_paid"}
        parts = [self.wh.table(name).agg(
            F.count(F.lit(1)).alias("rows"),
            (F.sum(col) if col else F.lit(None).cast("bigint")).alias("amount_total"))
                 .select(F.lit(name).alias("table_name"), "rows", "amount_total")
                 for name, col in measures.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
