"""Warehouse tables in the Spark catalog, published all-or-nothing.

Every logical table is a catalog view over one immutable version table. A
publish writes the new rows as a new version table and then repoints the view
in a single ``CREATE OR REPLACE VIEW``: readers see the old version until that
statement and the new one after it, never a mix, and a job that fails half way
leaves the view on the old version. Version tables are never overwritten in
place, which also lets a job read a table while it writes its next version.

A table that only grows (a ledger) can instead be published as its current
parts plus one part holding the new rows, so a merge writes only what it adds;
the view is then a union of parts, of which small ones are put together every few
publishes. Staging tables are appended to (an insert into the current version)
and are cleared by publishing an empty version. Old versions are kept until
``reclaim`` drops those that the same run wrote; the retention of others is left
to the operator. A scratch table can be dropped with the versions that the same
run wrote for it.

On a cluster the catalog is the shared metastore, so the views and their
versions survive the session; with an in-memory catalog they last as long as it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PROPERTY = "cardledger.version"
PARTS_PROPERTY = "cardledger.parts"
# Set while a staging table is known to hold one row for each key.
ONE_PER_KEY_PROPERTY = "cardledger.one_per_key"
# The number of buckets of a table published by ``publish_bucketed``.
BUCKETS_PROPERTY = "cardledger.buckets"
# Rows are written once and often kept for long, so their files are packed well.
COMPRESSION = "zstd"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """The tables of one warehouse namespace (a catalog database at ``location``)."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self._written: set[str] = set()

    # Namespace ----------------------------------------------------------------------------

    def create(self) -> Warehouse:
        """Create the namespace if it does not exist."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(self.database)} "
                       f"LOCATION '{self.location}'")
        return self

    def qualified(self, name: str) -> str:
        return f"{_q(self.database)}.{_q(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    # Reading ------------------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """The current version of a table."""
        return self.spark.table(self.qualified(name))

    def table_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        if self.exists(name):
            return self.table(name)
        return self.spark.createDataFrame([], schema)

    def property_of(self, name: str, key: str) -> str | None:
        """A property of the table's view, if it has it."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)} ('{key}')").collect()
        value = rows[0]["value"] if rows else None
        return None if value is None or "does not have property" in value else value

    def parts(self, name: str) -> list[str]:
        """Version tables whose union the view currently shows, oldest first."""
        if not self.exists(name):
            return []
        value = self.property_of(name, PARTS_PROPERTY) or self.property_of(name, VERSION_PROPERTY)
        return value.split(",") if value else []

    def version(self, name: str) -> str | None:
        """Name of the version table the view currently points to, if any."""
        if not self.exists(name):
            return None
        value = self.property_of(name, VERSION_PROPERTY)
        return value if value and self.exists(value) else None

    # Writing ------------------------------------------------------------------------------

    def write_version(self, name: str, rows: DataFrame, partition_by: str | None = None,
                      buckets: tuple[int, str] | None = None) -> str:
        """Write ``rows`` as a version table of ``name`` that no reader sees yet."""
        version = f"{name}__v{uuid.uuid4().hex[:16]}"
        writer = rows.write.format("parquet").mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        if buckets:
            writer = writer.bucketBy(*buckets)
        writer.saveAsTable(self.qualified(version))
        self._written.add(version)
        return version

    def point(self, name: str, parts: list[str], selects: list[str] | None = None,
              properties: dict[str, str] | None = None) -> None:
        """Switch readers of ``name`` to these version tables, or to what ``selects`` takes of each."""
        union = " UNION ALL ".join(selects or [f"SELECT * FROM {self.qualified(p)}" for p in parts])
        kept = {VERSION_PROPERTY: parts[-1], PARTS_PROPERTY: ",".join(parts), **(properties or {})}
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} TBLPROPERTIES ("
                       + ", ".join(f"'{k}' = '{v}'" for k, v in kept.items()) + f") AS {union}")

    def publish(self, name: str, rows: DataFrame) -> str:
        """Write ``rows`` as a new version of ``name`` and switch readers to it at once."""
        version = self.write_version(name, rows)
        self.point(name, [version])
        return version

    def publish_bucketed(self, name: str, rows: DataFrame, column: str) -> str:
        """Publish ``rows`` in buckets of ``column``, so that later joins and totals by it move no stored row.

        A table keeps the number of buckets it started with, which is that of the session's shuffle
        partitions. Rows taken from its current version lie in their buckets already and are written
        where they are read; all rows are shuffled only if that version has no buckets.
        """
        count = int((self.exists(name) and self.property_of(name, BUCKETS_PROPERTY)) or 0)
        if not count:
            count = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartition(count, column)
        version = self.write_version(name, rows, buckets=(count, column))
        self.point(name, [version], properties={BUCKETS_PROPERTY: str(count)})
        return version

    def publish_newest(self, name: str, versions: str, key: str, order: list[str],
                       columns: list[str]) -> None:
        """Define ``name`` as the newest row per ``key`` of the table ``versions``.

        Greatest by ``order`` wins, then by the other columns, NULL last. The rows are
        chosen when the table is read, so adding a version costs only its own writing.
        """
        ranked = ", ".join(_q(c) for c in order + [c for c in columns if c not in order])
        shown = ", ".join(f"newest.{_q(c)}" for c in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT {shown} FROM "
                       f"(SELECT max(struct({ranked})) AS newest FROM {self.qualified(versions)} "
                       f"GROUP BY {_q(key)})")

    def publish_appended(self, name: str, new_rows: DataFrame, compact_after: int = 16,
                         compact: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> str:
        """Publish ``name`` as its current rows plus ``new_rows``, writing only the new rows.

        The new rows become one more part of the view, switched in at once like any
        publish. When the view already has ``compact_after`` parts, the new rows are written
        together with the newest parts, back to one that is over twice as large as all
        after it. So a large history is not rewritten for small batches, a row is written
        again only a few times, and the parts stay few. ``compact`` may leave out rows that
        are no longer needed among those put together.
        """
        parts, rows = self.parts(name), new_rows
        if not parts:
            return self.publish(name, compact(new_rows))
        columns = self.table(name).columns
        if len(parts) >= compact_after:
            together = self._stored_bytes(parts[-1])
            rows = rows.select(*columns).unionByName(self.table(parts.pop()))
            while parts and self._stored_bytes(parts[-1]) <= 2 * together:
                together += self._stored_bytes(parts[-1])
                rows = rows.unionByName(self.table(parts.pop()))
            rows = compact(rows)
        version = self.write_version(name, rows.select(*columns))
        self.point(name, parts + [version])
        return version

    def _stored_bytes(self, version: str) -> int:
        """The size of a version table's files, as Spark plans with it."""
        return int(self.table(version)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())

    def append(self, name: str, rows: DataFrame, one_per_key: bool = False) -> None:
        """Add rows to a staging table (creating it on first use).

        ``one_per_key`` says that no two of the rows share their key. The table remembers it until
        more rows are added or it is cleared (see ``one_per_key``).
        """
        current = self.version(name)
        if current is None:
            self.point(name, [self.write_version(name, rows)], properties={ONE_PER_KEY_PROPERTY: str(one_per_key)})
            return
        if self.one_per_key(name):
            self.point(name, [current])
        target = self.table(name).columns
        rows.select(*target).write.insertInto(self.qualified(current))
        self.spark.catalog.refreshTable(self.qualified(name))

    def one_per_key(self, name: str) -> bool:
        """Whether a staging table is known to hold one row for each key."""
        return self.exists(name) and self.property_of(name, ONE_PER_KEY_PROPERTY) == str(True)

    def clear(self, name: str, schema: T.StructType) -> None:
        """Empty a table by publishing an empty version."""
        self.publish(name, self.spark.createDataFrame([], schema))

    def drop(self, name: str) -> None:
        """Remove a scratch table: its name, and the shown versions that this object wrote."""
        parts = self.parts(name)
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
        for version in self._written.intersection(parts):
            self.spark.sql(f"DROP TABLE {self.qualified(version)}")
            self._written.discard(version)

    def reclaim(self) -> list[str]:
        """Drop the replaced versions that this object wrote, with their files; returns their names.

        Run it while no other job reads or writes: a reader may still use an old version.
        """
        names = {version.rsplit("__v", 1)[0] for version in self._written}
        shown = {part for name in names for part in self.parts(name)}
        replaced = sorted(self._written - shown)
        for version in replaced:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(version)}")
            self._written.discard(version)
        return replaced

    def stored_files(self, name: str) -> DataFrame:
        """The rows in all files stored for ``name``, whatever version they belong to."""
        return self.spark.read.schema(self.table(name).schema).parquet(f"{self.location}/{name}__v*")
