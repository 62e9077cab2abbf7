"""Reading the operational tables and raw feeds from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: the four lookups, the four
keyed source tables and the four raw delta feeds. Reads are lazy; Spark prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardledger import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``, typed as stored.

    Tables with a declared schema are read with it, so no file footer has to be
    opened to plan the job; the columns are matched by name.
    """
    if name in schemas.KEYED_TABLES:
        return spark.read.schema(schemas.KEYED_TABLES[name].schema).parquet(table_path(root, name))
    if name in schemas.FEEDS:
        return spark.read.schema(schemas.FEEDS[name].text_schema).parquet(table_path(root, name))
    return spark.read.parquet(table_path(root, name))


class SourceTables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def feed(self, name: str) -> DataFrame:
        """A raw feed, every column as text; its file must hold the declared columns in order."""
        declared = schemas.FEEDS[name].columns
        found = self.spark.read.parquet(table_path(self.root, name)).columns
        if found != declared:
            raise ValueError(f"feed {name} has columns {found}, declared are {declared}")
        return self.read(name)

    country = cached_property(lambda self: self.read("country"))
    city = cached_property(lambda self: self.read("city"))
    card_type = cached_property(lambda self: self.read("card_type"))
    tx_type = cached_property(lambda self: self.read("tx_type"))
    address = cached_property(lambda self: self.read("address"))
    card = cached_property(lambda self: self.read("card"))
    cc_debit = cached_property(lambda self: self.read("cc_debit"))
    cc_paid = cached_property(lambda self: self.read("cc_paid"))
    card_delta = cached_property(lambda self: self.feed("card_delta"))
    address_delta = cached_property(lambda self: self.feed("address_delta"))
    cc_debit_delta = cached_property(lambda self: self.feed("cc_debit_delta"))
    cc_paid_delta = cached_property(lambda self: self.feed("cc_paid_delta"))
