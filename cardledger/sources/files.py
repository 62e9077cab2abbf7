"""Delimited files: raw CSV feeds in, the dated report and column extracts out.

Feeds are read with an explicit all-text schema; the header must name the
declared columns in the declared order, so a reordered or incomplete file is
rejected instead of being read into the wrong columns. A line with too few or
too many fields is set aside and does not stop the others. Writers keep values
exactly: surrounding blanks are not trimmed, NULL is an empty field, an empty
text is ``""``, and a value holding the delimiter or a quote is quoted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from cardledger import schemas

# Writer and reader options that keep text values exactly as they are.
EXACT_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


# What an empty text reads as, to tell it from an empty field (NULL), until it is mapped back.
_EMPTY = "\u0001empty\u0001"
_READ_EXACT = EXACT_TEXT | {"emptyValue": _EMPTY, "multiLine": "true"}


def _restore_empty(df: DataFrame) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def read_feed_csv(spark: SparkSession, path: str | list[str], feed_name: str,
                  reader: DataFrameReader | DataStreamReader | None = None) -> DataFrame:
    """Read every CSV file matching ``path`` as the raw text feed ``feed_name``.

    ``reader`` may be a stream reader, so that arriving files are read alike.

    Besides the feed's columns there is ``broken_line``: the text of a line whose number of
    fields is wrong, NULL for all others. Quoted values may hold line breaks, so a file is
    read by one task; deliver large feeds as several files.
    """
    table = schemas.FEEDS[feed_name]
    schema = T.StructType(table.text_schema.fields
                          + [T.StructField(schemas.BROKEN_LINE, T.StringType())])
    # Every field is parsed, whatever columns a job uses: only then are fields counted.
    feed = _restore_empty((reader or spark.read).schema(schema)
                          .option("header", "true").option("enforceSchema", "false")
                          .option("mode", "PERMISSIVE").option("columnPruning", "false")
                          .option("columnNameOfCorruptRecord", schemas.BROKEN_LINE)
                          .options(**_READ_EXACT).csv(path))
    # Spark refuses a job that reads only the broken lines, such as a count of the whole
    # ones. Adding nothing from the key column makes every such job read that one too.
    nothing = F.coalesce(F.substring(table.key, 1, 0), F.lit(""))
    return feed.withColumn(schemas.BROKEN_LINE, F.concat(schemas.BROKEN_LINE, nothing))


def write_feed_csv(feed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a raw text feed as CSV files with a header (used to hand feeds on)."""
    feed.write.mode(mode).option("header", "true").options(**EXACT_TEXT).csv(path)


def report_folder(root: str, run_date: str | None = None) -> str:
    """``<root>/bill_report_<yyyy-MM-dd>``; the date defaults to today's local date."""
    day = run_date or dt.date.today().isoformat()
    dt.date.fromisoformat(day)
    return f"{root.rstrip('/')}/bill_report_{day}"


def export_report(report: DataFrame, root: str, run_date: str | None = None,
                  files: int = 1, mode: str = "overwrite", stored: bool = False) -> str:
    """Write the report as pipe-delimited text with a header into its dated folder.

    ``files`` output files are written (one by default); the rows are shuffled into
    that many partitions, so everything before the write stays parallel. A ``stored``
    report has nothing left to compute: the tasks that write it read it themselves. The
    default mode replaces the day's folder, so a rerun on the same day leaves one
    report with one header; ``mode="append"`` adds a second file instead.
    """
    folder = report_folder(root, run_date)
    rows = report.coalesce(files) if stored else report.repartition(files)
    (rows.write.mode(mode)
     .option("sep", "|").option("header", "true").options(**EXACT_TEXT).csv(folder))
    return folder


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported report back with the report's column types."""
    return _restore_empty(spark.read.schema(schemas.BILL_REPORT).option("sep", "|").option("header", "true")
                          .option("enforceSchema", "false").options(**_READ_EXACT).csv(folder))


def extract_columns(df: DataFrame, columns: list[str], folder: str) -> None:
    """Write the chosen columns as headerless comma-separated files."""
    df.select(*columns).write.mode("errorifexists").options(**EXACT_TEXT).csv(folder)


def read_extract(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read a headerless extract back, every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return _restore_empty(spark.read.schema(schema).options(**_READ_EXACT).csv(folder))


def create_text_table(spark: SparkSession, qualified_name: str, schema: T.StructType) -> None:
    """Create a catalog table stored as comma-delimited text with the given columns.

    NULL is stored as a mark of control characters and an empty text as nothing, since a
    table's options serve both writing and reading.
    """
    options = {k: v for k, v in EXACT_TEXT.items() if k != "emptyValue"}
    options |= {"nullValue": "\u0001null\u0001", "multiLine": "true", "sep": ","}
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    opts = ", ".join(f"'{k}' '{v}'" if "'" not in v else f"'{k}' \"{v}\""
                     for k, v in options.items())
    spark.sql(f"CREATE TABLE {qualified_name} ({cols}) USING csv OPTIONS ({opts})")
