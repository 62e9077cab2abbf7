"""Reading whole tables from the operational database over JDBC.

A table is read in parallel slices of a numeric column, in slices of similar size of a
text column such as a transaction id, or in slices that the caller states as conditions:
Spark issues one query per slice, so the copy scales with the executors instead of
streaming through one connection. Timestamps are read without time zone, as the
warehouse stores them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardledger.sources.slices import key_ranges


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings of the operational database (credentials stay with the caller)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000


def read_table(spark: SparkSession, source: JdbcSource, table: str,
               partition_column: str | None = None, num_partitions: int = 1,
               bounds: tuple[int, int] | None = None,
               conditions: list[str] | None = None) -> DataFrame:
    """Read ``table`` whole, in ``num_partitions`` slices of ``partition_column``.

    When the column is given without ``bounds``, the database computes its minimum and
    maximum first. Slices only split the work; every row is read exactly once whatever
    the bounds. ``conditions`` gives the slices as SQL conditions instead; together they
    must hold for each row exactly once, rows with NULLs included.

    A text column has no steps to count in, so the database is asked for the values at the
    slice borders, one row for each, which an index on the column answers without a sort.
    """
    if conditions:
        return spark.read.jdbc(source.url, table, predicates=conditions, properties={
            "fetchsize": str(source.fetch_size), "preferTimestampNTZ": "true", **source.properties})
    reader = (spark.read.format("jdbc").option("url", source.url).option("dbtable", table)
              .option("fetchsize", str(source.fetch_size))
              .option("preferTimestampNTZ", "true").options(**source.properties))
    if partition_column is None or num_partitions <= 1:
        return reader.load()
    if bounds is None:
        (column,) = [f for f in reader.load().schema.fields if f.name.lower() == partition_column.lower()]
        # The database may tell names apart by case, so the column is quoted as it does.
        quoted = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(source.url).quoteIdentifier(column.name)

        def ask(query: str):
            return (spark.read.format("jdbc").option("url", source.url).options(**source.properties)
                    .option("query", query).load().first())

        if isinstance(column.dataType, T.StringType):
            rows = int(ask(f"SELECT COUNT({quoted}) AS n FROM {table}")[0])
            borders = [ask(query)[0] for query in border_queries(table, quoted, rows, num_partitions)]
            return read_table(spark, source, table, conditions=key_ranges(quoted, borders))
        row = ask(f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}")
        if row[0] is None:
            return reader.load()
        bounds = (int(row[0]), int(row[1]))
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1] + 1))
            .option("numPartitions", str(num_partitions)).load())


def border_queries(table: str, column: str, rows: int, slices: int) -> list[str]:
    """Queries for the values that begin the second and later of ``slices`` equal slices."""
    starts = sorted({rows * k // slices for k in range(1, slices)} - {0})
    return [f"SELECT {column} AS border FROM {table} WHERE {column} IS NOT NULL ORDER BY {column} "
            f"OFFSET {start} ROWS FETCH NEXT 1 ROWS ONLY" for start in starts]


def write_table(rows: DataFrame, source: JdbcSource, table: str, mode: str = "append") -> None:
    """Write rows to a database table (used to seed a database from files)."""
    (rows.write.format("jdbc").option("url", source.url).option("dbtable", table)
     .options(**source.properties).mode(mode).save())
