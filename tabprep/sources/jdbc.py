"""Relational database tables over JDBC.

Reads are split into ``partitions`` range queries on a numeric column, so each executor
reads its own slice instead of one connection streaming the whole table.  Writes either
replace a table (drop, recreate, load) or append to it after casting the rows to the
declared column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """A database table as a DataFrame; with ``partition_column`` the read is split into
    ``partitions`` parallel range queries between ``lower`` and ``upper``."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties
    )


def replace_table(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Drop and recreate ``table`` with the rows of ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties)


def append_table(df: DataFrame, url: str, table: str, properties: dict, types: str) -> None:
    """Cast the rows to the declared ``types`` ("name type, ...") and append them,
    creating the table with those column types when it does not exist.  Appending the
    same rows twice stores them twice."""
    cols = [part.strip().split(None, 1) for part in types.split(",")]
    typed = df.select(*[F.col(n).cast(_parse_datatype_string(t)).alias(n) for n, t in cols])
    props = dict(properties)
    props["createTableColumnTypes"] = ", ".join(f"{n} {t.upper()}" for n, t in cols)
    typed.write.jdbc(url, table, mode="append", properties=props)
