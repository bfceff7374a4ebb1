"""Named stored tables in the session catalog (Parquet files under the warehouse folder).

Writes are whole-table replacements or appends; reads are lazy, so a table that feeds
another is dropped only after its successor has been written.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _ddl_columns(types: str) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(types)]


def append_with_types(df: DataFrame, table: str, types: str) -> DataFrame:
    """Create ``table`` with the declared column types if it does not exist, cast the rows
    to those types, append them, and return the stored table.  A second run appends the
    same rows again."""
    spark = df.sparkSession
    cols = _ddl_columns(types)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(f'`{n}` {t}' for n, t in cols)}) USING parquet")
    typed = df.select(*[F.col(n).cast(t).alias(n) for n, t in cols])
    typed.write.insertInto(table)
    return spark.table(table)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Drop and recreate ``table`` with the rows of ``df``; running twice never doubles rows."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def stage_tables(
    spark: SparkSession,
    inputs: list[str],
    step: Callable[..., dict[str, DataFrame]],
    consumed: list[str] = (),
) -> dict[str, DataFrame]:
    """Run one task of a table-to-tables flow: read the ``inputs`` tables, call ``step``
    with them, replace every table it returns, and only then drop the ``consumed``
    staging tables (the outputs are lazy until written, so an earlier drop would lose
    their source)."""
    frames = [spark.table(t) for t in inputs]
    outputs = step(*frames)
    stored = {name: replace_table(frame, name) for name, frame in outputs.items()}
    for t in consumed:
        if t not in stored:
            spark.sql(f"DROP TABLE IF EXISTS {t}")
    return stored
