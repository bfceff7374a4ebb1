"""Numeric codes for columns with very many values, and predictions for rows a model never saw.

A code says what the label does where a value occurs: its mean over the value's rows, drawn
towards the overall mean where they are few.  The vocabulary is a stored table with one row
for each value, fitted by a group-by and attached by a join, so its size is no limit.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.session import new_run_dir
from tabprep.sources import files


def content_part(columns: list[str], parts: int, seed: int) -> Column:
    """A random part (0 up to ``parts``) by the content of ``columns``: equal rows share one."""
    return F.pmod(F.xxhash64(F.lit(seed), *(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns)), F.lit(parts)).cast("int")


class MeanCodes:
    """Mean of ``label`` for each value of each column of ``train``.

    Each value starts with ``strength`` rows of the overall mean.  ``part`` numbers the rows'
    parts from 0 to ``parts - 1``; the sums are kept apart by part, so that ``encode`` can leave
    out the one that a training row belongs to: a code that held the row's own label, or that
    of a copy, would tell a model the answer.
    """

    def __init__(self, train: DataFrame, columns: list[str], label: str, part: str, parts: int, strength: float = 20.0):
        self.columns, self.part, self.parts, self.strength = columns, part, parts, strength
        value = lambda c: F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        every_row = F.struct(F.lit("").alias("column"), F.lit("").alias("value"))
        long = train.where(F.col(label).isNotNull()).select(F.col(part).alias("part"), F.col(label).cast("double").alias("y"), F.inline(F.array(*map(value, columns), every_row)))
        of = lambda k, x: F.coalesce(F.sum(F.when(F.col("part") == k, x)), F.lit(0.0))
        sums = long.where("value IS NOT NULL").groupBy("column", "value").agg(*(of(k, x).alias(f"{n}{k}") for k in range(parts) for n, x in (("sum", F.col("y")), ("rows", F.lit(1.0)))))
        self.table = files.write_parquet_and_read_back(sums, new_run_dir(train.sparkSession, "mean_codes") + "/codes")
        self.total = self.table.where("column = ''").first()

    def encode(self, df: DataFrame, leave_out_part: bool = False) -> DataFrame:
        """``df`` with ``<column>_code`` for each column; a null or unseen value gets the overall mean."""
        used = [(F.col(self.part) != k) if leave_out_part else F.lit(True) for k in range(self.parts)]
        add = lambda source: sum((F.when(u, source(k)).otherwise(0.0) for k, u in enumerate(used)), F.lit(0.0))
        overall = lambda name: add(lambda k: F.lit(self.total[f"{name}{k}"] if self.total else 0.0))
        mean = F.coalesce(F.try_divide(overall("sum"), overall("rows")), F.lit(0.0))
        own = lambda name: add(lambda k: F.coalesce(F.col(f"{name}{k}"), F.lit(0.0)))
        code = (own("sum") + self.strength * mean) / (own("rows") + self.strength)
        for c in self.columns:
            codes = self.table.where(F.col("column") == c).drop("column").withColumnRenamed("value", "__value")
            df = df.join(codes, F.col(c).cast("string") == F.col("__value"), "left").withColumn(f"{c}_code", code).drop(*codes.columns)
        return df


def cross_predict(df: DataFrame, part: str, parts: int, fit_and_predict: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Predict every row by a model fitted on the other parts: the union of ``fit_and_predict(others, part)``."""
    return reduce(DataFrame.unionByName, (fit_and_predict(df.where(F.col(part) != k), df.where(F.col(part) == k)) for k in range(parts)))
