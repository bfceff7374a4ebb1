"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.session import new_run_dir


#: Rows that Spark sends to a Python worker at once.  Texts are long: more would fill its memory.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to BATCH_ROWS rows, if they are larger."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


class Stages:
    """Tables that one run writes and reads again.

    A written table cuts the lineage: an executor that is lost later costs only the tasks
    it was running.  ``drop`` removes a table of this run once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        small_batches(spark)
        self.spark, self.folder, self.paths, self.count = spark, new_run_dir(spark, label), {}, 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored table."""
        self.count += 1
        path = self.paths[name] = f"{self.folder}/{self.count}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(conf).delete(path, True)
