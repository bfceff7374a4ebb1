"""Streaming ingestion and running aggregates over arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabprep.functions import split_on_space


#: Bytes of waiting files that one batch takes for each shuffle partition, where the number of files is not given.
TASK_BYTES = 8 << 20


def _file_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """Parquet files of ``source_dir`` as a stream, oldest first, ``files_per_batch`` per batch;
    with None as many as ``TASK_BYTES`` for each shuffle partition hold, so that many small files
    cost few batches and a large backlog adds batches, not rows to a task."""
    batch_bytes = TASK_BYTES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    limit = ("maxBytesPerTrigger", batch_bytes) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def ingest_distinct_rows(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    key_cols: list[str],
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Append rows not seen before (equal in ``key_cols``, NULLs equal) to a Parquet table
    as each file arrives, and return the table.

    Deduplication state is keyed by ``key_cols`` and spread over the shuffle partitions;
    the file sink commits each batch once, so a restart on the same checkpoint resumes
    after the last completed file.  Because files are read oldest first, the copy kept
    for a repeated row is the one of the earliest file; among the files of one batch it may be any.
    """
    stream = _file_stream(spark, source_dir, schema, files_per_batch).dropDuplicates(key_cols)
    query = (
        stream.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table_dir)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def running_group_summary(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    key_cols: list[str],
    group_cols: list[str],
    aggregates: list,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain per-group aggregates over the distinct rows (by ``key_cols``) of arriving
    files; after every batch the complete result replaces the Parquet table at
    ``table_dir`` (an idempotent write, so a re-run batch gives the same table)."""
    stream = _file_stream(spark, source_dir, schema, files_per_batch).dropDuplicates(key_cols)
    summary = stream.groupBy(*group_cols).agg(*aggregates)
    query = (
        summary.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table_dir)


def carrier_month_delays(spark, source_dir, schema, table_dir, checkpoint_dir, files_per_batch: int | None = None) -> DataFrame:
    """Distinct legs (all columns but the file name) per carrier and month, cancelled
    legs and mean arrival delay, kept up to date as on-time files arrive."""
    keys = [f.name for f in schema.fields if f.name != "source_file"]
    out = running_group_summary(
        spark,
        source_dir,
        schema,
        keys,
        ["Reporting_Airline", "Month"],
        [
            F.count(F.lit(1)).alias("legs"),
            F.sum(F.when(F.col("Cancelled") == 1, 1).otherwise(0)).cast("long").alias("cancelled"),
            F.avg("ArrDelay").alias("mean_arr_delay"),
        ],
        table_dir,
        checkpoint_dir,
        files_per_batch,
    )
    return out.select("Reporting_Airline", "Month", "legs", "cancelled", "mean_arr_delay")


def distinct_legs(spark, source_dir, schema, table_dir, checkpoint_dir, files_per_batch: int | None = 1) -> DataFrame:
    """One row per distinct leg (all columns but the file name), from the earliest file."""
    keys = [f.name for f in schema.fields if f.name != "source_file"]
    return ingest_distinct_rows(spark, source_dir, schema, keys, table_dir, checkpoint_dir, files_per_batch).select(
        *[f.name for f in schema.fields]
    )


def word_counts(
    spark, source_dir, schema, table_dir, checkpoint_dir, value: str = "value", min_count: int = 3, files_per_batch: int | None = None
) -> DataFrame:
    """Running token counts over arriving text-line files; the table holds the words
    whose count has reached ``min_count``, rewritten after every batch."""
    stream = _file_stream(spark, source_dir, schema, files_per_batch)
    counts = stream.select(F.explode(split_on_space(value)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("count") >= min_count).write.mode("overwrite").parquet(table_dir)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table_dir)
