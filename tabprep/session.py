"""Session helpers: table loading and the shared work folder of a run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and staged results.

    It is read from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a private temporary folder, since a local folder is not visible
    to the executors of a cluster.  A remote (Connect) session must name the folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc is None:
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tabprep-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique sub-folder of the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the stored table.

    Later jobs read its rows instead of computing them again, and their tasks carry only the
    short plan of that read: this counts where a model takes thousands of small jobs.
    """
    path = new_run_dir(df.sparkSession, label) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create an empty database whose files live under a fresh shared folder."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = new_run_dir(spark, label) + "/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
