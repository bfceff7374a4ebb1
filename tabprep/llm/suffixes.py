"""Remove long byte strings that stand more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.repeats import without_repeats
from tabprep.session import load_table


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that starts anywhere else too.

    Neighbouring strings that share an anchor of ``length / 2`` bytes form a run.  Runs are
    grouped by content; the text of those that share an anchor but differ is cut out and
    compared again with longer anchors, until ``length`` bytes decide (see ``repeats``).

    Returns the columns of ``docs`` with ``n_items`` (bytes), ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (binary: a cut may fall inside a character).  Columns
    of these names in ``docs`` are replaced.  Null and empty texts have no bytes; texts under
    ``length`` bytes stay whole.  Repeated rows count as copies of each other.
    """
    depths = ((length + 1) // 2, length - length // 20, length)
    return without_repeats(docs, id_column, text_column, length, depths, by_word=False, keep_first=False, label="suffixes")


def repeated_bytes_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, bytes in strings of 200 bytes that stand elsewhere too, and what remains."""
    cut = remove_repeated_bytes(load_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_items").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
