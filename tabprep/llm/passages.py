"""Remove long word sequences that stand earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.repeats import without_repeats
from tabprep.session import load_table

_SPACE = r"[\x20\x09-\x0D]+"


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 20) -> DataFrame:
    """Remove each word covered by a ``length``-word sequence that starts earlier in the corpus.

    Neighbouring sequences that share an anchor form a run.  Runs are grouped by content, and
    those that share an anchor but differ are compared again with longer anchors.  The source
    coordinates (identifier, then position) tell the first occurrence, which stays, from the
    later ones (see ``repeats``).

    Returns the columns of ``docs`` with ``n_items`` (words), ``n_removed``, ``n_spans`` and
    ``kept`` (binary UTF-8: the text without the removed words and the white space after
    them).  Columns of these names in ``docs`` are replaced.  Null and empty texts have no
    words.  Rows with equal identifier and text are one document and get one result.
    """
    return without_repeats(docs, id_column, text_column, length, ((length + 1) // 2, length), by_word=True, keep_first=True, label="passages")


def repeated_passages_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words in sequences of 20 that stand earlier, and the digest of what remains."""
    cut = remove_repeated_passages(load_table(spark, sf_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.col("kept").cast("string"), _SPACE, " "))
    return cut.select("doc_id", F.col("n_items").alias("n_words"), "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
