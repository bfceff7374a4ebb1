"""From raw documents to encoded training text, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents for the next one; all
but the last return the columns of ``documents``.  Between stages the documents are written
to the folder that ``spark.checkpoint.dir`` names, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.decontamination import without_benchmark
from tabprep.llm.near_duplicates import near_duplicate_groups
from tabprep.llm.passages import remove_repeated_passages
from tabprep.llm.pieces import encode_pieces
from tabprep.llm.quality import quality_rules
from tabprep.llm.staging import Stages
from tabprep.session import load_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that fail."""
    good, cut = quality_rules(docs).where("kept"), F.col("kept_chars") < F.col("line_chars")
    text, size = F.when(cut, F.col("kept_text")).otherwise(F.col("text")), F.when(cut, F.length("kept_text")).otherwise(F.col("n_chars"))
    return good.withColumns({"text": text, "n_chars": size}).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity of 0.8 or more."""
    return near_duplicate_groups(docs, percent=80).where("kept").select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 or more words that stand earlier; those with nothing left go."""
    cut = remove_repeated_passages(docs, length=50).where("n_removed < n_items")
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no text of the table ``benchmark``."""
    return without_benchmark(docs, load_table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their piece ids and source bytes; TOKENIZER_DIR names the folder of the model."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark texts", drop_benchmark_texts),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    stages, docs = Stages(spark, "corpus"), load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stages.keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
