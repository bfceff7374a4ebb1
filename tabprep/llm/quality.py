"""Line-first quality rules for documents, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.session import load_table

_SPACE = r"[\x20\x09-\x0D]+"
_HAS_WORD = r"[^\x20\x09-\x0D]"
#: A line of prose has an end of a sentence, perhaps before closing quotes or brackets.
_SENTENCE_END = r"[.!?:;…。！？]['\"”’»)\]]*(?:[\x20\x09-\x0D]|$)"
#: Separators of menus and breadcrumbs, standing alone between entries.
_MENU = r"(?:^|[\x20\t])(?:[|•·»>/]|::|->)(?=[\x20\t]|$)"
#: Three or more equal marks, or two exclamation marks, stuck to a word.
_MARKS = r"([#*$%&|<>~=_^])\1\1|!!"
#: Phrases of page furniture, in lower case.
_BOILERPLATE = r"(?i)\b(?:enable javascript|accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)|all rights reserved|sign (?:in|up)|log ?in|subscribe to our|click here|skip to (?:main )?content|lorem ipsum)\b"


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _with_row(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` from a generated row, so that later steps and filters do not write them out again."""
    return df.select("*", F.inline_outer(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def _with_windows(df: DataFrame, text: Column, name: str) -> tuple[DataFrame, Column, Column]:
    """``df`` with helper columns, the number of words of ``text``, and of those in repeated three-word windows."""
    words, grams, repeats = (f"_{name}_{x}" for x in ("words", "grams", "repeats"))
    df = df.withColumn(words, F.filter(F.split(text, _SPACE, -1), lambda w: w != ""))
    n = F.size(words)
    window = lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(3))).alias("h"), i.alias("at"))
    df = df.withColumn(grams, F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window))).otherwise(F.array().cast("array<struct<h:bigint,at:int>>")))
    same = lambda k, step: F.coalesce(F.get(grams, k)["h"] == F.get(grams, k + step)["h"], F.lit(False))
    repeated = F.filter(F.sequence(F.lit(0), F.greatest(F.size(grams) - 1, F.lit(0))), lambda k: same(k, 1) | (k > 0) & same(k, F.when(k > 0, -1).otherwise(0)))
    df = df.withColumn(repeats, F.transform(repeated, lambda k: F.get(grams, k)["at"]))
    covered = F.size(F.array_distinct(F.flatten(F.transform(repeats, lambda i: F.array(i, i + 1, i + 2)))))
    return df, n.cast("long"), covered.cast("long")


def quality_rules(docs: DataFrame, text_column: str = "text", min_words: int = 50, max_repeat_percent: int = 50, min_kept_percent: int = 50) -> DataFrame:
    """``docs`` with base counts, ``base_failed``, ``kept_text``, ``kept_chars``, ``line_chars`` and ``kept``.

    Every line is judged first.  It fails if it holds no end of a sentence, is a menu
    (three or more separators, one for each three words), is decorated with runs of marks on
    a third of its words, or is a short line of page boilerplate.  ``kept_text`` is the text
    without its failed lines.  A document is kept if it passes the base rules, and that text holds ``min_kept_percent`` of
    the characters and passes them too: at least ``min_words`` words, and at most
    ``max_repeat_percent`` of them in three-word windows that are found twice or more.

    The base counts and ``base_failed`` tell the same of the whole text.  ``n_dup_lines``
    counts lines with a word that equal an earlier line.  Null, empty and white-space texts
    have no words and are not kept.  Existing columns with the new names are replaced;
    repeated rows are judged alike.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "line_chars", "kept_text", "kept_chars", "kept"]

    def passes(line: Column) -> Column:
        words = _count(line, r"[^\x20\x09-\x0D]+")
        menu, marks = _count(line, _MENU), _count(line, _MARKS)
        return line.rlike(_SENTENCE_END) & ~((menu >= 3) & (menu * 4 >= words)) & ((marks == 0) | (marks * 3 < words)) & ~((words <= 15) & line.rlike(_BOILERPLATE))

    rest = F.filter(F.split(text, "\n", -1), lambda x: ~x.rlike(_HAS_WORD) | passes(x))
    out = _with_row(docs.drop(*new), {"kept_text": F.array_join(rest, "\n")})
    helpers = len(out.columns)
    lines = lambda x: F.filter(F.split(x, "\n", -1), lambda line: line.rlike(_HAS_WORD))
    out, n_words, n_repeat_words = _with_windows(out.withColumn("_lines", lines(text)), text, "all")
    total = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda a, x: a + F.length(x))
    bare = F.translate(text, " \t\n\x0b\f\r", "")
    out = _with_row(out, {
        "n_words": n_words,
        "word_chars": F.length(bare).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": n_repeat_words,
        "line_chars": total(F.col("_lines")),
        "kept_chars": total(lines(F.col("kept_text"))),
    })
    # Texts without failed lines are not counted again.
    cut = F.col("kept_chars") < F.col("line_chars")
    out, n_left, n_repeat_left = _with_windows(out, F.when(cut, F.col("kept_text")).otherwise(""), "left")
    out = _with_row(out, {"_n_left": F.when(cut, n_left).otherwise(F.col("n_words")), "_n_repeat_left": F.when(cut, n_repeat_left).otherwise(F.col("n_repeat_words"))})
    failed = lambda n, repeated: (F.col(n) < min_words) | (100 * F.col(repeated) > max_repeat_percent * F.col(n))
    kept = ~failed("_n_left", "_n_repeat_left") & (100 * F.col("kept_chars") >= min_kept_percent * F.col("line_chars"))
    base_failed = failed("n_words", "n_repeat_words")
    out = out.withColumns({"base_failed": base_failed, "kept": kept & ~base_failed})
    return out.drop(*(c for c in out.columns[helpers:] if c.startswith("_")))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, the verdict of the quality rules and the text without failed lines."""
    judged = quality_rules(load_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "line_chars", "kept_chars", "kept_text")
