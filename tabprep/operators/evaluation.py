"""Classifier evaluation and model choice as aggregates over (label, prediction) pairs.

Everything reduces the scored rows to a confusion table or per-score counts first
(map-side partial aggregation), so only tables bounded by classes or distinct scores are
processed after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabprep.operators.stats import running_totals


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts and metrics of class 1: tp, fp, fn, tn, accuracy, precision, recall, f1.

    Each metric is 0 when its denominator is 0.
    """
    y, p = F.col(label), F.col(prediction)
    c = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
        F.count_if((y != 1) & (p != 1)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(
        "tp",
        "fp",
        "fn",
        "tn",
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def weighted_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """rows, accuracy and support-weighted precision, recall and F1 over the label classes
    present: weighted_x = sum over c of (rows labelled c / rows) * x_c."""
    conf = df.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    support = conf.groupBy("y").agg(F.sum("n").alias("support"), F.sum(F.when(F.col("y") == F.col("p"), F.col("n"))).alias("tp"))
    predicted = conf.groupBy(F.col("p").alias("y")).agg(F.sum("n").alias("predicted"))
    per_class = support.join(predicted, "y", "left").select(
        "y",
        "support",
        _ratio(F.coalesce("tp", F.lit(0)), F.col("predicted")).alias("prec"),
        _ratio(F.coalesce("tp", F.lit(0)), F.col("support")).alias("rec"),
        F.coalesce("tp", F.lit(0)).alias("tp"),
    )
    f1 = _ratio(2 * F.col("prec") * F.col("rec"), F.col("prec") + F.col("rec"))
    totals = per_class.agg(
        F.sum("support").alias("rows"),
        F.sum("tp").alias("correct"),
        F.sum(F.col("support") * F.col("prec")).alias("wp"),
        F.sum(F.col("support") * F.col("rec")).alias("wr"),
        F.sum(F.col("support") * f1).alias("wf"),
    )
    n = F.col("rows").cast("double")
    return totals.select(
        F.col("rows").cast("long").alias("rows"),
        (F.col("correct") / n).alias("accuracy"),
        (F.col("wp") / n).alias("weighted_precision"),
        (F.col("wr") / n).alias("weighted_recall"),
        (F.col("wf") / n).alias("weighted_f1"),
    )


def accuracy_leaderboard(df: DataFrame, label: str, predictions: list[tuple[str, Column]]) -> DataFrame:
    """Accuracy of each named prediction in one aggregate, with ``best`` on the single row of
    highest accuracy, the earliest listed winning ties: (model, position, accuracy, best)."""
    y = F.col(label)
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count_if(pred == y).alias(f"__c{i}") for i, (_, pred) in enumerate(predictions)
    ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(name).alias("model"), F.lit(i + 1).alias("position"), (F.col(f"__c{i}") / F.col("__n")).alias("accuracy"))
        for i, (name, _) in enumerate(predictions)
    ]
    return choose_best(wide.select(F.inline(F.array(*structs))), "accuracy", "position")


def choose_best(board: DataFrame, metric: str, position: str) -> DataFrame:
    """Mark the single best row of a small leaderboard: highest metric, lowest position."""
    w = Window.orderBy(F.desc_nulls_last(metric), F.asc(position))
    return board.withColumn("best", F.row_number().over(w) == 1)


def champion_challenger(base_acc: Column, max_acc: Column, product_acc: Column, tolerance: float = 0.01) -> Column:
    """'base' when the best challenger trails the champion by more than the tolerance;
    otherwise 'max' if strictly better than 'product', else 'product'."""
    best = F.greatest(max_acc, product_acc)
    return (
        F.when(best - base_acc < F.lit(-tolerance), "base")
        .when(max_acc > product_acc, "max")
        .otherwise("product")
    )


def grouped_roc_auc(df: DataFrame, label: str, score: str, group: str | None = None) -> DataFrame:
    """Exact, tie-aware area under the ROC curve, overall (group NULL) and per group:
    (group, positives, negatives, auc).

    auc = (pairs with the positive scored higher + half the tied pairs) / (P * N), from
    per-(group, score) counts and a running count of negatives over the distinct scores.
    """
    s = df.where(F.col(score).isNotNull())
    pos = F.count_if(F.col(label) == 1).alias("pos")
    neg = F.count_if(F.col(label) != 1).alias("neg")
    kind = df.schema[group].dataType if group else "int"
    levels = [s.groupBy(F.lit(0).alias("__level"), F.lit(None).cast(kind).alias("__g"), F.col(score).cast("double").alias("__s")).agg(pos, neg)]
    if group:
        levels.append(
            s.groupBy(F.lit(1).alias("__level"), F.col(group).alias("__g"), F.col(score).cast("double").alias("__s")).agg(pos, neg)
        )
    counts = levels[0] if len(levels) == 1 else levels[0].unionByName(levels[1])
    scored = running_totals(counts, ["__level", "__g"], "__s", "neg").withColumn("__below", F.col("cum") - F.col("neg"))
    agg = scored.groupBy("__level", "__g").agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("__below") + 0.5 * F.col("neg"))).alias("__wins"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("__wins") / (F.col("positives") * F.col("negatives")))
    return agg.select(
        F.col("__g").alias(group or "group"),
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        auc.cast("double").alias("auc"),
    )
