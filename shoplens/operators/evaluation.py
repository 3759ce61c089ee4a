"""Model evaluation from a table of predictions.

Predictions are rows of ``(model, label, prediction)``; every metric is
derived from one confusion count table, whose size is bounded by the number
of classes squared per model, so nothing scans the predictions twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("accuracy", "precision", "recall", "f1")


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Non-zero cells: (by..., label, prediction, n)."""
    return (predictions.groupBy(*by, "label", "prediction")
            .agg(F.count(F.lit(1)).alias("n")))


def dense_confusion(predictions: DataFrame) -> DataFrame:
    """The square matrix over every class seen as label or prediction, zero cells included.

    The output has classes^2 rows by definition; classes are category codes,
    a bounded domain, and are gathered as one sorted array before expanding.
    """
    counts = confusion_counts(predictions)
    classes = (counts.select(F.col("label").alias("c"))
               .union(counts.select(F.col("prediction").alias("c")))
               .agg(F.array_sort(F.collect_set("c")).alias("classes")))
    grid = (classes.select(F.explode("classes").alias("label"), "classes")
            .select("label", F.explode("classes").alias("prediction")))
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def top_class_confusion(predictions: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Confusion cells restricted to the n most frequent true classes when there are more than n.

    With ``by`` (for example ``["model"]``) the top classes are chosen per group.
    """
    keys = list(by)
    g = keys or ["_all"]
    counts = confusion_counts(predictions if keys else predictions.withColumn("_all", F.lit(0)), g)
    support = counts.groupBy(*g, "label").agg(F.sum("n").alias("support"))
    # Ranking runs on aggregated rows: at most one row per class and group.
    order = Window.partitionBy(*g).orderBy(F.desc("support"), F.asc("label"))
    ranked = support.select(*g, F.col("label").alias("c"), F.row_number().over(order).alias("_r"),
                            F.count(F.lit(1)).over(Window.partitionBy(*g)).alias("_classes"))
    top = ranked.where(F.col("_r") <= n)
    classes = ranked.select(*g, "_classes").distinct()
    restricted = (counts.join(top.select(*g, F.col("c").alias("label"), "_classes"), [*g, "label"])
                  .join(top.select(*g, F.col("c").alias("prediction")), [*g, "prediction"])
                  .where(F.col("_classes") > n))
    few = counts.join(classes, g).where(F.col("_classes") <= n)
    return (restricted.unionByName(few)
            .select(*keys, "label", "prediction", F.col("n").alias("n_rows")))


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Rows, accuracy and support-weighted precision, recall and F1 per model.

    For class c with tp correct rows, s true rows and p predicted rows out of
    N: accuracy = sum tp / N, precision = sum (s/N)(tp/p), recall = sum
    (s/N)(tp/s), f1 = sum (s/N) 2tp/(s+p); a zero denominator gives 0.
    """
    g = list(by)
    counts = confusion_counts(predictions, g)
    true_rows = counts.groupBy(*g, F.col("label").alias("c")).agg(F.sum("n").alias("s"))
    predicted = counts.groupBy(*g, F.col("prediction").alias("c")).agg(F.sum("n").alias("p"))
    correct = (counts.where(F.col("label") == F.col("prediction"))
               .select(*g, F.col("label").alias("c"), F.col("n").alias("tp")))
    per_class = (true_rows.join(predicted, [*g, "c"], "full")
                 .join(correct, [*g, "c"], "left")
                 .select(*g, "c", *[F.coalesce(x, F.lit(0)).cast("double").alias(x) for x in ("s", "p", "tp")]))
    total = counts.groupBy(*g).agg(F.sum("n").alias("test_rows"))
    s, p, tp = F.col("s"), F.col("p"), F.col("tp")

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    summed = per_class.groupBy(*g).agg(
        F.sum("tp").alias("_tp"), F.sum(s * ratio(tp, p)).alias("_prec"),
        F.sum(s * ratio(tp, s)).alias("_rec"), F.sum(s * ratio(F.lit(2.0) * tp, s + p)).alias("_f1"))
    n = F.col("test_rows").cast("double")
    return total.join(summed, g).select(
        *g, "test_rows", ratio(F.col("_tp"), n).alias("accuracy"), ratio(F.col("_prec"), n).alias("precision"),
        ratio(F.col("_rec"), n).alias("recall"), ratio(F.col("_f1"), n).alias("f1"))


def compare_models(metrics: DataFrame, models: Sequence[str]) -> DataFrame:
    """One row per metric with one column per model and the best model names."""
    stack = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])
    long = metrics.select("model", F.inline(stack))
    wide = long.groupBy("metric").pivot("model", list(models)).agg(F.first("value"))
    best = F.greatest(*[F.col(m) for m in models])
    names = F.array_compact(F.array(*[F.when(F.col(m) == best, F.lit(m)) for m in models]))
    order = F.array_position(F.array(*[F.lit(m) for m in METRICS]), F.col("metric"))
    return (wide.select("metric", *models, F.array_sort(names).alias("best_models"), order.alias("_o"))
            .orderBy("_o").drop("_o"))


def select_best_model(metrics: DataFrame, tie_winner: str) -> DataFrame:
    """The model with the highest mean of the four metrics; ``tie_winner`` wins ties."""
    mean = sum((F.col(m) for m in METRICS[1:]), F.col(METRICS[0])) / F.lit(4.0)
    scored = metrics.select("model", mean.alias("mean_score"))
    priority = F.when(F.col("model") == tie_winner, F.lit(0)).otherwise(F.lit(1))
    return scored.orderBy(F.desc("mean_score"), priority, F.asc("model")).limit(1)
