"""Evaluation metrics as distributed aggregates over score columns.

They take any DataFrame with a label and a score, so the same code evaluates
a fitted model's predictions and fixed stand-in scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.session import written

def join_same(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which missing key values are equal; the keys of ``left`` stay."""
    other = right.withColumnsRenamed({k: f"_other_{k}" for k in keys})
    same = [left[k].eqNullSafe(other[f"_other_{k}"]) for k in keys]
    return left.join(other, same, "left").drop(*[f"_other_{k}" for k in keys])


def exact_auc(df: DataFrame, keys: list[str], label: str, score: str) -> DataFrame:
    """Exact ROC-AUC per key group (Mann-Whitney), ties counting one half.

    1. Aggregate to one row per distinct (key, score): positives and negatives.
       A score repeated by millions of rows is one row from here on.
    2. Write these rows in order, cut into slices of about equal size wherever the
       scores lie. The input is read once, and no slice holds most of a key's scores.
    3. A running sum over the slices gives each slice's offset; a running sum inside
       each slice gives the negatives strictly below every score.
    Returns key columns, positives, negatives, roc_auc (null with one class).
    """
    lab = F.col(label).cast("double")
    per_score = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*keys, score).agg(
        F.sum(lab).alias("_pos"), F.sum(1.0 - lab).alias("_neg"))
    sliced = written(per_score.repartitionByRange(*keys, score).withColumn("_slice", F.spark_partition_id()), "scores")
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy(*keys, "_slice").agg(F.sum("_neg").alias("_total")).select(
        *keys, "_slice", F.coalesce(F.sum("_total").over(before), F.lit(0.0)).alias("_offset"))
    inside = Window.partitionBy(*keys, "_slice").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = join_same(sliced, offsets, [*keys, "_slice"]).withColumn(
        "_below", F.col("_offset") + F.coalesce(F.sum("_neg").over(inside), F.lit(0.0)))
    return _auc_of_ranks(ranked, keys)


def _auc_of_ranks(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """The area from rows with positives, negatives and the negatives below them."""
    return ranked.groupBy(*keys).agg(
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_wins"),
    ).select(
        *keys, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
        .alias("roc_auc"),
    )


def binned_auc(df: DataFrame, keys: list[str], label: str, score: str, bins: int = 1000,
               lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """ROC-AUC from at most ``bins`` score bins; pairs in one bin count one half.

    One aggregation to (key, bin) and a running sum over at most ``bins`` rows
    per key: constant work after the scan, for any size of test set.
    """
    lab = F.col(label).cast("double")
    b = F.least(F.greatest(F.floor((F.col(score) - lo) / (hi - lo) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    per_bin = df.where(F.col(score).isNotNull()).groupBy(*keys, b.alias("_b")).agg(
        F.sum(lab).alias("_pos"), F.sum(1.0 - lab).alias("_neg"))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bin.withColumn("_below", F.coalesce(F.sum("_neg").over(w), F.lit(0.0)))
    return _auc_of_ranks(ranked, keys)


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def threshold_metrics(df: DataFrame, keys: list[str], label: str, predicted: str, *also: Column) -> DataFrame:
    """tp, fp, fn and precision, recall, F1 of class 1; each ratio 0 when undefined.

    Further aggregates given in ``also`` are computed in the same pass.
    """
    pos, pred = F.col(label) == 1, F.col(predicted) == 1
    counts = df.groupBy(*keys).agg(
        F.count(F.when(pos & pred, 1)).alias("tp"),
        F.count(F.when(~pos & pred, 1)).alias("fp"),
        F.count(F.when(pos & ~pred, 1)).alias("fn"),
        *also,
    )
    p = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.withColumn("precision_at_0_5", p).withColumn("recall_at_0_5", r).withColumn(
        "f1_at_0_5",
        F.when(F.col("precision_at_0_5") + F.col("recall_at_0_5") > 0,
               2 * F.col("precision_at_0_5") * F.col("recall_at_0_5")
               / (F.col("precision_at_0_5") + F.col("recall_at_0_5"))).otherwise(F.lit(0.0)),
    )


def log_tip_errors(target: str, predicted: str) -> list[Column]:
    """RMSE and MAE as aggregates; rows without a prediction or target don't count."""
    err = F.col(predicted) - F.col(target)
    return [F.sqrt(F.avg(err * err)).alias("rmse_log_tip"), F.avg(F.abs(err)).alias("mae_log_tip")]


def regression_metrics(df: DataFrame, keys: list[str], target: str, predicted: str) -> DataFrame:
    """rows, RMSE and MAE of a prediction, on the scale given (no clamping)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *log_tip_errors(target, predicted))


def hurdle_combine(probability: Column, log_prediction: Column) -> tuple[Column, Column]:
    """conditional tip = max(0, e^y - 1) with no bias correction; expected = p * conditional."""
    conditional = F.when(log_prediction.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.expm1(log_prediction), F.lit(0.0)))
    return conditional, probability * conditional
