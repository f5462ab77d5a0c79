"""Where a tip model does well and where it fails: quality by group and by predicted probability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.metrics import exact_auc, join_same


def subgroup_quality(scored: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """One row per fleet, feature and value of the feature, with the quality of that group's scores.

    Each trip counts once for every feature. Trips are added up to one row per group and
    probability before the ranking, so a group that holds most trips is no burden. The AUC
    is null for groups with one class; tip averages cover trips whose tip is known.
    """
    keys = ["taxi_type", "feature", "value"]
    groups = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features])
    grouped = scored.select("taxi_type", "tip_given", "tip_probability", "tip_amount", "expected_tip", F.inline(groups))
    known = F.col("tip_amount").isNotNull()
    means = grouped.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.avg("tip_given").alias("tip_rate"), F.avg("tip_probability").alias("mean_probability"),
        F.avg("tip_amount").alias("avg_tip_amount"), F.avg(F.when(known, F.col("expected_tip"))).alias("avg_expected_tip"))
    areas = exact_auc(grouped, keys, "tip_given", "tip_probability")
    return join_same(means, areas, keys).select(
        *keys, "rows", "tip_rate", "mean_probability", "roc_auc", "avg_tip_amount", "avg_expected_tip")


def calibration_bands(scored: DataFrame, bands: int = 20) -> DataFrame:
    """Trips, mean probability and tip rate per fleet and band of predicted probability; 1 is in the last band."""
    band = F.least(F.floor(F.col("tip_probability") * bands), F.lit(bands - 1)).cast("int")
    return scored.groupBy("taxi_type", band.alias("band")).agg(
        F.count("*").alias("rows"), F.avg("tip_probability").alias("mean_probability"), F.avg("tip_given").alias("tip_rate"))
