"""Metric jobs on fixed stand-in scores, so each metric can be checked exactly.

The stand-ins are simple functions of trip columns. They exercise the metric
operators (which a model's predictions use unchanged) on the whole test set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import metrics
from farebox.plans import sql
from farebox.plans.tables import tables_for
from farebox.session import work_dir
from farebox.sources.store import VersionedStore, read_json_document, write_json_document


def standin_score() -> Column:
    """A score with ties: rint(1000 * d / (d + 2)) / 1000 of the trip distance."""
    d = F.col("trip_distance")
    return F.rint(1000.0 * d / (d + 2.0)) / 1000.0


def standin_probability() -> Column:
    f = F.col("fare_amount")
    return f / (f + 15.0)


def standin_log_tip() -> Column:
    return F.log1p(0.2 * F.col("fare_amount"))


def _test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_for(spark, data_dir).test_features()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC per fleet over all test-month trips, for the stand-in score."""
    scored = _test_features(spark, data_dir).withColumn("s", standin_score())
    return metrics.exact_auc(scored, ["taxi_type"], "tip_given", "s")


_SCORE_SQL = "round_even(1000.0 * trip_distance / (trip_distance + 2.0), 0) / 1000.0"

ROC_AUC_SQL = sql.TRIP_BASE + f""", t AS (SELECT taxi_type, tip_given, {_SCORE_SQL} AS s FROM features
                                    WHERE month_split = 'test'),
g AS (SELECT taxi_type, s, sum(tip_given) AS pos, sum(1 - tip_given) AS neg FROM t GROUP BY taxi_type, s),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY taxi_type ORDER BY s
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT taxi_type, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM r GROUP BY taxi_type"""


def roc_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """ROC-AUC per fleet from at most ``bins`` score bins: constant work after the scan."""
    scored = _test_features(spark, data_dir).withColumn("s", standin_score())
    return metrics.binned_auc(scored, ["taxi_type"], "tip_given", "s", bins=bins)


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the tipped class at probability >= 0.5, per fleet."""
    scored = _test_features(spark, data_dir).withColumn(
        "predicted_class", (standin_probability() >= 0.5).cast("int"))
    return metrics.threshold_metrics(scored, ["taxi_type"], "tip_given", "predicted_class")


THRESHOLD_METRICS_SQL = sql.TRIP_BASE + """, c AS (
  SELECT taxi_type,
    count(*) FILTER (WHERE tip_given = 1 AND fare_amount / (fare_amount + 15.0) >= 0.5) AS tp,
    count(*) FILTER (WHERE tip_given <> 1 AND fare_amount / (fare_amount + 15.0) >= 0.5) AS fp,
    count(*) FILTER (WHERE tip_given = 1 AND fare_amount / (fare_amount + 15.0) < 0.5) AS fn
  FROM features WHERE month_split = 'test' GROUP BY taxi_type),
p AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision_at_0_5,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall_at_0_5 FROM c)
SELECT *, CASE WHEN precision_at_0_5 + recall_at_0_5 > 0
  THEN 2 * precision_at_0_5 * recall_at_0_5 / (precision_at_0_5 + recall_at_0_5) ELSE 0.0 END AS f1_at_0_5 FROM p"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE on the log scale of the stand-in prediction, tipped test trips."""
    rows = _test_features(spark, data_dir).where(F.col("tip_given") == 1).withColumn("y_hat", standin_log_tip())
    return metrics.regression_metrics(rows, ["taxi_type"], "log_tip_amount", "y_hat")


REGRESSION_METRICS_SQL = sql.TRIP_BASE + """SELECT taxi_type, count(*) AS "rows",
  sqrt(avg((ln(1 + 0.2 * fare_amount) - log_tip_amount) ^ 2)) AS rmse_log_tip,
  avg(abs(ln(1 + 0.2 * fare_amount) - log_tip_amount)) AS mae_log_tip
FROM features WHERE month_split = 'test' AND tip_given = 1 GROUP BY taxi_type"""


def hurdle_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional and expected tip from stand-in probability and log-tip prediction."""
    feats = tables_for(spark, data_dir).features(keep_ids=False)
    p = standin_probability()
    conditional, expected = metrics.hurdle_combine(p, standin_log_tip() - 0.5)
    return feats.select("taxi_type", "fare_amount", p.alias("tip_probability"),
                        conditional.alias("conditional_tip"), expected.alias("expected_tip"))


HURDLE_ARITHMETIC_SQL = sql.TRIP_BASE + """, h AS (SELECT taxi_type, fare_amount,
  fare_amount / (fare_amount + 15.0) AS tip_probability,
  greatest(exp(ln(1 + 0.2 * fare_amount) - 0.5) - 1, 0.0) AS conditional_tip FROM features)
SELECT *, tip_probability * conditional_tip AS expected_tip FROM h"""


def fleet_month_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and test month: stand-in classification and regression metrics, to watch drift."""
    keys = ["taxi_type", "pickup_month"]
    test = _test_features(spark, data_dir).withColumns({
        "s": standin_score(),
        "predicted_class": (standin_probability() >= 0.5).cast("int"),
        "y_hat": F.when(F.col("tip_given") == 1, standin_log_tip()),
    })
    auc = metrics.exact_auc(test, keys, "tip_given", "s").select(*keys, "roc_auc")
    rest = metrics.threshold_metrics(
        test, keys, "tip_given", "predicted_class", F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("tip_given").cast("double")).alias("tip_rate"), *metrics.log_tip_errors("log_tip_amount", "y_hat"))
    return rest.join(auc, keys, "left").select(
        *keys, "rows", "tip_rate", "roc_auc", "precision_at_0_5", "recall_at_0_5", "f1_at_0_5",
        "rmse_log_tip", "mae_log_tip")


FLEET_MONTH_METRICS_SQL = sql.TRIP_BASE + f""", t AS (SELECT *, {_SCORE_SQL} AS s,
    CASE WHEN fare_amount / (fare_amount + 15.0) >= 0.5 THEN 1 ELSE 0 END AS pc,
    ln(1 + 0.2 * fare_amount) AS y_hat FROM features WHERE month_split = 'test'),
g AS (SELECT taxi_type, pickup_month, s, sum(tip_given) AS pos, sum(1 - tip_given) AS neg FROM t GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY taxi_type, pickup_month ORDER BY s
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
a AS (SELECT taxi_type, pickup_month, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
        THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc FROM r GROUP BY ALL),
c AS (SELECT taxi_type, pickup_month, count(*) AS "rows", avg(tip_given) AS tip_rate,
        count(*) FILTER (WHERE tip_given = 1 AND pc = 1) AS tp, count(*) FILTER (WHERE tip_given <> 1 AND pc = 1) AS fp,
        count(*) FILTER (WHERE tip_given = 1 AND pc = 0) AS fn,
        sqrt(avg((y_hat - log_tip_amount) ^ 2) FILTER (WHERE tip_given = 1)) AS rmse_log_tip,
        avg(abs(y_hat - log_tip_amount)) FILTER (WHERE tip_given = 1) AS mae_log_tip
      FROM t GROUP BY ALL),
p AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision_at_0_5,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall_at_0_5 FROM c)
SELECT p.taxi_type, p.pickup_month, "rows", tip_rate, roc_auc, precision_at_0_5, recall_at_0_5,
  CASE WHEN precision_at_0_5 + recall_at_0_5 > 0
    THEN 2 * precision_at_0_5 * recall_at_0_5 / (precision_at_0_5 + recall_at_0_5) ELSE 0.0 END AS f1_at_0_5,
  rmse_log_tip, mae_log_tip
FROM p JOIN a USING (taxi_type, pickup_month)"""


METRIC_NAMES = ("roc_auc", "precision_at_0_5", "recall_at_0_5", "f1_at_0_5", "rmse_log_tip", "mae_log_tip")


def metrics_json_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-fleet stand-in metrics written as one JSON document keyed by fleet, read back."""
    per_fleet = (roc_auc(spark, data_dir).select("taxi_type", "roc_auc")
                 .join(threshold_metrics(spark, data_dir).select(
                     "taxi_type", "precision_at_0_5", "recall_at_0_5", "f1_at_0_5"), "taxi_type", "full")
                 .join(regression_metrics(spark, data_dir).select("taxi_type", "rmse_log_tip", "mae_log_tip"),
                       "taxi_type", "full"))
    store = VersionedStore(spark, output_dir or f"{work_dir(spark)}/metrics")
    run_id, run_dir = store.new_run()
    path = write_json_document(per_fleet, "taxi_type", list(METRIC_NAMES), run_dir)
    store.commit(run_id)
    return read_json_document(spark, path, list(METRIC_NAMES))
