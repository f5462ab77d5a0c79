"""Model jobs: feature layout, the two stages per fleet, evaluation and scoring.

Fitted models are kept with the folder's tables, so the several jobs that score
with the same fleet models fit them once, and new trip files bring new models.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types

from farebox import config
from farebox.functions.features import rint_round
from farebox.modeling import hurdle, ranges, tuning
from farebox.operators import enrich, metrics, subgroups
from farebox.plans import sql
from farebox.plans.evaluation import METRIC_NAMES
from farebox.plans.requests import features_of_requests, options_table
from farebox.plans.tables import tables_for
from farebox.session import fresh_dir, written
from farebox.sources.store import read_json_document, write_json_document

T = TypeVar("T")


def fleet_models(spark: SparkSession, data_dir: str,
                 settings: hurdle.BoostSettings = hurdle.BoostSettings()) -> dict[str, hurdle.HurdleModel]:
    """One independent two-stage model per fleet, fitted on the model table's fit rows."""
    t = tables_for(spark, data_dir)
    rows = t.model_rows()

    def fit(fleet: str) -> hurdle.HurdleModel:
        if (fleet, settings) not in t.models:
            t.models[fleet, settings] = hurdle.fit_hurdle(rows, fleet, settings)
        return t.models[fleet, settings]

    return dict(zip((f.name for f in config.FLEETS), _each_fleet(spark, fit)))


def _each_fleet(spark: SparkSession, job: Callable[[str], T]) -> list[T]:
    """Runs a job for all fleets at once: a round of boosting is too short to keep a cluster busy."""
    with ThreadPoolExecutor(len(config.FLEETS)) as pool:
        return list(pool.map(inheritable_thread_target(spark)(job), [f.name for f in config.FLEETS]))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _test_rows(spark: SparkSession, data_dir: str, fleet: str) -> DataFrame:
    rows = tables_for(spark, data_dir).model_rows()
    return rows.where((F.col("taxi_type") == fleet) & (F.col("month_split") == "test"))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and stage: every feature slot with its category value and position."""
    return hurdle.feature_slots(tables_for(spark, data_dir).model_rows())


ENCODE_FEATURES_SQL = sql.MODEL_BASE + f""", {sql.SEEN_VALUES},
numbers AS (SELECT * FROM (SELECT DISTINCT taxi_type, stage FROM seen), (SELECT unnest({list(config.NUMERIC_FEATURES)}) AS feature,
              generate_subscripts({list(config.NUMERIC_FEATURES)}, 1) - 1 AS position))
SELECT taxi_type, stage, feature, NULL AS value, position FROM numbers UNION ALL
SELECT taxi_type, stage, feature, value,
  row_number() OVER (PARTITION BY taxi_type, stage ORDER BY k, value) + {len(config.NUMERIC_FEATURES) - 1} FROM seen"""


def scored_test_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip of the test months, unsampled, with its fleet's scores.

    Written once for the folder's tables; all reports on model quality read it.
    """
    t = tables_for(spark, data_dir)
    if t.scored is None:
        rows = enrich.zone_enrich(t.test_features(), t.lookup())
        parts = [m.score(rows.where(F.col("taxi_type") == fleet)) for fleet, m in fleet_models(spark, data_dir).items()]
        t.scored = written(_union(parts), "scored-trips")
    return t.scored


def evaluate_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fleet's model quality on test trips by hour, weekday and every category, to find where it fails."""
    return subgroups.subgroup_quality(scored_test_trips(spark, data_dir), ("pickup_hour", "pickup_weekday", *config.CATEGORICAL_FEATURES))


def tip_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted tip probabilities of test trips against how often such trips were tipped."""
    return subgroups.calibration_bands(scored_test_trips(spark, data_dir))


def tune_tip_classifier(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each fleet's classifier with rounds and threshold chosen on October, tested against a threshold of 0.5.

    Fitted on all training trips, unsampled. The chosen models are saved with their thresholds.
    """
    out = output_dir or fresh_dir(spark, "tuned")
    t = tables_for(spark, data_dir)

    def tune(fleet: str) -> tuple[tuning.TunedClassifier, tuple]:
        rows = written(t.enriched().where(F.col("taxi_type") == fleet), "fleet-trips")
        tuned = tuning.tune_classifier(rows, fleet)
        return tuned, tuning.threshold_report(tuned, rows.where("month_split = 'test'"))

    report = []
    for tuned, tested in _each_fleet(spark, tune):
        tuned.save(f"{out}/{tuned.taxi_type}")
        report.append((tuned.taxi_type, tuned.rounds, tuned.best_round, tuned.threshold, *tested))
    return spark.createDataFrame(report, "taxi_type string, rounds int, best_round int, threshold double, test_rows long, "
                                         "balanced_accuracy double, balanced_accuracy_at_0_5 double")


def predict_tip_ranges(spark: SparkSession, data_dir: str, outside: float = 0.1) -> DataFrame:
    """The range that each tipped test trip's tip most likely falls in: one in ten below it, one in ten above."""
    t = tables_for(spark, data_dir)

    def predict(fleet: str) -> DataFrame:
        rows = written(t.enriched().where((F.col("taxi_type") == fleet) & (F.col("tip_given") == 1)), "tipped-trips")
        return ranges.fit_ranges(rows, outside).add_to(rows.where("month_split = 'test'"))

    parts = _each_fleet(spark, predict)
    return _union(parts).select("taxi_type", "pickup_month", "fare_amount", "tip_amount", "tip_low", "tip_high")


def tip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one per fleet, scored on the test months: probability and class of a tip."""
    models = fleet_models(spark, data_dir)
    frames = []
    for fleet, m in models.items():
        s = m.classifier.transform(_test_rows(spark, data_dir, fleet))
        p = hurdle.vector_to_array("probability")[1]
        frames.append(s.select("taxi_type", "pickup_month", "tip_given", p.alias("tip_probability"),
                               (p >= config.PROBABILITY_THRESHOLD).cast("int").alias("predicted_class")))
    return _union(frames)


def tip_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two per fleet, scored on tipped test trips: log(1 + tip) and its prediction."""
    models = fleet_models(spark, data_dir)
    frames = []
    for fleet, m in models.items():
        tipped = _test_rows(spark, data_dir, fleet).where(F.col("tip_given") == 1)
        frames.append(m.regressor.transform(tipped).select(
            "taxi_type", "pickup_month", "log_tip_amount", "predicted_log_tip"))
    return _union(frames)


def score_test_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test-month model row scored with its fleet's two models."""
    models = fleet_models(spark, data_dir)
    frames = [m.score(_test_rows(spark, data_dir, fleet)).select(
        "taxi_type", "pickup_month", "tip_amount", "tip_probability", "conditional_tip", "expected_tip")
        for fleet, m in models.items()]
    return _union(frames)


def hurdle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine test metrics per fleet from one scoring pass of each fleet's models."""
    models = fleet_models(spark, data_dir)
    rows = tables_for(spark, data_dir).model_rows()
    split = rows.groupBy("taxi_type").agg(
        F.count(F.when(F.col("month_split").isin("train", "valid"), 1)).alias("samples_train_valid"),
        F.count(F.when(F.col("month_split") == "test", 1)).alias("samples_test"),
        F.avg(F.when(F.col("month_split") == "test", F.col("tip_given").cast("double"))).alias("tip_rate_test"))
    scored = written(_union([m.score(_test_rows(spark, data_dir, fleet)).select(
        "taxi_type", "tip_given", "tip_probability", "predicted_class", "log_tip_amount", "predicted_log_tip")
        for fleet, m in models.items()]), "scored-sample")
    auc = metrics.exact_auc(scored, ["taxi_type"], "tip_given", "tip_probability").select("taxi_type", "roc_auc")
    thr = metrics.threshold_metrics(scored, ["taxi_type"], "tip_given", "predicted_class").select(
        "taxi_type", "precision_at_0_5", "recall_at_0_5", "f1_at_0_5")
    reg = metrics.regression_metrics(scored.where(F.col("tip_given") == 1), ["taxi_type"], "log_tip_amount",
                                      "predicted_log_tip").select("taxi_type", "rmse_log_tip", "mae_log_tip")
    return split.join(auc, "taxi_type", "left").join(thr, "taxi_type", "left").join(reg, "taxi_type", "left")


EVAL_COLUMNS = ("taxi_type", "samples_train_valid", "samples_test", "tip_rate_test") + METRIC_NAMES


def evaluate_hurdle_models(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit both stages per fleet, save each fleet's pair, write the metrics JSON, return the metrics."""
    out = output_dir or fresh_dir(spark, "evaluation")
    for fleet, m in fleet_models(spark, data_dir).items():
        m.save(f"{out}/models/{fleet}")
    result = hurdle_metrics(spark, data_dir).select(*EVAL_COLUMNS).persist()
    write_json_document(result, "taxi_type", list(EVAL_COLUMNS[1:]), out)
    return result


def _scorable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_for(spark, data_dir)
    reqs = t.requests().dropDuplicates(["request_id"]).where(F.col("taxi_type").isin("yellow", "green"))
    return features_of_requests(reqs, options_table(spark, data_dir))


def score_requests_with(models: dict[str, hurdle.HurdleModel], feats: DataFrame) -> DataFrame:
    frames = [m.score(feats.where(F.col("taxi_type") == fleet)).select(
        "request_id", "taxi_type", "tip_probability", "conditional_tip", "expected_tip")
        for fleet, m in models.items()]
    return _union(frames)


def score_tip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request of a known fleet scored with that fleet's two-stage model."""
    return score_requests_with(fleet_models(spark, data_dir), _scorable_requests(spark, data_dir))


def prediction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three labelled, rounded figures per scored request."""
    s = score_tip_requests(spark, data_dir)
    pairs = F.array(
        F.struct(F.lit("Tip probability").alias("metric"), rint_round("tip_probability", 4).alias("value")),
        F.struct(F.lit("Conditional tip amount").alias("metric"), rint_round("conditional_tip", 2).alias("value")),
        F.struct(F.lit("Expected tip amount").alias("metric"), rint_round("expected_tip", 2).alias("value")),
    )
    return s.select("request_id", F.inline(pairs))


def model_roundtrip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save both fleets' model pairs, reload them without refitting, and score requests with both."""
    out = output_dir or fresh_dir(spark, "models")
    models = fleet_models(spark, data_dir)
    reloaded = {}
    for fleet, m in models.items():
        m.save(f"{out}/{fleet}")
        reloaded[fleet] = hurdle.HurdleModel.load(spark, f"{out}/{fleet}")
        meta = hurdle.HurdleModel.metadata(spark, f"{out}/{fleet}")
        if meta["taxi_type"] != fleet or meta["features"] != list(config.MODEL_FEATURES):
            raise RuntimeError(f"Reloaded bundle for {fleet} does not describe its fleet and features")
    feats = _scorable_requests(spark, data_dir)
    before = score_requests_with(models, feats).select(
        "request_id", F.col("tip_probability").alias("tip_probability_before"),
        F.col("expected_tip").alias("expected_tip_before"))
    after = score_requests_with(reloaded, feats).select(
        "request_id", F.col("tip_probability").alias("tip_probability_after"),
        F.col("expected_tip").alias("expected_tip_after"))
    return before.join(after, "request_id").select(
        "request_id", "tip_probability_before", "tip_probability_after", "expected_tip_before", "expected_tip_after")


def what_if_zone_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected tip for every pickup zone option and hour, other inputs at the form defaults.

    The grid is generated from the zone options (bounded by the zone lookup)
    with ``explode`` over hours and fleets, not a cross join.
    """
    d = config.FORM_DEFAULTS
    options = options_table(spark, data_dir).select(F.col("zone").alias("pickup_zone")).distinct()
    grid = options.select(
        F.explode(F.array(*[F.lit(f.name) for f in config.FLEETS])).alias("taxi_type"), "pickup_zone",
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"))
    requests = grid.select(
        F.monotonically_increasing_id().alias("request_id"), "taxi_type", "pickup_zone",
        F.lit(d["dropoff_zone"]).alias("dropoff_zone"), "pickup_hour",
        F.lit(d["pickup_weekday"]).alias("pickup_weekday"), F.lit(d["pickup_month"]).alias("pickup_month"),
        F.lit(d["trip_distance"]).alias("trip_distance"), F.lit(d["fare_amount"]).alias("fare_amount"),
        F.lit(d["trip_duration_minutes"]).alias("trip_duration_minutes"),
        F.lit(d["vendor_id"]).alias("vendor_id"), F.lit(d["passenger_bucket"]).alias("passenger_bucket"),
        F.lit(d["ratecode"]).alias("ratecode"), F.lit(d["store_and_fwd_flag"]).alias("store_and_fwd_flag"))
    feats = features_of_requests(requests, options_table(spark, data_dir))
    models = fleet_models(spark, data_dir)
    frames = [m.score(feats.where(F.col("taxi_type") == fleet)).select(
        "taxi_type", "pickup_zone", "pickup_hour", "tip_probability", "conditional_tip", "expected_tip")
        for fleet, m in models.items()]
    return _union(frames)


def boosting_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out loss after each boosting round, per fleet and stage, and the round kept.

    The held-out rows are the same hashed share of the fit rows that early
    stopping watched; ``stopped_at`` is the number of trees the model kept.
    """
    models = fleet_models(spark, data_dir)
    settings = hurdle.BoostSettings()
    rows = tables_for(spark, data_dir).model_rows()
    out = []
    for fleet, m in models.items():
        fleet_rows = rows.where(F.col("taxi_type") == fleet)
        for stage, pm in ((hurdle.CLASSIFIER, m.classifier), (hurdle.REGRESSOR, m.regressor)):
            held = hurdle.with_holdout(hurdle.stage_rows(fleet_rows, stage), settings).where("is_holdout")
            losses = hurdle.boosting_curve(pm, held)
            kept = pm.stages[-1].getNumTrees
            out.extend((fleet, stage, i + 1, float(v), kept) for i, v in enumerate(losses))
    schema = types.StructType([
        types.StructField("taxi_type", types.StringType()), types.StructField("stage", types.StringType()),
        types.StructField("round", types.IntegerType()), types.StructField("holdout_loss", types.DoubleType()),
        types.StructField("stopped_at", types.IntegerType()),
    ])
    return spark.createDataFrame(out, schema)


def metrics_document(spark: SparkSession, path: str) -> DataFrame:
    return read_json_document(spark, path, list(METRIC_NAMES))
