"""The two-stage ("hurdle") tip model, fitted per fleet with Spark MLlib.

Stage one is a boosted-tree classifier giving P(tip). Stage two is a
boosted-tree regressor of ln(1 + tip) fitted on tipped trips only. A trip's
expected tip is P(tip) * max(0, e^y - 1); there is no bias correction, so the
conditional figure is the back-transformed log prediction, not a mean.

Features: six numeric columns passed through unscaled, then one slot per
category value seen in fitting for eight text columns (values in binary
ascending order). An unseen value sets no slot: ``StringIndexer`` maps it to
one extra index and ``OneHotEncoder(dropLast=True)`` drops exactly that slot.

Early stopping uses a hashed 10% of the fit rows, chosen by what a row holds, so
it depends neither on partitioning nor on how the trips lie in files.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.config import CATEGORICAL_FEATURES, MODEL_FEATURES, NUMERIC_FEATURES, SEED, TARGET_NOTE
from farebox.functions.features import uniform_hash
from farebox.operators.metrics import hurdle_combine

CLASSIFIER = "classifier"
REGRESSOR = "regressor"
#: Rounds without a better held-out loss after which the classifier's fitting ends.
PATIENCE = 10
#: What tells one fit row from another; equal rows are interchangeable.
ROW_CONTENT = MODEL_FEATURES + ("tip_amount",)


@dataclass(frozen=True)
class BoostSettings:
    """Boosting settings. Loss, rounds, rate and seed follow the study; the tree
    shape and stopping tolerance are MLlib's closest equivalents."""

    max_iter: int = 150
    step_size: float = 0.1
    seed: int = SEED
    classifier_depth: int = 2
    regressor_depth: int = 5
    min_instances_per_node: int = 20
    max_bins: int = 64
    holdout_fraction: float = 0.1
    classifier_tol: float = 0.0002
    regressor_tol: float = 0.001
    checkpoint_interval: int = 10


def _idx(c: str) -> str:
    return f"{c}__idx"


def _vec(c: str) -> str:
    return f"{c}__vec"


def feature_stages() -> list:
    cats = list(CATEGORICAL_FEATURES)
    indexer = StringIndexer(inputCols=cats, outputCols=[_idx(c) for c in cats],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[_idx(c) for c in cats], outputCols=[_vec(c) for c in cats], dropLast=True)
    assembler = VectorAssembler(inputCols=list(NUMERIC_FEATURES) + [_vec(c) for c in cats],
                                outputCol="features", handleInvalid="keep")
    return [indexer, encoder, assembler]


def with_holdout(rows: DataFrame, settings: BoostSettings) -> DataFrame:
    u = uniform_hash(*[F.col(c) for c in ROW_CONTENT], seed=settings.seed + 1)
    return rows.withColumn("is_holdout", u < settings.holdout_fraction)


def in_fit_order(rows: DataFrame, n_rows: int) -> DataFrame:
    """The rows in an order and in partitions that only depend on what they hold.

    The booster samples its split points partition by partition, so the same rows give
    the same trees only if they always lie alike. Their number follows from the rows alone,
    whatever the cluster: few for small fits, whose rounds are too short to be shared out
    further, and about 250,000 rows in one at most, because a fit keeps some 2 KB of each row.
    """
    partitions = max(4, min(16, n_rows // 20_000), n_rows // 250_000)
    return rows.repartition(partitions, *ROW_CONTENT).sortWithinPartitions(*ROW_CONTENT)


def estimator(stage: str, settings: BoostSettings, spark: SparkSession):
    """The stage's booster. It stops on its own on held-out rows.

    Whether a trip is tipped depends on many things a little, which many shallow trees learn
    best; the size of a tip takes deeper ones.
    """
    common = dict(
        featuresCol="features", maxIter=settings.max_iter, stepSize=settings.step_size, seed=settings.seed,
        minInstancesPerNode=settings.min_instances_per_node, maxBins=settings.max_bins, subsamplingRate=1.0,
        featureSubsetStrategy="all", maxDepth=settings.classifier_depth if stage == CLASSIFIER else settings.regressor_depth,
        validationIndicatorCol="is_holdout",
        validationTol=settings.classifier_tol if stage == CLASSIFIER else settings.regressor_tol,
    )
    if spark.sparkContext.getCheckpointDir():
        common["checkpointInterval"] = settings.checkpoint_interval
    if stage == CLASSIFIER:
        return GBTClassifier(labelCol="tip_given", lossType="logistic", **common)
    return GBTRegressor(labelCol="log_tip_amount", lossType="squared", predictionCol="predicted_log_tip", **common)


def rounds_with_patience(losses: list[float], patience: int = PATIENCE) -> tuple[int, int]:
    """(rounds fitted, best round), both from 1, if fitting ends ``patience`` rounds after the lowest loss so far."""
    best = 0
    for k, loss in enumerate(losses):
        if loss < losses[best]:
            best = k
        if k - best == patience:
            return k + 1, best + 1
    return len(losses), best + 1


def stage_rows(model_rows: DataFrame, stage: str) -> DataFrame:
    """Fit rows of a stage: months 1-10; the regressor only sees tipped trips."""
    fit = model_rows.where(F.col("month_split").isin("train", "valid"))
    if stage == REGRESSOR:
        fit = fit.where(F.col("tip_given") == 1)
    return fit


def fit_stage(model_rows: DataFrame, stage: str, settings: BoostSettings = BoostSettings()) -> PipelineModel:
    """Fit one stage on one fleet's model rows."""
    spark = model_rows.sparkSession
    rows = with_holdout(stage_rows(model_rows, stage), settings)
    found = rows.agg(F.countDistinct("tip_given").alias("labels"), F.count("*").alias("rows")).first()
    if stage == CLASSIFIER and found["labels"] < 2:
        raise ValueError("The classifier's fit set is empty or has a single class")
    if found["rows"] == 0:
        raise ValueError("The regressor's fit set has no tipped trips")
    ordered = in_fit_order(rows, found["rows"]).persist(StorageLevel.MEMORY_AND_DISK)  # the booster reads it several times
    try:
        layout = Pipeline(stages=feature_stages()).fit(ordered)
        trees = estimator(stage, settings, spark).fit(layout.transform(ordered))
    finally:
        ordered.unpersist()
    return PipelineModel(stages=[*layout.stages, trees])


@dataclass
class HurdleModel:
    taxi_type: str
    classifier: PipelineModel
    regressor: PipelineModel

    def score(self, rows: DataFrame) -> DataFrame:
        """Add tip_probability, predicted_class, predicted_log_tip, conditional_tip, expected_tip."""
        keep = rows.columns
        p = self.classifier.transform(rows).select(
            *keep, vector_to_array("probability")[1].alias("tip_probability"))
        y = self.regressor.transform(p).select(*keep, "tip_probability", "predicted_log_tip")
        conditional, expected = hurdle_combine(F.col("tip_probability"), F.col("predicted_log_tip"))
        return y.select(
            *keep, "tip_probability",
            (F.col("tip_probability") >= 0.5).cast("int").alias("predicted_class"),
            "predicted_log_tip", conditional.alias("conditional_tip"), expected.alias("expected_tip"))

    def save(self, path: str) -> None:
        """Both pipelines and a metadata document (fleet, feature lists, target note)."""
        spark = SparkSession.getActiveSession()
        self.classifier.write().save(f"{path}/classifier")
        self.regressor.write().save(f"{path}/regressor")
        meta = {
            "taxi_type": self.taxi_type, "features": list(MODEL_FEATURES),
            "numeric_features": list(NUMERIC_FEATURES), "categorical_features": list(CATEGORICAL_FEATURES),
            "target_note": TARGET_NOTE,
        }
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{path}/metadata")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "HurdleModel":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
        return HurdleModel(meta["taxi_type"], PipelineModel.load(f"{path}/classifier"),
                           PipelineModel.load(f"{path}/regressor"))

    @staticmethod
    def metadata(spark: SparkSession, path: str) -> dict:
        return json.loads(spark.read.text(f"{path}/metadata").first()["value"])


def fit_hurdle(model_rows: DataFrame, taxi_type: str, settings: BoostSettings = BoostSettings()) -> HurdleModel:
    """Both stages on one fleet's rows. Neither needs the other, so they are fitted at the same time."""
    rows = model_rows.where(F.col("taxi_type") == taxi_type)
    fit = inheritable_thread_target(model_rows.sparkSession)(lambda stage: fit_stage(rows, stage, settings))
    with ThreadPoolExecutor(2) as pool:
        return HurdleModel(taxi_type, *pool.map(fit, (CLASSIFIER, REGRESSOR)))


def feature_slots(model_rows: DataFrame) -> DataFrame:
    """Every slot of the fleets' feature vectors: taxi_type, stage, feature, value, position.

    The layout follows from the fit rows alone, so nothing is fitted: numeric columns come
    first (without a value), then each category's values in binary ascending order.
    """
    fit = stage_rows(model_rows, CLASSIFIER)
    pairs = F.array(*[F.struct(F.lit(k).alias("at"), F.lit(c).alias("feature"), F.col(c).alias("value"))
                      for k, c in enumerate(CATEGORICAL_FEATURES)])
    seen = (fit.select("taxi_type", "tip_given", F.inline(pairs)).groupBy("taxi_type", "at", "feature", "value")
            .agg(F.max("tip_given").alias("tipped")))
    stages = F.when(F.col("tipped") == 1, F.array(F.lit(CLASSIFIER), F.lit(REGRESSOR))).otherwise(F.array(F.lit(CLASSIFIER)))
    categories = seen.where(F.col("value").isNotNull()).select("taxi_type", F.explode(stages).alias("stage"), "at", "feature", "value")
    numbers = F.array(*[F.struct(F.lit(k - len(NUMERIC_FEATURES)).alias("at"), F.lit(c).alias("feature"), F.lit(None).cast("string").alias("value"))
                        for k, c in enumerate(NUMERIC_FEATURES)])
    slots = categories.unionByName(categories.select("taxi_type", "stage").distinct().select("taxi_type", "stage", F.inline(numbers)))
    place = F.row_number().over(Window.partitionBy("taxi_type", "stage").orderBy("at", "value")) - 1
    return slots.select("taxi_type", "stage", "feature", "value", place.cast("int").alias("position"))


def feature_layout(model: PipelineModel) -> list[tuple[str, str | None, int]]:
    """(feature, value, position) of every slot of a fitted stage's feature vector.

    The labels come from the fitted indexer, bounded by the number of distinct
    category values; numeric features have no value.
    """
    indexer = model.stages[0]
    out: list[tuple[str, str | None, int]] = [(c, None, i) for i, c in enumerate(NUMERIC_FEATURES)]
    pos = len(NUMERIC_FEATURES)
    for c, labels in zip(CATEGORICAL_FEATURES, indexer.labelsArray):
        for v in labels:
            out.append((c, v, pos))
            pos += 1
    return out


def boosting_curve(model: PipelineModel, holdout: DataFrame) -> list[float]:
    """Held-out loss after each boosting round of a fitted stage."""
    prepared = PipelineModel(stages=model.stages[:-1]).transform(holdout)
    trees = model.stages[-1]
    if isinstance(trees, GBTRegressionModel):
        return list(trees.evaluateEachIteration(prepared, "squared"))
    return list(trees.evaluateEachIteration(prepared))
