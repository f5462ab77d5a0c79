"""Writing the study's outputs and reading them back.

Every writer puts a run into a fresh folder of a ``VersionedStore`` and commits
it last, so a rerun replaces what readers see as a whole and a run that stops
half-way leaves the previous complete outputs readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import FLEETS
from farebox.modeling.hurdle import HurdleModel
from farebox.operators import summaries
from farebox.plans import models as model_jobs
from farebox.plans.requests import features_of_requests, options_table
from farebox.plans.summaries import sample_rows
from farebox.plans.tables import tables_for
from farebox.session import fresh_dir, work_dir
from farebox.sources.requests import read_requests
from farebox.sources.store import VersionedStore, write_json_document

SUMMARY_SCHEMAS = {
    "monthly_summary": "taxi_type string, pickup_month int, trips long, tip_rate double, "
                       "avg_tip_amount double, avg_fare_amount double",
    "hourly_summary": "taxi_type string, pickup_hour int, trips long, tip_rate double, avg_tip_amount double",
    "zone_summary": "taxi_type string, pickup_borough string, pickup_zone string, trips long, "
                    "tip_rate double, avg_tip_amount double",
    "zone_options": "zone string, borough string",
    "sample_rows": "pickup_hour int, pickup_weekday int, pickup_month int, trip_distance double, "
                   "fare_amount double, trip_duration_minutes double, vendor_id string, passenger_bucket string, "
                   "ratecode string, store_and_fwd_flag string, pickup_borough string, pickup_zone string, "
                   "dropoff_borough string, dropoff_zone string, taxi_type string, month_split string, "
                   "PULocationID int, DOLocationID int, tip_amount double, tip_given int, log_tip_amount double",
}

# CSV options that keep text as text: every value is quoted, so only a true
# null is written as an empty field, and leading or trailing blanks are kept.
_CSV = {"header": "true", "quoteAll": "true", "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv_table(df: DataFrame, path: str, sort_cols: list | None = None) -> int:
    """Write a small summary as one sorted CSV file with a header; returns the rows written.

    Summaries are bounded by fleets x months / hours / zones, so one file is
    small; sorting inside the single partition keeps the file in table order.
    """
    one = df.coalesce(1)
    if sort_cols:
        one = one.sortWithinPartitions(*sort_cols)
    one.write.mode("errorifexists").options(**_CSV).csv(path)
    return df.count()


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.options(**_CSV).schema(schema).csv(path)


def summary_tables(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, list]]:
    model = tables_for(spark, data_dir).model_table()
    return {
        "monthly_summary": (summaries.monthly_summary(model), ["taxi_type", "pickup_month"]),
        "hourly_summary": (summaries.hourly_summary(model), ["taxi_type", "pickup_hour"]),
        "zone_summary": (summaries.zone_summary(model), summaries.zone_order()),
        "zone_options": (summaries.zone_options(model), ["borough", "zone"]),
        "sample_rows": (sample_rows(spark, data_dir), None),
    }


def publish_summaries(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    counts = []
    for name, (df, order) in summary_tables(spark, data_dir).items():
        counts.append((name, write_csv_table(df, f"{run_dir}/{name}", order)))
    return spark.createDataFrame(counts, "name string, rows long")


def publish_summary_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the three summaries, the zone options and the preview rows as CSV folders.

    Returns one row per written table with its data row count.
    """
    store = VersionedStore(spark, output_dir or f"{work_dir(spark)}/published")
    run_id, run_dir = store.new_run()
    result = publish_summaries(spark, data_dir, run_dir).persist()
    result.count()
    store.commit(run_id)
    return result


def latest_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    run = VersionedStore(spark, output_dir).latest()
    if run is None:
        raise FileNotFoundError(f"No committed output under {output_dir}")
    return read_csv_table(spark, f"{run}/{name}", SUMMARY_SCHEMAS[name])


def summary_roundtrip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the summaries, then read the zone summary back with its declared schema."""
    out = output_dir or fresh_dir(spark, "published")
    publish_summary_tables(spark, data_dir, out)
    return latest_published(spark, out, "zone_summary")


def build_tip_artifacts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The offline build: model table, per-fleet models and metrics, summaries and profile.

    Everything lands in one run folder that is committed at the end; readers
    of the store see either the previous build or this one, never a mix.
    """
    t = tables_for(spark, data_dir)
    store = VersionedStore(spark, output_dir or f"{work_dir(spark)}/artifacts")
    run_id, run_dir = store.new_run()
    t.model_table().write.mode("errorifexists").partitionBy("taxi_type", "pickup_month").parquet(
        f"{run_dir}/model_table")
    for fleet, m in model_jobs.fleet_models(spark, data_dir).items():
        m.save(f"{run_dir}/models/{fleet}")
    metrics = model_jobs.hurdle_metrics(spark, data_dir).select(*model_jobs.EVAL_COLUMNS).persist()
    write_json_document(metrics, "taxi_type", list(model_jobs.EVAL_COLUMNS[1:]), run_dir)
    options_table(spark, data_dir).write.mode("errorifexists").parquet(f"{run_dir}/zone_options")
    publish_summaries(spark, data_dir, f"{run_dir}/summaries")
    profile = summaries.dataset_profile(t.model_rows(), t.lookup().count())
    write_csv_table(profile, f"{run_dir}/dataset_profile", ["taxi_type"])
    store.commit(run_id)
    return metrics


def score_with_stored_build(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scores the request log with the newest complete build; fits nothing and reads no trips."""
    root = output_dir or f"{work_dir(spark)}/artifacts"
    build = VersionedStore(spark, root).latest()
    if build is None:
        raise FileNotFoundError(f"No complete build under {root}: run build_tip_artifacts first")
    models = {f.name: HurdleModel.load(spark, f"{build}/models/{f.name}") for f in FLEETS}
    asked = (read_requests(spark, f"{data_dir.rstrip('/')}/tip_requests.parquet")
             .dropDuplicates(["request_id"]).where(F.col("taxi_type").isin(*models)))
    options = spark.read.parquet(f"{build}/zone_options")
    return model_jobs.score_requests_with(models, features_of_requests(asked, options))
