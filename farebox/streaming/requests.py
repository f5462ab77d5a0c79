"""Scoring tip requests as they arrive, once per request id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.modeling.hurdle import HurdleModel
from farebox.plans.models import fleet_models
from farebox.plans.requests import features_of_requests, options_table
from farebox.session import fresh_dir
from farebox.sources.requests import REQUEST_SCHEMA
from farebox.streaming.trips import stream_path

SCORE_COLUMNS = ("request_id", "taxi_type", "tip_probability", "conditional_tip", "expected_tip")


def score_request_stream(spark: SparkSession, source: str, models: dict[str, HurdleModel], options: DataFrame,
                         out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Append one score row per new request id to a Parquet table, exactly once.

    ``dropDuplicates`` on the request id keeps every id seen in the stream's
    state store (no watermark: a resubmission days later must still be
    dropped), and the file sink's commit log makes the appended output
    exactly-once across restarts.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fresh = reader.parquet(stream_path(source)).dropDuplicates(["request_id"]).where(F.col("taxi_type").isin(*models))
    feats = features_of_requests(fresh, options)
    scored = None
    for fleet, m in models.items():
        part = m.score(feats.where(F.col("taxi_type") == fleet)).select(*SCORE_COLUMNS)
        scored = part if scored is None else scored.unionByName(part)
    q = (scored.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out_dir}/checkpoint").option("path", f"{out_dir}/scores")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return spark.read.parquet(f"{out_dir}/scores")


def streaming_request_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the request log read as a stream with the fleets' fitted models."""
    source = f"{data_dir.rstrip('/')}/tip_requests.parquet"
    return score_request_stream(spark, source, fleet_models(spark, data_dir), options_table(spark, data_dir),
                                out_dir or fresh_dir(spark, "stream-requests"))
