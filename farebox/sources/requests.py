"""Reader for the log of tip-prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("taxi_type", T.StringType(), True),
    T.StructField("pickup_zone", T.StringType(), True),
    T.StructField("dropoff_zone", T.StringType(), True),
    T.StructField("pickup_hour", T.IntegerType(), True),
    T.StructField("pickup_weekday", T.IntegerType(), True),
    T.StructField("pickup_month", T.IntegerType(), True),
    T.StructField("trip_distance", T.DoubleType(), True),
    T.StructField("fare_amount", T.DoubleType(), True),
    T.StructField("trip_duration_minutes", T.DoubleType(), True),
    T.StructField("vendor_id", T.StringType(), True),
    T.StructField("passenger_bucket", T.StringType(), True),
    T.StructField("ratecode", T.StringType(), True),
    T.StructField("store_and_fwd_flag", T.StringType(), True),
])


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)
