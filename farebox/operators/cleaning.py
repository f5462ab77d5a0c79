"""Cleaning rules, derived features and the data-quality views of raw trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.config import MAX_DURATION_MINUTES
from farebox.functions import features as fx
from farebox.session import checked_broadcast, written
from farebox.sources.trips import ID_COLUMNS

CLEAN_COLUMNS = (
    "taxi_type", "source_file", "pickup_month", "pickup_datetime", "dropoff_datetime",
    "VendorID", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
    "PULocationID", "DOLocationID", "payment_type", "fare_amount", "tip_amount",
)

FEATURE_COLUMNS = (
    "taxi_type", "source_file", "pickup_month", "pickup_hour", "pickup_weekday",
    "trip_distance", "fare_amount", "trip_duration_minutes", "vendor_id",
    "passenger_bucket", "ratecode", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "tip_amount", "tip_given", "log_tip_amount", "month_split",
)


# Each rule is true when a standardised trip breaks it. A null or NaN value
# breaks its rule (NaN was turned into null at the scan).
def non_card() -> Column:
    return F.coalesce(F.col("payment_type") != 1, F.lit(True))


def bad_fare() -> Column:
    return F.coalesce(F.col("fare_amount") <= 0, F.lit(True))


def bad_distance() -> Column:
    return F.coalesce(F.col("trip_distance") <= 0, F.lit(True))


def bad_duration() -> Column:
    return F.coalesce(F.col("dropoff_datetime") <= F.col("pickup_datetime"), F.lit(True))


def is_clean() -> Column:
    return ~(non_card() | bad_fare() | bad_distance() | bad_duration())


def long_trip(limit: float = MAX_DURATION_MINUTES) -> Column:
    return F.coalesce(fx.duration_minutes() > limit, F.lit(False))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Card trips with a positive fare, distance and duration; repeats stay repeated.

    When ``trips`` came from ``scan_trips(clean_only=True)`` the same rule already
    ran inside the Parquet scan; applying it again is free and keeps this
    operator correct on any standardised input.
    """
    return trips.where(is_clean())


def quarantine(trips: DataFrame) -> DataFrame:
    """Rows that fail cleaning, each with the first rule it breaks."""
    reason = (
        F.when(non_card(), "payment")
        .when(bad_fare(), "fare")
        .when(bad_distance(), "distance")
        .when(bad_duration(), "duration")
    )
    return (
        trips.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "taxi_type", "source_file", "reason", "pickup_datetime", "dropoff_datetime",
            "payment_type", "fare_amount", "trip_distance", "PULocationID", "DOLocationID",
        )
    )


def trip_features(clean: DataFrame, keep_ids: bool = True) -> DataFrame:
    """Time parts, category codes, labels and the split name for every clean trip."""
    cols = [
        "taxi_type", "source_file", "pickup_month",
        fx.pickup_hour().alias("pickup_hour"),
        fx.pickup_weekday().alias("pickup_weekday"),
        "trip_distance", "fare_amount",
        fx.capped_duration().alias("trip_duration_minutes"),
        fx.vendor_code().alias("vendor_id"),
        fx.passenger_bucket().alias("passenger_bucket"),
        fx.ratecode().alias("ratecode"),
        fx.store_flag().alias("store_and_fwd_flag"),
        "PULocationID", "DOLocationID", "tip_amount",
        fx.tip_given().alias("tip_given"),
        fx.log_tip().alias("log_tip_amount"),
        fx.month_split().alias("month_split"),
    ]
    if keep_ids and all(c in clean.columns for c in ID_COLUMNS):
        cols.extend(ID_COLUMNS)
    return clean.select(*cols)


def quality_counts(trips_with_zones: DataFrame) -> DataFrame:
    """Per delivery file: raw rows and rows breaking each rule, counted on its own.

    ``trips_with_zones`` is the standardised trip table with two booleans,
    ``pu_known`` and ``do_known``, telling whether each location id has a zone
    name in the cleaned lookup.
    """
    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    return trips_with_zones.groupBy("taxi_type", "source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        count_if(non_card()).alias("non_card"),
        count_if(bad_fare()).alias("bad_fare"),
        count_if(bad_distance()).alias("bad_distance"),
        count_if(bad_duration()).alias("bad_duration"),
        count_if(long_trip()).alias("long_trip"),
        count_if(~F.col("pu_known")).alias("unknown_pickup"),
        count_if(~F.col("do_known")).alias("unknown_dropoff"),
        count_if(is_clean()).alias("clean_rows"),
    )


def duplicate_rows(raw: DataFrame, taxi_type: str) -> DataFrame:
    """Per delivery file: distinct rows occurring more than once, and the extra copies.

    Rows are first counted by their hash alone, which takes a few bytes a row. Only
    rows whose hash repeats are compared in full: grouping on every column treats null
    as equal to null and NaN as equal to NaN. Both aggregations collapse copies inside
    each map task before the shuffle, so even a group of copies holding a third of the
    table moves as one row per task.
    """
    cols = [c for c in raw.columns if c not in ID_COLUMNS]
    hashed = raw.select(*cols, F.xxhash64(*cols).alias("_hash"))
    repeated = written(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated-rows")
    groups = (hashed.join(checked_broadcast(repeated), "_hash", "left_semi")
              .groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")))
    return (
        groups.where(F.col("occurrences") > 1)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.col("occurrences") - 1).cast("long").alias("extra_copies"),
        )
        .select(F.lit(taxi_type).alias("taxi_type"), "source_file", "distinct_rows", "extra_copies")
    )


def late_trips(trips: DataFrame) -> DataFrame:
    """Per file: pickups before or after the calendar month named in the file name."""
    year = F.regexp_extract("source_file", r"(\d{4})-(\d{2})\.parquet$", 1).try_cast("int")
    month = F.regexp_extract("source_file", r"(\d{4})-(\d{2})\.parquet$", 2).try_cast("int")
    month = F.when(month.between(1, 12), month)
    start = F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.add_months(start, 1).cast("timestamp_ntz")
    pu = F.col("pickup_datetime")
    flagged = trips.select(
        "taxi_type", "source_file", "pickup_datetime",
        F.when(pu < start, 1).otherwise(0).alias("early"),
        F.when(pu >= end, 1).otherwise(0).alias("late"),
    ).where(F.col("pickup_datetime").isNotNull() & ((F.col("early") == 1) | (F.col("late") == 1)))
    return flagged.groupBy("taxi_type", "source_file").agg(
        F.sum("early").cast("long").alias("early_rows"),
        F.sum("late").cast("long").alias("late_rows"),
        F.min("pickup_datetime").alias("oldest_pickup"),
    )
