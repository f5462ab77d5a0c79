"""Structured Streaming jobs over arriving trip files.

Trip files are read with ``readStream`` and each fleet's declared schema. The
stream's checkpoint records which files were taken, so a restart never reads a
file twice. Aggregations keep their state in the checkpoint too; each
micro-batch writes its complete result through a ``BatchStore``, which skips a
batch id that is already committed, so a replayed batch is never counted
twice. Readers take the newest committed snapshot.

No watermark is set: the results must count every row however late it comes
(trips from years before the rest), and the state these jobs keep is small
and bounded by delivery files, hours or zones, not by trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from farebox.config import FLEETS
from farebox.operators import cleaning
from farebox.session import checked_broadcast, fresh_dir
from farebox.sources import trips as trip_source
from farebox.sources.store import BatchStore
from farebox.sources.zones import read_zone_lookup


def stream_path(path: str) -> str:
    """A path a file stream source accepts: folders and patterns as given; a single
    file as a pattern that matches exactly that file."""
    if any(ch in path for ch in "*?[{") or not path.rstrip("/").endswith(".parquet"):
        return path
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def stream_trips(spark: SparkSession, paths: dict[str, str], files_per_batch: int | None = None) -> DataFrame:
    """Both fleets' arriving trips as one standardised stream (file, folder or glob per fleet)."""
    frames = []
    for fleet in FLEETS:
        if fleet.name not in paths:
            continue
        reader = spark.readStream.schema(trip_source.RAW_SCHEMAS[fleet.name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        raw = reader.parquet(stream_path(paths[fleet.name]))
        named = raw.withColumn("source_file", F.coalesce("source_file", "_metadata.file_name"))
        frames.append(trip_source.standardize(named, fleet, keep_ids=False))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_available(stream: DataFrame, checkpoint: str, handle_batch, output_mode: str = "complete") -> None:
    """Process everything that has arrived, then stop (``availableNow``)."""
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(handle_batch).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _snapshot_handler(store: BatchStore, finish):
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write(batch_id, {"result": finish(batch)})
    return handle


# --- monthly summary ---------------------------------------------------------------

PER_FILE_SCHEMA = T.StructType([
    T.StructField("taxi_type", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("trips", T.LongType()), T.StructField("tipped", T.LongType()),
    T.StructField("tip_sum", T.DoubleType()), T.StructField("tip_n", T.LongType()),
    T.StructField("fare_sum", T.DoubleType()), T.StructField("fare_n", T.LongType()),
])

MONTHLY_SCHEMA = T.StructType([
    T.StructField("taxi_type", T.StringType()), T.StructField("pickup_month", T.IntegerType()),
    T.StructField("trips", T.LongType()), T.StructField("tip_rate", T.DoubleType()),
    T.StructField("avg_tip_amount", T.DoubleType()), T.StructField("avg_fare_amount", T.DoubleType()),
])


def per_file_partials() -> list:
    """Mergeable per-file sums; every raw file appears, so it takes its month slot."""
    clean = cleaning.is_clean()
    tip_given = F.when(clean & (F.col("tip_amount") > 0), 1).otherwise(0)
    return [
        F.count(F.when(clean, 1)).alias("trips"),
        F.sum(tip_given).cast("long").alias("tipped"),
        F.sum(F.when(clean, F.col("tip_amount"))).alias("tip_sum"),
        F.count(F.when(clean, F.col("tip_amount"))).alias("tip_n"),
        F.sum(F.when(clean, F.col("fare_amount"))).alias("fare_sum"),
        F.count(F.when(clean, F.col("fare_amount"))).alias("fare_n"),
    ]


def months_from_files(per_file: DataFrame) -> DataFrame:
    """Fleet-by-month summary from per-file sums, months being file positions by name."""
    w = Window.partitionBy("taxi_type").orderBy("source_file")
    ranked = per_file.withColumn("pickup_month", F.dense_rank().over(w).cast("int"))
    agg = ranked.groupBy("taxi_type", "pickup_month").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("tipped").alias("tipped"),
        F.sum("tip_sum").alias("tip_sum"), F.sum("tip_n").alias("tip_n"),
        F.sum("fare_sum").alias("fare_sum"), F.sum("fare_n").alias("fare_n"))
    return agg.where(F.col("trips") > 0).select(
        "taxi_type", "pickup_month", "trips",
        (F.col("tipped") / F.col("trips")).alias("tip_rate"),
        F.when(F.col("tip_n") > 0, F.col("tip_sum") / F.col("tip_n")).alias("avg_tip_amount"),
        F.when(F.col("fare_n") > 0, F.col("fare_sum") / F.col("fare_n")).alias("avg_fare_amount"))


def monthly_summary_stream(spark: SparkSession, paths: dict[str, str], out_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keep the fleet-by-month summary current as trip files arrive; returns the latest result.

    The state is one row per delivery file. A file's month is its position
    among the fleet's file names, which is only final once all files are in,
    so each batch ranks the file names of the complete state.
    """
    per_file = stream_trips(spark, paths, files_per_batch).groupBy("taxi_type", "source_file").agg(
        *per_file_partials())
    store = BatchStore(spark, f"{out_dir}/snapshots")
    run_available(per_file, f"{out_dir}/checkpoint", _snapshot_handler(store, months_from_files))
    return store.read_latest("result", MONTHLY_SCHEMA)


def streaming_monthly_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fleet-by-month tipping summary maintained from the trip tables read as streams."""
    paths = {f.name: f"{data_dir.rstrip('/')}/{f.table}.parquet" for f in FLEETS}
    return monthly_summary_stream(spark, paths, out_dir or fresh_dir(spark, "stream-monthly"))


# --- hour windows ----------------------------------------------------------------

HOUR_SCHEMA = T.StructType([
    T.StructField("taxi_type", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("trips", T.LongType()), T.StructField("tip_rate", T.DoubleType()),
    T.StructField("avg_tip_amount", T.DoubleType()),
])


def wall_clock_hour(time: Column) -> Column:
    """The hour of a local time, without passing through any time zone."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))


def hour_windows_stream(spark: SparkSession, paths: dict[str, str], out_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Trips and tipping per fleet and one-hour pickup window, late rows included."""
    clean = cleaning.clean_trips(stream_trips(spark, paths, files_per_batch))
    agg = clean.groupBy("taxi_type", wall_clock_hour(F.col("pickup_datetime")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.when(F.col("tip_amount") > 0, 1.0).otherwise(0.0)).alias("tip_rate"),
        F.avg("tip_amount").alias("avg_tip_amount"))
    store = BatchStore(spark, f"{out_dir}/snapshots")
    run_available(agg, f"{out_dir}/checkpoint", _snapshot_handler(store, lambda b: b))
    return store.read_latest("result", HOUR_SCHEMA)


def streaming_hour_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    paths = {f.name: f"{data_dir.rstrip('/')}/{f.table}.parquet" for f in FLEETS}
    return hour_windows_stream(spark, paths, out_dir or fresh_dir(spark, "stream-hours"))


# --- zone leaderboard --------------------------------------------------------------

LEADER_SCHEMA = T.StructType([
    T.StructField("taxi_type", T.StringType()), T.StructField("rank", T.IntegerType()),
    T.StructField("pickup_borough", T.StringType()), T.StructField("pickup_zone", T.StringType()),
    T.StructField("trips", T.LongType()), T.StructField("tip_rate", T.DoubleType()),
    T.StructField("avg_tip_amount", T.DoubleType()),
])


def top_per_fleet(zones: DataFrame, min_trips: int = 100, k: int = 15) -> DataFrame:
    """Ranks 1..k per fleet among zones with enough trips (bounded by the zone count)."""
    w = Window.partitionBy("taxi_type").orderBy(
        F.col("tip_rate").desc(), F.col("trips").desc(), F.col("pickup_borough"), F.col("pickup_zone"))
    return (zones.where(F.col("trips") >= min_trips).withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("taxi_type", "rank", "pickup_borough", "pickup_zone", "trips", "tip_rate", "avg_tip_amount"))


def zone_leaderboard_stream(spark: SparkSession, paths: dict[str, str], lookup: DataFrame, out_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """The fifteen best-tipping pickup zones per fleet over every arrived clean trip."""
    clean = cleaning.clean_trips(stream_trips(spark, paths, files_per_batch))
    dim = checked_broadcast(lookup.select(F.col("location_id").alias("PULocationID"),
                                          F.col("borough").alias("pickup_borough"),
                                          F.col("zone").alias("pickup_zone")))
    named = clean.join(dim, "PULocationID", "left").fillna("Unknown", subset=["pickup_borough", "pickup_zone"])
    agg = named.groupBy("taxi_type", "pickup_borough", "pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.when(F.col("tip_amount") > 0, 1.0).otherwise(0.0)).alias("tip_rate"),
        F.avg("tip_amount").alias("avg_tip_amount"))
    store = BatchStore(spark, f"{out_dir}/snapshots")
    run_available(agg, f"{out_dir}/checkpoint", _snapshot_handler(store, top_per_fleet))
    return store.read_latest("result", LEADER_SCHEMA)


def streaming_zone_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    paths = {f.name: f"{data_dir.rstrip('/')}/{f.table}.parquet" for f in FLEETS}
    lookup = read_zone_lookup(spark, f"{data_dir.rstrip('/')}/zone_lookup.parquet")
    return zone_leaderboard_stream(spark, paths, lookup, out_dir or fresh_dir(spark, "stream-zones"))


# --- quality monitor ----------------------------------------------------------------

QUALITY_SCHEMA = T.StructType([T.StructField("taxi_type", T.StringType()),
                               T.StructField("source_file", T.StringType())] + [
    T.StructField(c, T.LongType()) for c in ("raw_rows", "non_card", "bad_fare", "bad_distance", "bad_duration",
                                              "long_trip", "unknown_pickup", "unknown_dropoff", "clean_rows")])


def quality_monitor_stream(spark: SparkSession, paths: dict[str, str], lookup: DataFrame, out_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Per-file data-quality counts kept current as trip files arrive."""
    trips = stream_trips(spark, paths, files_per_batch)
    named = checked_broadcast(lookup.where(F.col("zone").isNotNull()).select("location_id"))
    pu = named.select(F.col("location_id").alias("_pu"), F.lit(True).alias("pu_known"))
    do = named.select(F.col("location_id").alias("_do"), F.lit(True).alias("do_known"))
    flagged = (trips.join(pu, trips["PULocationID"] == pu["_pu"], "left")
               .join(do, F.col("DOLocationID") == do["_do"], "left")
               .withColumn("pu_known", F.coalesce("pu_known", F.lit(False)))
               .withColumn("do_known", F.coalesce("do_known", F.lit(False))))
    agg = cleaning.quality_counts(flagged)
    store = BatchStore(spark, f"{out_dir}/snapshots")
    run_available(agg, f"{out_dir}/checkpoint", _snapshot_handler(store, lambda b: b))
    return store.read_latest("result", QUALITY_SCHEMA)


def streaming_quality_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    paths = {f.name: f"{data_dir.rstrip('/')}/{f.table}.parquet" for f in FLEETS}
    lookup = read_zone_lookup(spark, f"{data_dir.rstrip('/')}/zone_lookup.parquet")
    return quality_monitor_stream(spark, paths, lookup, out_dir or fresh_dir(spark, "stream-quality"))
