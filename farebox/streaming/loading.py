"""Incremental loading: arriving trip files into a stored clean table, and a
stored monthly summary kept current by replacing the months that change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.config import FLEETS, Fleet
from farebox.operators import cleaning
from farebox.session import fresh_dir
from farebox.sources import trips as trip_source
from farebox.sources.store import BatchStore, VersionedStore
from farebox.streaming.trips import MONTHLY_SCHEMA, PER_FILE_SCHEMA, months_from_files, per_file_partials, stream_path

STORED_CLEAN_COLUMNS = tuple(c for c in cleaning.CLEAN_COLUMNS if c != "pickup_month")

#: What Spark lists of a file; its content is never read here.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("taxi_type", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("raw_rows", T.LongType()), T.StructField("clean_rows", T.LongType()),
])


def ingest_files(spark: SparkSession, paths: dict[str, str], store_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Append each newly arrived file's clean rows to the stored table, exactly once.

    The stream is one of file names: its checkpoint lists the files already taken, so a
    restart skips them. Each micro-batch reads its files as a batch job does, every one with
    its own column types, and writes the clean rows and per-file counts through a
    ``BatchStore``, so a batch replayed after a stop is not stored twice. Many files share a
    batch, because its commits take longer than reading a small file. A file without rows
    is listed with a count of 0. Returns per-file raw, clean and rejected row counts.
    """
    store = BatchStore(spark, f"{store_dir}/batches")
    for fleet in FLEETS:
        if fleet.name not in paths:
            continue
        arrived = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                   .load(stream_path(paths[fleet.name])).select("path"))

        def handle(batch: DataFrame, batch_id: int, fleet: Fleet = fleet) -> None:
            key = _batch_key(fleet.name, batch_id)
            files = [r["path"] for r in batch.collect()]
            if not files or store.is_committed(key):
                return
            raw = trip_source.read_delivered(spark, files, fleet)
            trips = trip_source.standardize(raw, fleet, keep_ids=False)
            clean = cleaning.clean_trips(trips).select(*STORED_CLEAN_COLUMNS)
            counts = trips.groupBy("taxi_type", "source_file").agg(
                F.count(F.lit(1)).alias("raw_rows"), F.count(F.when(cleaning.is_clean(), 1)).alias("clean_rows"))
            filled = {r[0] for r in raw.select("_file_name").distinct().collect()}
            empty = [(fleet.name, name, 0, 0) for name in map(trip_source.file_name, files) if name not in filled]
            store.write(key, {"clean_trips": clean, "files": counts.unionByName(spark.createDataFrame(empty, MANIFEST_SCHEMA))})

        q = (arrived.writeStream.option("checkpointLocation", f"{store_dir}/checkpoint/{fleet.name}")
             .foreachBatch(handle).trigger(availableNow=True).start())
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return ingest_report(spark, store_dir)


def _batch_key(fleet_name: str, batch_id: int) -> int:
    # One store holds both fleets' batches; fleets take interleaved ids.
    return batch_id * len(FLEETS) + [f.name for f in FLEETS].index(fleet_name)


def ingest_report(spark: SparkSession, store_dir: str) -> DataFrame:
    files = BatchStore(spark, f"{store_dir}/batches").read_all("files", MANIFEST_SCHEMA)
    agg = files.groupBy("taxi_type", "source_file").agg(
        F.sum("raw_rows").cast("long").alias("raw_rows"), F.sum("clean_rows").cast("long").alias("clean_rows"))
    return agg.withColumn("rejected_rows", F.col("raw_rows") - F.col("clean_rows"))


def stored_clean_trips(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored clean rows, with each file's month from the names of all files taken."""
    schema = trip_source.SCAN_SCHEMA
    fields = [f for f in schema.fields if f.name in STORED_CLEAN_COLUMNS]
    rows = BatchStore(spark, f"{store_dir}/batches").read_all("clean_trips", T.StructType(fields))
    files = ingest_report(spark, store_dir).select("taxi_type", "source_file").collect()
    months = trip_source.file_months(spark.createDataFrame(files, "taxi_type string, source_file string")).collect()
    return trip_source.with_file_month(rows, months).select(*cleaning.CLEAN_COLUMNS)


def ingest_trip_files(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the fleets' trip files into a stored clean-trips table exactly once."""
    paths = {f.name: f"{data_dir.rstrip('/')}/{f.table}.parquet" for f in FLEETS}
    return ingest_files(spark, paths, store_dir or fresh_dir(spark, "ingest"))


def merge_delivery(spark: SparkSession, delivered: DataFrame, store_dir: str) -> DataFrame:
    """Merge a delivery of raw trips into the stored monthly summary.

    ``delivered`` holds standardised raw rows of one or more files. Their
    per-file sums replace any earlier sums of the same files (a re-delivered
    file replaces itself, it does not add), then every month is derived again
    from the file names and written as a new committed version, in which the
    months whose files changed have new rows. Delivering the same files again
    changes nothing.
    """
    store = VersionedStore(spark, store_dir)
    fresh = delivered.groupBy("taxi_type", "source_file").agg(*per_file_partials())
    previous = store.latest()
    if previous is None:
        state = fresh
    else:
        old = spark.read.schema(PER_FILE_SCHEMA).parquet(f"{previous}/per_file")
        state = old.join(fresh.select("taxi_type", "source_file"), ["taxi_type", "source_file"], "left_anti") \
            .unionByName(fresh)
    run_id, run_dir = store.new_run()
    state.write.mode("errorifexists").parquet(f"{run_dir}/per_file")
    months_from_files(spark.read.schema(PER_FILE_SCHEMA).parquet(f"{run_dir}/per_file")).write.mode(
        "errorifexists").parquet(f"{run_dir}/monthly_summary")
    store.commit(run_id)
    return stored_monthly_summary(spark, store_dir)


def stored_monthly_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    latest = VersionedStore(spark, store_dir).latest()
    if latest is None:
        return spark.createDataFrame([], MONTHLY_SCHEMA)
    return spark.read.schema(MONTHLY_SCHEMA).parquet(f"{latest}/monthly_summary")


def upsert_monthly_summary(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the trip tables into a stored monthly summary, then merge them again.

    The second merge re-delivers every file; the stored rows must not change.
    """
    out = store_dir or fresh_dir(spark, "upsert")
    trips = trip_source.scan_trips(spark, {f.name: f"{data_dir.rstrip('/')}/{f.table}.parquet" for f in FLEETS},
                                   keep_ids=False)
    merge_delivery(spark, trips, out)
    return merge_delivery(spark, trips, out)
