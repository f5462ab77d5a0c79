"""Jobs over raw and clean trips: scan, cleaning, features, zones and data quality.

Each job takes a session and the folder holding the input tables and returns
a DataFrame. The ``*_SQL`` constants state the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import FLEETS, SEED
from farebox.operators import cleaning, enrich, sampling
from farebox.plans import sql
from farebox.plans.tables import TripTables, without_ids, tables_for
from farebox.session import checked_broadcast, fresh_dir
from farebox.sources.trips import SCAN_COLUMNS

# --- trip_scan -------------------------------------------------------------------


def trip_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both fleets' raw rows in one declared layout; NaN becomes null, nothing is dropped."""
    return tables_for(spark, data_dir).scan().select(*SCAN_COLUMNS)


TRIP_SCAN_SQL = sql.with_ctes(sql.SCAN) + "SELECT * FROM scan"


# --- file_month ------------------------------------------------------------------


def file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fleet's delivery files numbered by sorted position, with raw row counts."""
    return tables_for(spark, data_dir).file_month_table()


FILE_MONTH_SQL = sql.with_ctes(sql.SCAN, sql.FILES) + "SELECT * FROM files"


# --- zone_lookup_clean -----------------------------------------------------------


def zone_lookup_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with renamed columns and placeholder tokens as nulls."""
    return tables_for(spark, data_dir).lookup()


ZONE_LOOKUP_CLEAN_SQL = sql.with_ctes(sql.LOOKUP) + "SELECT * FROM lookup"


# --- clean_trips -----------------------------------------------------------------


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card trips with positive fare, distance and duration, with the file's month."""
    return without_ids(tables_for(spark, data_dir).clean(keep_ids=False)).select(*cleaning.CLEAN_COLUMNS)


CLEAN_TRIPS_SQL = sql.with_ctes(sql.SCAN, sql.FILES, sql.CLEAN) + "SELECT * FROM clean"


# --- trip_features ---------------------------------------------------------------


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's derived columns for every clean trip."""
    return tables_for(spark, data_dir).features(keep_ids=False).select(*cleaning.FEATURE_COLUMNS)


TRIP_FEATURES_SQL = sql.TRIP_BASE + "SELECT * FROM features"


# --- zone_enrich -----------------------------------------------------------------

ENRICH_COLUMNS = ("taxi_type", "pickup_month", "PULocationID", "DOLocationID", "pickup_borough",
                  "pickup_zone", "dropoff_borough", "dropoff_zone", "tip_given", "tip_amount")


def zone_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip with pickup and dropoff borough and zone names."""
    return tables_for(spark, data_dir).enriched().select(*ENRICH_COLUMNS)


ZONE_ENRICH_SQL = (sql.with_ctes(sql.SCAN, sql.FILES, sql.CLEAN, sql.FEATURES, sql.LOOKUP, sql.ENRICHED)
                   + "SELECT " + ", ".join(ENRICH_COLUMNS) + " FROM enriched")


# --- capped_sample ---------------------------------------------------------------


def capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most the fleet's cap of clean trips per delivery file (30000 yellow, 12000 green)."""
    return without_ids(tables_for(spark, data_dir).sampled_features()).select(*cleaning.FEATURE_COLUMNS)


CAPPED_SAMPLE_SQL = sql.TRIP_BASE + """SELECT * FROM features
QUALIFY row_number() OVER (PARTITION BY taxi_type, source_file ORDER BY PULocationID)
        <= CASE taxi_type WHEN 'yellow' THEN 30000 ELSE 12000 END"""


# --- data quality ----------------------------------------------------------------


def _known_zone_flags(t: TripTables, trips: DataFrame) -> DataFrame:
    named = checked_broadcast(t.lookup().where(F.col("zone").isNotNull()).select("location_id"))
    pu = named.select(F.col("location_id").alias("_pu"), F.lit(True).alias("pu_known"))
    do = named.select(F.col("location_id").alias("_do"), F.lit(True).alias("do_known"))
    return (trips.join(pu, trips["PULocationID"] == pu["_pu"], "left")
            .join(do, F.col("DOLocationID") == do["_do"], "left")
            .fillna(False, subset=["pu_known", "do_known"]).drop("_pu", "_do"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: raw rows, rows breaking each cleaning rule, unknown zones, clean rows."""
    t = tables_for(spark, data_dir)
    return cleaning.quality_counts(_known_zone_flags(t, t.scan())).orderBy("taxi_type", "source_file")


DATA_QUALITY_REPORT_SQL = sql.with_ctes(sql.SCAN, sql.LOOKUP) + f"""
SELECT taxi_type, source_file, count(*) AS raw_rows,
  count(*) FILTER (WHERE payment_type IS NULL OR payment_type <> 1) AS non_card,
  count(*) FILTER (WHERE fare_amount IS NULL OR fare_amount <= 0) AS bad_fare,
  count(*) FILTER (WHERE trip_distance IS NULL OR trip_distance <= 0) AS bad_distance,
  count(*) FILTER (WHERE pickup_datetime IS NULL OR dropoff_datetime IS NULL
                   OR dropoff_datetime <= pickup_datetime) AS bad_duration,
  count(*) FILTER (WHERE {sql.DURATION} > 180) AS long_trip,
  count(*) FILTER (WHERE PULocationID IS NULL
                   OR PULocationID NOT IN (SELECT location_id FROM lookup WHERE zone IS NOT NULL)) AS unknown_pickup,
  count(*) FILTER (WHERE DOLocationID IS NULL
                   OR DOLocationID NOT IN (SELECT location_id FROM lookup WHERE zone IS NOT NULL)) AS unknown_dropoff,
  count(*) FILTER (WHERE {sql.CLEAN_RULE}) AS clean_rows
FROM scan GROUP BY taxi_type, source_file"""


def quarantine_rejected_trips(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw rows that fail cleaning, with the first rule broken, written beside the clean table.

    Both tables are written under a fresh run folder; the returned frame reads
    the written quarantine table back.
    """
    t = tables_for(spark, data_dir)
    out = output_dir or fresh_dir(spark, "quarantine")
    scanned = t.scan()
    cleaning.quarantine(scanned).write.mode("errorifexists").parquet(f"{out}/rejected_trips")
    cleaning.clean_trips(t.scan_with_month()).select(*cleaning.CLEAN_COLUMNS).write.mode(
        "errorifexists").parquet(f"{out}/clean_trips")
    return spark.read.parquet(f"{out}/rejected_trips")


QUARANTINE_REJECTED_TRIPS_SQL = sql.with_ctes(sql.SCAN) + """
SELECT taxi_type, source_file,
  CASE WHEN payment_type IS NULL OR payment_type <> 1 THEN 'payment'
       WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 'fare'
       WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'distance'
       ELSE 'duration' END AS reason,
  pickup_datetime, dropoff_datetime, payment_type, fare_amount, trip_distance, PULocationID, DOLocationID
FROM scan WHERE NOT coalesce(""" + sql.CLEAN_RULE + ", false)"


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: rows that repeat another row exactly, and their extra copies."""
    t = tables_for(spark, data_dir)
    out = None
    for fleet in FLEETS:
        part = cleaning.duplicate_rows(t.raw(fleet.name), fleet.name)
        out = part if out is None else out.unionByName(part)
    return out


DUPLICATE_TRIP_REPORT_SQL = """
WITH y AS (SELECT *, count(*) AS n FROM yellow_trips GROUP BY ALL),
g AS (SELECT *, count(*) AS n FROM green_trips GROUP BY ALL)
SELECT 'yellow' AS taxi_type, source_file, count(*) AS distinct_rows, sum(n - 1)::BIGINT AS extra_copies
FROM y WHERE n > 1 GROUP BY source_file
UNION ALL
SELECT 'green', source_file, count(*), sum(n - 1)::BIGINT FROM g WHERE n > 1 GROUP BY source_file"""


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: pickups before or after the calendar month its file name names."""
    return cleaning.late_trips(tables_for(spark, data_dir).scan())


LATE_TRIP_REPORT_SQL = sql.with_ctes(sql.SCAN) + """,
m AS (SELECT *, make_timestamp(CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})\\.parquet$', 1) AS BIGINT),
                               CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})\\.parquet$', 2) AS BIGINT),
                               1, 0, 0, 0) AS start FROM scan)
SELECT taxi_type, source_file,
  count(*) FILTER (WHERE pickup_datetime < start) AS early_rows,
  count(*) FILTER (WHERE pickup_datetime >= start + INTERVAL 1 MONTH) AS late_rows,
  min(pickup_datetime) AS oldest_pickup
FROM m WHERE pickup_datetime IS NOT NULL
  AND (pickup_datetime < start OR pickup_datetime >= start + INTERVAL 1 MONTH)
GROUP BY taxi_type, source_file"""


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose pickup or dropoff id has no zone name, per fleet, side and id."""
    t = tables_for(spark, data_dir)
    clean = t.clean(keep_ids=False)
    sides = (clean.select("taxi_type", F.lit("pickup").alias("side"), F.col("PULocationID").alias("location_id"))
             .unionByName(clean.select("taxi_type", F.lit("dropoff").alias("side"),
                                       F.col("DOLocationID").alias("location_id"))))
    named = checked_broadcast(t.lookup().where(F.col("zone").isNotNull()).select("location_id"))
    return (sides.join(named, "location_id", "left_anti")
            .groupBy("taxi_type", "side", "location_id").agg(F.count(F.lit(1)).alias("trips")))


LOOKUP_COVERAGE_SQL = sql.with_ctes(sql.SCAN, sql.FILES, sql.CLEAN, sql.LOOKUP) + """,
sides AS (SELECT taxi_type, 'pickup' AS side, PULocationID AS location_id FROM clean
          UNION ALL SELECT taxi_type, 'dropoff', DOLocationID FROM clean)
SELECT taxi_type, side, location_id, count(*) AS trips FROM sides
WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM lookup WHERE zone IS NOT NULL)
GROUP BY taxi_type, side, location_id"""


def zone_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone names held by two or more lookup rows, which make name lookups ambiguous."""
    lk = tables_for(spark, data_dir).lookup().where(F.col("zone").isNotNull())
    return (lk.groupBy("zone").agg(
        F.countDistinct("location_id").alias("ids"),
        F.countDistinct("borough").alias("boroughs"),
        F.min("borough").alias("first_borough"),
        F.count(F.lit(1)).alias("_rows"),
    ).where(F.col("_rows") >= 2).drop("_rows"))


ZONE_NAME_CONFLICTS_SQL = sql.with_ctes(sql.LOOKUP) + """
SELECT zone, count(DISTINCT location_id) AS ids, count(DISTINCT borough) AS boroughs, min(borough) AS first_borough
FROM lookup WHERE zone IS NOT NULL GROUP BY zone HAVING count(*) >= 2"""


# --- sketches over all clean trips ----------------------------------------------


def tip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile tip among tipped clean trips.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregation
    stays partial-then-final with no group gathered in one place; with accuracy
    10000 the rank error is at most n / 10000.
    """
    feats = tables_for(spark, data_dir).features(keep_ids=False).where(F.col("tip_amount") > 0)
    q = F.percentile_approx("tip_amount", [0.5, 0.9, 0.99], 10000)
    return feats.groupBy("taxi_type", "pickup_month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "taxi_type", "pickup_month", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_route_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (pickup id, dropoff id) pairs per fleet and month (HyperLogLog++)."""
    clean = tables_for(spark, data_dir).clean(keep_ids=False)
    pair = F.struct("PULocationID", "DOLocationID")
    return clean.groupBy("taxi_type", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(pair, 0.01).alias("routes"))


def sampled_zone_tip_rate(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = SEED) -> DataFrame:
    """Pickup-zone tip rates estimated from a 1% Bernoulli sample, with standard errors."""
    t = tables_for(spark, data_dir)
    kept = sampling.bernoulli_sample(enrich.zone_enrich(t.features(keep_ids=True), t.lookup()), fraction, seed)
    agg = kept.groupBy("taxi_type", "pickup_borough", "pickup_zone").agg(
        F.count(F.lit(1)).alias("sampled"), F.avg(F.col("tip_given").cast("double")).alias("tip_rate"))
    return agg.withColumn("stderr", F.sqrt(F.col("tip_rate") * (1 - F.col("tip_rate")) / F.col("sampled")))
