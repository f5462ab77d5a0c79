"""Shared building blocks of the reference SQL that states what jobs return.

The SQL is written for DuckDB over the input tables registered as views under
their own names (``yellow_trips``, ``green_trips``, ``zone_lookup``, ...). It
is a second, independent statement of each job's result, used by the tests;
the jobs themselves never run it.
"""

from __future__ import annotations

from farebox.config import CATEGORICAL_FEATURES, NA_TOKENS
from farebox.sources.trips import RAW_SCHEMAS, SCAN_COLUMNS


def _fleet_select(name: str, table: str, pickup: str, dropoff: str) -> str:
    # NaN is found through its text form: DuckDB moves a later "x > 0" filter
    # into the Parquet scan ahead of an isnan() test, where NaN passes it.
    doubles = {f.name for f in RAW_SCHEMAS[name].fields if f.dataType.typeName() == "double"}
    cols = [f"'{name}' AS taxi_type", "source_file", f"{pickup} AS pickup_datetime", f"{dropoff} AS dropoff_datetime"]
    for c in SCAN_COLUMNS[4:]:
        cols.append(f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {c} END AS {c}"
                    if c in doubles else c)
    return f"SELECT {', '.join(cols)} FROM {table}"


SCAN = (
    "scan AS ("
    + _fleet_select("yellow", "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    + " UNION ALL "
    + _fleet_select("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime")
    + ")"
)

FILES = """files AS (
  SELECT taxi_type, source_file,
         CAST(dense_rank() OVER (PARTITION BY taxi_type ORDER BY source_file) AS INTEGER) AS pickup_month,
         count(*) AS raw_rows
  FROM scan GROUP BY taxi_type, source_file)"""

CLEAN_RULE = """payment_type = 1 AND fare_amount > 0 AND trip_distance > 0
    AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND dropoff_datetime > pickup_datetime"""

CLEAN = f"""clean AS (
  SELECT s.taxi_type, s.source_file, f.pickup_month, s.pickup_datetime, s.dropoff_datetime, s.VendorID,
         s.passenger_count, s.trip_distance, s.RatecodeID, s.store_and_fwd_flag, s.PULocationID,
         s.DOLocationID, s.payment_type, s.fare_amount, s.tip_amount
  FROM scan s JOIN files f ON s.taxi_type = f.taxi_type AND s.source_file = f.source_file
  WHERE {CLEAN_RULE})"""

DURATION = "((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0)"

FEATURES = f"""features AS (
  SELECT taxi_type, source_file, pickup_month,
         CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS pickup_weekday,
         trip_distance, fare_amount,
         CASE WHEN {DURATION} > 180 THEN 180.0 ELSE {DURATION} END AS trip_duration_minutes,
         CAST(coalesce(VendorID, -1) AS VARCHAR) AS vendor_id,
         CASE WHEN passenger_count IS NULL OR passenger_count < 1 THEN 'Unknown'
              WHEN passenger_count >= 6 THEN '6+'
              ELSE CAST(CAST(floor(passenger_count) AS INTEGER) AS VARCHAR) END AS passenger_bucket,
         CAST(coalesce(CAST(trunc(RatecodeID) AS INTEGER), 99) AS VARCHAR) AS ratecode,
         CASE WHEN store_and_fwd_flag IS NULL OR store_and_fwd_flag = '' THEN 'Unknown'
              ELSE store_and_fwd_flag END AS store_and_fwd_flag,
         PULocationID, DOLocationID, tip_amount,
         CASE WHEN tip_amount > 0 THEN 1 ELSE 0 END AS tip_given,
         ln(1 + CASE WHEN tip_amount < 0 THEN 0.0 ELSE tip_amount END) AS log_tip_amount,
         CASE WHEN pickup_month BETWEEN 1 AND 9 THEN 'train' WHEN pickup_month = 10 THEN 'valid'
              ELSE 'test' END AS month_split
  FROM clean)"""

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


LOOKUP = f"""lookup AS (
  SELECT CAST(LocationID AS INTEGER) AS location_id, {_na('Borough')} AS borough, {_na('Zone')} AS zone,
         {_na('service_zone')} AS service_zone
  FROM zone_lookup)"""

ENRICHED = """enriched AS (
  SELECT f.*,
         coalesce(pu.borough, 'Unknown') AS pickup_borough, coalesce(pu.zone, 'Unknown') AS pickup_zone,
         coalesce(dz.borough, 'Unknown') AS dropoff_borough, coalesce(dz.zone, 'Unknown') AS dropoff_zone
  FROM features f
  LEFT JOIN lookup pu ON f.PULocationID = pu.location_id
  LEFT JOIN lookup dz ON f.DOLocationID = dz.location_id)"""

# The model table: at most the fleet's cap of rows per delivery file. Which
# rows is open; when no file exceeds its cap it is every enriched clean trip.
MODEL = """model AS (
  SELECT * FROM enriched
  QUALIFY row_number() OVER (PARTITION BY taxi_type, source_file ORDER BY PULocationID, DOLocationID)
          <= CASE taxi_type WHEN 'yellow' THEN 30000 ELSE 12000 END)"""

ZONE_SUMMARY = """zone_summary AS (
  SELECT taxi_type, pickup_borough, pickup_zone, count(*) AS trips, avg(tip_given) AS tip_rate,
         avg(tip_amount) AS avg_tip_amount
  FROM model GROUP BY taxi_type, pickup_borough, pickup_zone)"""

OPTIONS = """options AS (
  SELECT DISTINCT pickup_zone AS zone, pickup_borough AS borough FROM model)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


TRIP_BASE = with_ctes(SCAN, FILES, CLEAN, FEATURES)
MODEL_BASE = with_ctes(SCAN, FILES, CLEAN, FEATURES, LOOKUP, ENRICHED, MODEL)


def _seen_values(stage: str, tipped: str) -> str:
    return " UNION ALL ".join(
        f"SELECT DISTINCT taxi_type, '{stage}' AS stage, {k} AS k, '{c}' AS feature, {c} AS value FROM model "
        f"WHERE month_split <> 'test'{tipped}" for k, c in enumerate(CATEGORICAL_FEATURES))


SEEN_VALUES = f"seen AS ({_seen_values('classifier', '')} UNION ALL {_seen_values('regressor', ' AND tip_given = 1')})"
