"""Jobs over the log of tip-prediction requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import config
from farebox.modeling.hurdle import CLASSIFIER, feature_slots
from farebox.operators import drift, enrich, summaries
from farebox.plans import sql
from farebox.plans.tables import tables_for
from farebox.session import checked_broadcast, written

REQUEST_FEATURE_COLUMNS = (
    "request_id", "taxi_type", "pickup_hour", "pickup_weekday", "pickup_month", "trip_distance",
    "fare_amount", "trip_duration_minutes", "vendor_id", "passenger_bucket", "ratecode",
    "store_and_fwd_flag", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
)


def dedup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id (copies of a request are identical rows)."""
    return tables_for(spark, data_dir).requests().dropDuplicates(["request_id"])


DEDUP_REQUESTS_SQL = "SELECT DISTINCT * FROM tip_requests"


def options_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.zone_options(tables_for(spark, data_dir).model_table())


def borough_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The borough of each request's pickup and dropoff zone name, by exact match."""
    t = tables_for(spark, data_dir)
    resolved = enrich.resolve_boroughs(t.requests(), options_table(spark, data_dir))
    return resolved.select("request_id", "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough")


_RESOLVE_SQL = sql.MODEL_BASE + f""", {sql.OPTIONS.strip()},
firsts AS (SELECT zone, min(borough) AS borough FROM options GROUP BY zone),
resolved AS (SELECT r.*, coalesce(p.borough, 'Unknown') AS pickup_borough,
                    coalesce(d.borough, 'Unknown') AS dropoff_borough
             FROM tip_requests r LEFT JOIN firsts p ON r.pickup_zone = p.zone
             LEFT JOIN firsts d ON r.dropoff_zone = d.zone)
"""

BOROUGH_RESOLVE_SQL = _RESOLVE_SQL + "SELECT request_id, pickup_zone, pickup_borough, dropoff_zone, dropoff_borough FROM resolved"


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests as model feature rows: values copied as typed, boroughs resolved by name."""
    t = tables_for(spark, data_dir)
    return features_of_requests(t.requests(), options_table(spark, data_dir))


def features_of_requests(requests: DataFrame, options: DataFrame) -> DataFrame:
    """No cleaning, range check or duration cap: a request is scored as asked."""
    typed = requests.select(
        "request_id", "taxi_type",
        F.col("pickup_hour").cast("int"), F.col("pickup_weekday").cast("int"), F.col("pickup_month").cast("int"),
        F.col("trip_distance").cast("double"), F.col("fare_amount").cast("double"),
        F.col("trip_duration_minutes").cast("double"),
        *[F.col(c).cast("string") for c in ("vendor_id", "passenger_bucket", "ratecode", "store_and_fwd_flag",
                                             "pickup_zone", "dropoff_zone")],
    )
    return enrich.resolve_boroughs(typed, options).select(*REQUEST_FEATURE_COLUMNS)


REQUEST_FEATURES_SQL = _RESOLVE_SQL + "SELECT " + ", ".join(REQUEST_FEATURE_COLUMNS) + " FROM resolved"


def _problem(name: str, broken: Column) -> Column:
    return F.when(F.coalesce(broken, F.lit(True)), F.lit(name))


def _outside(c: str) -> Column:
    lo, hi = config.FORM_RANGES[c]
    return ~F.col(c).between(lo, hi)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose values fall outside the form's choices and ranges, with every broken rule.

    Zone names are checked against the zone options with two broadcast
    semi-lookups; the option table is bounded by the zone lookup.
    """
    t = tables_for(spark, data_dir)
    names = checked_broadcast(options_table(spark, data_dir).select("zone").distinct())
    pz = names.select(F.col("zone").alias("_pz"), F.lit(True).alias("_pz_ok"))
    dz = names.select(F.col("zone").alias("_dz"), F.lit(True).alias("_dz_ok"))
    reqs = t.requests().dropDuplicates(["request_id"])
    joined = (reqs.join(pz, reqs["pickup_zone"] == pz["_pz"], "left")
              .join(dz, F.col("dropoff_zone") == dz["_dz"], "left"))
    checks = [
        _problem("taxi_type", ~F.col("taxi_type").isin("yellow", "green")),
        _problem("pickup_zone", F.col("_pz_ok").isNull()),
        _problem("dropoff_zone", F.col("_dz_ok").isNull()),
        _problem("pickup_hour", _outside("pickup_hour")),
        _problem("pickup_weekday", _outside("pickup_weekday")),
        _problem("pickup_month", _outside("pickup_month")),
        _problem("trip_distance", _outside("trip_distance")),
        _problem("fare_amount", _outside("fare_amount")),
        _problem("trip_duration_minutes", _outside("trip_duration_minutes")),
        _problem("vendor_id", ~F.col("vendor_id").isin(*config.FORM_VENDORS)),
        _problem("passenger_bucket", ~F.col("passenger_bucket").isin(*config.FORM_PASSENGER_BUCKETS)),
        _problem("ratecode", ~F.col("ratecode").isin(*config.FORM_RATECODES)),
        _problem("store_and_fwd_flag", ~F.col("store_and_fwd_flag").isin(*config.FORM_FLAGS)),
    ]
    return (joined.select("request_id", F.array_compact(F.array(*checks)).alias("problems"))
            .where(F.size("problems") > 0))


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and request day, the share of requests with zones or categories the models never saw.

    Only the values in the fit rows are looked at; no model is fitted or loaded.
    """
    t = tables_for(spark, data_dir)
    seen = feature_slots(t.model_rows()).where((F.col("stage") == CLASSIFIER) & F.col("value").isNotNull())
    asked = t.requests().dropDuplicates(["request_id"]).where(F.col("taxi_type").isin(*[f.name for f in config.FLEETS]))
    return drift.unseen_shares(asked, written(seen.select("taxi_type", "feature", "value"), "seen-values"))


REQUEST_DRIFT_REPORT_SQL = sql.MODEL_BASE + f""", {sql.SEEN_VALUES},
asked AS (SELECT DISTINCT * FROM tip_requests WHERE taxi_type IN ('yellow', 'green')),
flags AS (SELECT taxi_type, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS request_date,
  {" OR ".join(f"""NOT EXISTS (FROM seen s WHERE s.stage = 'classifier' AND s.taxi_type = a.taxi_type
                 AND s.feature = '{c}' AND s.value = a.{c})""" for c in drift.ZONES)} AS zone,
  {" OR ".join(f"""NOT EXISTS (FROM seen s WHERE s.stage = 'classifier' AND s.taxi_type = a.taxi_type
                 AND s.feature = '{c}' AND s.value = a.{c})""" for c in drift.CATEGORIES)} AS category
  FROM asked a)
SELECT taxi_type, request_date, count(*) AS requests, count(*) FILTER (WHERE zone) AS unseen_zone,
  count(*) FILTER (WHERE category) AS unseen_category, count(*) FILTER (WHERE zone OR category) / count(*) AS unseen_share
FROM flags GROUP BY ALL"""


def _in_list(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def _sql_problem(name: str, ok: str) -> str:
    return f"CASE WHEN coalesce({ok}, false) THEN NULL ELSE '{name}' END"


def _sql_range(c: str) -> str:
    lo, hi = config.FORM_RANGES[c]
    return _sql_problem(c, f"{c} BETWEEN {lo} AND {hi}")


VALIDATE_REQUESTS_SQL = sql.MODEL_BASE + f""", {sql.OPTIONS.strip()},
r AS (SELECT DISTINCT * FROM tip_requests),
p AS (SELECT request_id, list_filter([
  {_sql_problem('taxi_type', "taxi_type IN ('yellow', 'green')")},
  {_sql_problem('pickup_zone', 'pickup_zone IN (SELECT zone FROM options)')},
  {_sql_problem('dropoff_zone', 'dropoff_zone IN (SELECT zone FROM options)')},
  {_sql_range('pickup_hour')}, {_sql_range('pickup_weekday')}, {_sql_range('pickup_month')},
  {_sql_range('trip_distance')}, {_sql_range('fare_amount')}, {_sql_range('trip_duration_minutes')},
  {_sql_problem('vendor_id', 'vendor_id IN ' + _in_list(config.FORM_VENDORS))},
  {_sql_problem('passenger_bucket', 'passenger_bucket IN ' + _in_list(config.FORM_PASSENGER_BUCKETS))},
  {_sql_problem('ratecode', 'ratecode IN ' + _in_list(config.FORM_RATECODES))},
  {_sql_problem('store_and_fwd_flag', 'store_and_fwd_flag IN ' + _in_list(config.FORM_FLAGS))}
  ], lambda x: x IS NOT NULL) AS problems FROM r)
SELECT * FROM p WHERE len(problems) > 0"""
