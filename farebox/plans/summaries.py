"""Summary jobs over the model table and over every clean trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.config import MAP_BOROUGH, MODEL_TABLE_COLUMNS, SEED, TOP_ZONES_K, TOP_ZONES_MIN_TRIPS
from farebox.operators import sampling, summaries
from farebox.plans import sql
from farebox.plans.tables import tables_for
from farebox.session import work_dir
from farebox.sources.store import write_model_table

_MEASURES = "count(*) AS trips, avg(tip_given) AS tip_rate, avg(tip_amount) AS avg_tip_amount"


# --- model-table summaries -------------------------------------------------------


def prepare_model_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The model table: clean, features, capped sample per file, zone names; both fleets.

    Written partitioned by fleet and month as a new version under ``output_dir``, by
    default the folder ``model-table`` of the session's work folder.
    """
    model = tables_for(spark, data_dir).model_table()
    return write_model_table(spark, model, output_dir or f"{work_dir(spark)}/model-table")


PREPARE_MODEL_TABLE_SQL = sql.MODEL_BASE + "SELECT " + ", ".join(MODEL_TABLE_COLUMNS) + " FROM model"


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and month of the model table: trips, tip rate, average tip and fare."""
    return summaries.monthly_summary(tables_for(spark, data_dir).model_table())


MONTHLY_SUMMARY_SQL = sql.MODEL_BASE + f"""SELECT taxi_type, pickup_month, {_MEASURES},
  avg(fare_amount) AS avg_fare_amount FROM model GROUP BY taxi_type, pickup_month ORDER BY taxi_type, pickup_month"""


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and pickup hour of the model table: trips, tip rate, average tip."""
    return summaries.hourly_summary(tables_for(spark, data_dir).model_table())


HOURLY_SUMMARY_SQL = sql.MODEL_BASE + f"""SELECT taxi_type, pickup_hour, {_MEASURES}
FROM model GROUP BY taxi_type, pickup_hour ORDER BY taxi_type, pickup_hour"""


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet, pickup borough and zone name, ranked by tip rate."""
    return summaries.zone_summary(tables_for(spark, data_dir).model_table())


ZONE_SUMMARY_SQL = sql.MODEL_BASE + f""", {sql.ZONE_SUMMARY.strip()}
SELECT * FROM zone_summary
ORDER BY taxi_type, tip_rate DESC, trips DESC, pickup_borough, pickup_zone"""


def zone_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pickup (zone, borough) pairs of the model table, offered as request choices."""
    return summaries.zone_options(tables_for(spark, data_dir).model_table())


ZONE_OPTIONS_SQL = sql.MODEL_BASE + f""", {sql.OPTIONS.strip()}
SELECT zone, borough FROM options ORDER BY borough, zone"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup size, delivery files and model rows per fleet."""
    t = tables_for(spark, data_dir)
    return summaries.dataset_profile(t.model_rows(), t.lookup().count())


DATASET_PROFILE_SQL = sql.MODEL_BASE + """SELECT taxi_type, (SELECT count(*) FROM zone_lookup) AS lookup_rows,
  count(DISTINCT source_file) AS files, count(*) AS model_rows FROM model GROUP BY taxi_type"""


def split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: fit rows, test rows and the test tip rate."""
    return summaries.split_stats(tables_for(spark, data_dir).model_table())


SPLIT_STATS_SQL = sql.MODEL_BASE + """SELECT taxi_type,
  count(*) FILTER (WHERE month_split IN ('train', 'valid')) AS samples_train_valid,
  count(*) FILTER (WHERE month_split = 'test') AS samples_test,
  avg(tip_given) FILTER (WHERE month_split = 'test') AS tip_rate_test
FROM model GROUP BY taxi_type"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and tipped rows of the fit set (train + valid months) and the test set."""
    return summaries.train_test_split(tables_for(spark, data_dir).model_table())


TRAIN_TEST_SPLIT_SQL = sql.MODEL_BASE + """SELECT taxi_type,
  CASE WHEN month_split IN ('train', 'valid') THEN 'fit' ELSE 'test' END AS "set",
  count(*) AS "rows", count(*) FILTER (WHERE tip_given = 1) AS tipped
FROM model GROUP BY ALL"""


def sample_rows(spark: SparkSession, data_dir: str, n: int = 500, seed: int = SEED) -> DataFrame:
    """A repeatable preview of ``n`` model-table rows from both fleets together."""
    rows = tables_for(spark, data_dir).model_rows()
    return sampling.preview_rows(rows, n, seed, id_cols=MODEL_TABLE_COLUMNS).select(*MODEL_TABLE_COLUMNS)


# --- views on the zone summary ---------------------------------------------------


def monthly_trend(spark: SparkSession, data_dir: str, taxi_type: str = "yellow") -> DataFrame:
    """One fleet's tip rate by month, in month order."""
    return summaries.monthly_trend(monthly_summary(spark, data_dir), taxi_type)


MONTHLY_TREND_SQL = sql.MODEL_BASE + """SELECT pickup_month, avg(tip_given) AS tip_rate FROM model
WHERE taxi_type = 'yellow' GROUP BY pickup_month ORDER BY pickup_month"""


def hourly_trend(spark: SparkSession, data_dir: str, taxi_type: str = "yellow") -> DataFrame:
    """One fleet's average tip by pickup hour, in hour order."""
    return summaries.hourly_trend(hourly_summary(spark, data_dir), taxi_type)


HOURLY_TREND_SQL = sql.MODEL_BASE + """SELECT pickup_hour, avg(tip_amount) AS avg_tip_amount FROM model
WHERE taxi_type = 'yellow' GROUP BY pickup_hour ORDER BY pickup_hour"""


def top_zones(spark: SparkSession, data_dir: str, taxi_type: str = "yellow",
              min_trips: int = TOP_ZONES_MIN_TRIPS, k: int = TOP_ZONES_K) -> DataFrame:
    """The ``k`` best-tipping pickup zones of a fleet among zones with ``min_trips`` trips."""
    return summaries.top_zones(zone_summary(spark, data_dir), taxi_type, min_trips, k)


TOP_ZONES_SQL = sql.MODEL_BASE + f""", {sql.ZONE_SUMMARY.strip()},
cents AS (SELECT taxi_type, pickup_borough, pickup_zone,
                 CAST(sum(round(tip_amount * 100)) AS DOUBLE) / (count(tip_amount) * 100) AS exact_tip
          FROM model GROUP BY ALL),
ranked AS (SELECT z.*, c.exact_tip,
                  row_number() OVER (ORDER BY tip_rate DESC, trips DESC, z.pickup_borough, z.pickup_zone) AS rnk
           FROM zone_summary z JOIN cents c USING (taxi_type, pickup_borough, pickup_zone)
           WHERE taxi_type = 'yellow' AND trips >= 100)
SELECT CAST(rnk AS INTEGER) AS rank, pickup_borough, pickup_zone, trips,
       round_even(tip_rate * 1000, 0) / 1000 AS tip_rate, round_even(exact_tip * 100, 0) / 100 AS avg_tip_amount
FROM ranked WHERE rnk <= 15 ORDER BY rnk"""


def borough_zones(spark: SparkSession, data_dir: str, taxi_type: str = "yellow",
                  borough: str = MAP_BOROUGH) -> DataFrame:
    """All of one fleet's pickup zones in one borough, busiest first."""
    return summaries.borough_zones(zone_summary(spark, data_dir), taxi_type, borough)


BOROUGH_ZONES_SQL = sql.MODEL_BASE + f""", {sql.ZONE_SUMMARY.strip()}
SELECT pickup_zone, trips, tip_rate, avg_tip_amount FROM zone_summary
WHERE taxi_type = 'yellow' AND pickup_borough = 'Manhattan' ORDER BY trips DESC, pickup_zone"""


# --- full-volume summaries (no sampling) -----------------------------------------


def monthly_summary_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tipping summary over every clean trip, for full-volume reporting."""
    return summaries.monthly_summary(tables_for(spark, data_dir).features(keep_ids=False))


MONTHLY_SUMMARY_FULL_SQL = sql.TRIP_BASE + f"""SELECT taxi_type, pickup_month, {_MEASURES},
  avg(fare_amount) AS avg_fare_amount FROM features GROUP BY taxi_type, pickup_month ORDER BY taxi_type, pickup_month"""


def weekday_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip rate and average tip per fleet, weekday and pickup hour over all clean trips."""
    return summaries.weekday_hour_summary(tables_for(spark, data_dir).features(keep_ids=False))


WEEKDAY_HOUR_SUMMARY_SQL = sql.TRIP_BASE + f"""SELECT taxi_type, pickup_weekday, pickup_hour, {_MEASURES}
FROM features GROUP BY taxi_type, pickup_weekday, pickup_hour"""


def borough_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipping by pickup and dropoff borough over all enriched clean trips."""
    return summaries.borough_flow_summary(tables_for(spark, data_dir).enriched())


BOROUGH_FLOW_SUMMARY_SQL = (sql.with_ctes(sql.SCAN, sql.FILES, sql.CLEAN, sql.FEATURES, sql.LOOKUP, sql.ENRICHED)
                            + f"""SELECT taxi_type, pickup_borough, dropoff_borough, {_MEASURES}
FROM enriched GROUP BY taxi_type, pickup_borough, dropoff_borough""")


def full_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone summary over every enriched clean trip (no per-file sampling)."""
    return summaries.zone_summary(tables_for(spark, data_dir).enriched())
