"""Tipping summaries, rankings and the views built on them.

Every aggregate is a plain ``groupBy().agg()``: Spark combines partial
aggregates inside each task before the shuffle, so a hot key (one pickup zone
can hold a tenth of all trips) moves as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.config import METRIC_TIP_RATE, TOP_ZONES_K, TOP_ZONES_MIN_TRIPS
from farebox.functions.features import rint_round


def exact_money_mean(c: str) -> Column:
    """Mean of a money column that does not depend on summation order.

    Amounts are added up as decimals with four places, so half-way cases round the
    same way however the rows are split. Amounts up to 10**24 fit.
    """
    total = F.sum(F.col(c).cast("decimal(28,4)")).cast("double")
    return F.when(F.count(c) > 0, total / F.count(c))


def tip_measures(with_fare: bool = False) -> list[Column]:
    """trips (rows, repeats counted), tip rate (null tips count as no tip),
    average tip over non-null tips (zero and negative tips included)."""
    out = [
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("tip_given").cast("double")).alias("tip_rate"),
        exact_money_mean("tip_amount").alias("avg_tip_amount"),
    ]
    if with_fare:
        out.append(F.avg("fare_amount").alias("avg_fare_amount"))
    return out


def monthly_summary(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("taxi_type", "pickup_month").agg(*tip_measures(with_fare=True))
            .orderBy("taxi_type", "pickup_month"))


def hourly_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("taxi_type", "pickup_hour").agg(*tip_measures()).orderBy("taxi_type", "pickup_hour")


def zone_order() -> list[Column]:
    """Zone-summary order: fleet, tip rate desc, trips desc, then borough and zone names."""
    return [F.col("taxi_type").asc(), F.col("tip_rate").desc(), F.col("trips").desc(),
            F.col("pickup_borough").asc(), F.col("pickup_zone").asc()]


def zone_summary(rows: DataFrame) -> DataFrame:
    """Per fleet, pickup borough and zone name, ranked by tip rate then volume."""
    return rows.groupBy("taxi_type", "pickup_borough", "pickup_zone").agg(*tip_measures()).orderBy(*zone_order())


def zone_options(rows: DataFrame) -> DataFrame:
    """Distinct pickup (zone, borough) pairs over both fleets, sorted by borough, zone."""
    return (rows.select(F.col("pickup_zone").alias("zone"), F.col("pickup_borough").alias("borough"))
            .distinct().orderBy("borough", "zone"))


def weekday_hour_summary(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("taxi_type", "pickup_weekday", "pickup_hour").agg(*tip_measures())
            .orderBy("taxi_type", "pickup_weekday", "pickup_hour"))


def borough_flow_summary(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("taxi_type", "pickup_borough", "dropoff_borough").agg(*tip_measures())
            .orderBy("taxi_type", "pickup_borough", "dropoff_borough"))


def monthly_trend(monthly: DataFrame, taxi_type: str) -> DataFrame:
    return monthly.where(F.col("taxi_type") == taxi_type).select("pickup_month", "tip_rate").orderBy("pickup_month")


def hourly_trend(hourly: DataFrame, taxi_type: str) -> DataFrame:
    return hourly.where(F.col("taxi_type") == taxi_type).select("pickup_hour", "avg_tip_amount").orderBy("pickup_hour")


def top_zones(zones: DataFrame, taxi_type: str, min_trips: int = TOP_ZONES_MIN_TRIPS, k: int = TOP_ZONES_K) -> DataFrame:
    """First ``k`` zones of one fleet in zone-summary order among zones with enough trips.

    A top-k (``TakeOrderedAndProject``); rounding comes after the ranking.
    """
    best = (zones.where((F.col("taxi_type") == taxi_type) & (F.col("trips") >= min_trips))
            .orderBy(*zone_order()).limit(k))
    w = Window.orderBy(*zone_order())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "pickup_borough", "pickup_zone", "trips",
        rint_round("tip_rate", 3).alias("tip_rate"),
        rint_round("avg_tip_amount", 2).alias("avg_tip_amount"),
    ).orderBy("rank")


def borough_zones(zones: DataFrame, taxi_type: str, borough: str) -> DataFrame:
    """All of one fleet's zones in one borough, busiest first, unrounded."""
    return (zones.where((F.col("taxi_type") == taxi_type) & (F.col("pickup_borough") == borough))
            .select("pickup_zone", "trips", "tip_rate", "avg_tip_amount")
            .orderBy(F.col("trips").desc(), F.col("pickup_zone").asc()))


def borough_ranking(zones: DataFrame, taxi_type: str, borough: str, metric: str) -> DataFrame:
    """One fleet's borough zones by the chosen metric, as a display table."""
    by = "tip_rate" if metric == METRIC_TIP_RATE else "avg_tip_amount"
    return (borough_zones(zones, taxi_type, borough)
            .orderBy(F.col(by).desc(), F.col("trips").desc(), F.col("pickup_zone").asc())
            .select(F.col("pickup_zone").alias("Zone"), F.col("trips").alias("Trips"),
                    rint_round("tip_rate", 3).alias("Tip Rate"),
                    rint_round("avg_tip_amount", 2).alias("Avg Tip ($)")))


def split_stats(model_table: DataFrame) -> DataFrame:
    fit = F.col("month_split").isin("train", "valid")
    test = F.col("month_split") == "test"
    return model_table.groupBy("taxi_type").agg(
        F.count(F.when(fit, 1)).alias("samples_train_valid"),
        F.count(F.when(test, 1)).alias("samples_test"),
        F.avg(F.when(test, F.col("tip_given").cast("double"))).alias("tip_rate_test"),
    )


def train_test_split(model_table: DataFrame) -> DataFrame:
    sets = F.when(F.col("month_split").isin("train", "valid"), "fit").otherwise("test")
    return model_table.groupBy("taxi_type", sets.alias("set")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("tip_given") == 1, 1)).alias("tipped"),
    )


def dataset_profile(model_table: DataFrame, lookup_rows: int) -> DataFrame:
    return model_table.groupBy("taxi_type").agg(
        F.lit(lookup_rows).cast("long").alias("lookup_rows"),
        F.countDistinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("model_rows"),
    )
