"""The two-stage model on rows built here with a planted signal (made up for the test)."""

import math
import random

import pytest
from pyspark.sql import functions as F

from farebox.modeling import hurdle
from farebox.operators import metrics


@pytest.fixture(scope="module")
def planted(spark):
    """Trips whose tip chance falls with the pickup zone and whose tip grows with the fare."""
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        zone = f"Z{rnd.randint(0, 5)}"
        fare = rnd.uniform(5, 60)
        month = rnd.randint(1, 12)
        p_tip = 0.95 - 0.12 * int(zone[1])
        tipped = rnd.random() < p_tip
        tip = round(fare * rnd.uniform(0.15, 0.25), 2) if tipped else 0.0
        rows.append((
            rnd.randint(0, 23), rnd.randint(0, 6), month, fare / 4, fare, rnd.uniform(3, 40),
            "1", "1", "1", "N", "Queens", zone, "Queens", "Z0", "yellow",
            "train" if month <= 9 else ("valid" if month == 10 else "test"),
            1, 2, tip, int(tipped), math.log1p(tip), "f.parquet", i,
        ))
    schema = ("pickup_hour int, pickup_weekday int, pickup_month int, trip_distance double, fare_amount double, "
              "trip_duration_minutes double, vendor_id string, passenger_bucket string, ratecode string, "
              "store_and_fwd_flag string, pickup_borough string, pickup_zone string, dropoff_borough string, "
              "dropoff_zone string, taxi_type string, month_split string, PULocationID int, DOLocationID int, "
              "tip_amount double, tip_given int, log_tip_amount double, _file_name string, _row_index long")
    return spark.createDataFrame(rows, schema).cache()


@pytest.fixture(scope="module")
def model(planted):
    return hurdle.fit_hurdle(planted, "yellow", hurdle.BoostSettings(max_iter=20))


def test_learns_the_planted_signal(model, planted):
    test = planted.where(F.col("month_split") == "test")
    scored = model.score(test)
    auc = metrics.exact_auc(scored, ["taxi_type"], "tip_given", "tip_probability").first()["roc_auc"]
    assert auc > 0.65
    tipped = scored.where("tip_given = 1")
    r = tipped.agg(F.sqrt(F.avg((F.col("predicted_log_tip") - F.col("log_tip_amount")) ** 2)).alias("rmse"),
                   F.stddev_pop("log_tip_amount").alias("sd")).first()
    assert r["rmse"] < 0.8 * r["sd"]
    bad = scored.where("expected_tip < 0 OR expected_tip > conditional_tip + 1e-12 "
                       "OR tip_probability < 0 OR tip_probability > 1").count()
    assert bad == 0


def test_unseen_categories_are_scored(model, planted, spark):
    odd = planted.limit(3).withColumn("pickup_zone", F.lit("Nowhere")).withColumn("vendor_id", F.lit("zz"))
    out = model.score(odd).collect()
    assert len(out) == 3 and all(0 <= r["tip_probability"] <= 1 for r in out)


def test_layout_puts_numbers_first_then_sorted_values(model):
    layout = hurdle.feature_layout(model.classifier)
    assert [f for f, _, _ in layout[:6]] == ["pickup_hour", "pickup_weekday", "pickup_month",
                                               "trip_distance", "fare_amount", "trip_duration_minutes"]
    zones = [v for f, v, _ in layout if f == "pickup_zone"]
    assert zones == sorted(zones) and len(zones) == 6
    assert [p for _, _, p in layout] == list(range(len(layout)))


def test_save_and_reload_score_the_same(model, planted, scratch):
    model.save(f"{scratch}/m")
    again = hurdle.HurdleModel.load(planted.sparkSession, f"{scratch}/m")
    a = {r["_row_index"]: r["expected_tip"] for r in model.score(planted).collect()}
    b = {r["_row_index"]: r["expected_tip"] for r in again.score(planted).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 1e-12 * max(1.0, abs(a[k])) for k in a)
    meta = hurdle.HurdleModel.metadata(planted.sparkSession, f"{scratch}/m")
    assert meta["taxi_type"] == "yellow" and len(meta["features"]) == 14


def test_one_class_fit_set_is_refused(planted):
    with pytest.raises(ValueError):
        hurdle.fit_stage(planted.where("tip_given = 1"), hurdle.CLASSIFIER, hurdle.BoostSettings(max_iter=2))
