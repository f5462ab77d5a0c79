"""Chosen rounds, thresholds and tip ranges on rows with a planted signal (made up for the test)."""

import math
import random

import pytest
from pyspark.sql import functions as F

from farebox.modeling import hurdle, ranges


def test_rounds_end_ten_after_the_lowest_loss():
    assert hurdle.rounds_with_patience([3, 2, 1] + [1] * 30) == (13, 3)
    assert hurdle.rounds_with_patience([5 - k / 100 for k in range(150)]) == (150, 150)
    assert hurdle.rounds_with_patience([2, 1, 3]) == (3, 2)


@pytest.fixture(scope="module")
def trips(spark):
    """A zone decides how often riders tip, the fare how much, and one zone's tips vary widely."""
    rng = random.Random(3)
    rows = []
    for _ in range(9000):
        zone, fare, month = rng.randrange(4), rng.uniform(5, 60), rng.choice([*range(1, 13), *[10] * 8])
        tipped = rng.random() < 0.95 - 0.2 * zone
        tip = fare * math.exp(rng.gauss(-1.6, 0.4 if zone == 1 else 0.1)) if tipped else 0.0
        rows.append((rng.randrange(24), rng.randrange(7), month, fare / 4, fare, 9.0, "1", "1", "1", "N", "Q", f"Z{zone}", "Q", "Z0",
                     "train" if month < 10 else "valid" if month == 10 else "test", tip, int(tipped), math.log1p(tip)))
    columns = ["pickup_hour int", "pickup_weekday int", "pickup_month int", "trip_distance double", "fare_amount double",
               "trip_duration_minutes double", *(f"{c} string" for c in hurdle.CATEGORICAL_FEATURES),
               "month_split string", "tip_amount double", "tip_given int", "log_tip_amount double"]
    return spark.createDataFrame(rows, ", ".join(columns)).cache()


def test_ranges_hold_eight_in_ten_tips_in_every_zone(trips):
    tipped = trips.where("tip_given = 1")
    found = ranges.fit_ranges(tipped).add_to(tipped.where("month_split = 'test'"))
    assert found.where("NOT (0 <= tip_low AND tip_low <= tip_high)").count() == 0
    inside = F.avg(F.col("tip_amount").between(F.col("tip_low"), F.col("tip_high")).cast("int"))
    by_zone = {r[0]: r[1:] for r in found.groupBy("pickup_zone").agg(inside, F.avg(F.log1p("tip_high") - F.log1p("tip_low"))).collect()}
    assert all(0.65 <= share <= 0.93 for share, _ in by_zone.values())
    assert by_zone["Z1"][1] > 1.5 * by_zone["Z0"][1]


def test_a_fit_task_never_holds_many_rows(spark):
    row = spark.range(1).select(*[F.lit(1).alias(c) for c in hurdle.ROW_CONTENT])
    assert hurdle.in_fit_order(row, 16_000_000).rdd.getNumPartitions() == 64
