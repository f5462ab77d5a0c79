"""Reports on where models fail and on values they never saw, against brute force."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.modeling import hurdle
from farebox.operators import drift, subgroups
from farebox.plans import models, requests
from farebox.plans.tables import tables_for
from tests.oracle import assert_same_rows, duck


def area(pairs):
    """ROC-AUC of (label, score) pairs, counted pair by pair."""
    ones, zeros = ([s for y, s in pairs if y == k] for k in (1, 0))
    if not ones or not zeros:
        return None
    return sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_subgroups_and_bands_match_brute_force(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["yellow", "green"]), rng.choice(["A", "A", "A", "B", "", None]), rng.randrange(3), rng.randrange(2),
             rng.choice([0.0, 1.0, 0.35, rng.random()]), rng.choice([None, 0.0, rng.random() * 9]), rng.random()) for _ in range(800)]
    rows += [("green", "one class", 5, 1, 0.5, None, 1.0)] * 3
    df = spark.createDataFrame(rows, "taxi_type string, zone string, hour int, tip_given int, tip_probability double, tip_amount double, expected_tip double")
    groups, bands = defaultdict(list), defaultdict(list)
    for r in rows:
        groups[r[0], "zone", r[1]].append(r)
        groups[r[0], "hour", str(r[2])].append(r)
        bands[r[0], min(int(20 * r[4]), 19)].append(r)
    mean = lambda xs: sum(xs) / len(xs) if xs else None
    close = lambda x: x if x is None else pytest.approx(x)
    got = subgroups.subgroup_quality(df, ("zone", "hour")).collect()
    assert len(got) == len(groups)
    for r in got:
        own = groups[r.taxi_type, r.feature, r.value]
        tipped = [x for x in own if x[5] is not None]
        assert r[3:] == (len(own), close(mean([x[3] for x in own])), close(mean([x[4] for x in own])), close(area([(x[3], x[4]) for x in own])),
                         close(mean([x[5] for x in tipped])), close(mean([x[6] for x in tipped])))
    got = subgroups.calibration_bands(df).collect()
    assert {(r.taxi_type, r.band): r.rows for r in got} == {k: len(v) for k, v in bands.items()}
    for r in got:
        assert r.band / 20 <= r.mean_probability <= (r.band + 1) / 20 and r.tip_rate == pytest.approx(mean([x[3] for x in bands[r.taxi_type, r.band]]))


def test_reports_cover_all_test_trips(spark, sf01):
    trips = tables_for(spark, sf01).test_features().groupBy("taxi_type").agg(F.count("*"), F.avg("tip_given")).collect()
    whole = {r[0]: (r[1], r[2]) for r in trips}
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    for r in models.evaluate_subgroups(spark, sf01).collect():
        for k, v in enumerate((r.rows, r.rows * r.tip_rate, r.rows * r.mean_probability)):
            sums[r.taxi_type, r.feature][k] += v
        assert r.value is not None and (r.rows < 10_000 or abs(r.mean_probability - r.tip_rate) <= 0.03)
    assert len(sums) == 20
    for (fleet, _), (rows, tipped, probability) in sums.items():
        assert (rows, tipped / rows) == (whole[fleet][0], pytest.approx(whole[fleet][1]))
        assert probability == pytest.approx(sums[fleet, "pickup_hour"][2])
    for fleet, (rows, rate) in whole.items():
        bands = models.tip_calibration(spark, sf01).where(F.col("taxi_type") == fleet).collect()
        assert sum(r.rows for r in bands) == rows and sum(r.rows * r.tip_rate for r in bands) / rows == pytest.approx(rate)
        assert rows < 10_000 or sum(r.rows * abs(r.mean_probability - r.tip_rate) for r in bands) / rows <= 0.03


def test_layout_is_that_of_the_fitted_models(spark, sf01):
    slots = defaultdict(list)
    for r in models.encode_features(spark, sf01).collect():
        slots[r.taxi_type, r.stage].append((r.feature, r.value, r.position))
    fitted = models.fleet_models(spark, sf01)
    assert len(slots) == 4
    for (fleet, stage), found in slots.items():
        pipeline = fitted[fleet].classifier if stage == hurdle.CLASSIFIER else fitted[fleet].regressor
        assert sorted(found, key=lambda s: s[2]) == hurdle.feature_layout(pipeline)


def test_unseen_values_are_counted_per_utc_day(spark):
    seen = spark.createDataFrame([("yellow", "pickup_zone", "A"), ("yellow", "dropoff_zone", "B"), ("green", "pickup_zone", "B")] + [
        ("yellow", c, "1") for c in drift.CATEGORIES], "taxi_type string, feature string, value string")
    day = "2025-03-01"
    rows = [("yellow", f"{day} 23:59:59Z", "A", "B", "1", "1"), ("yellow", f"{day} 00:00:00Z", "A", "b", "1", "1"), ("yellow", f"{day} 00:00:00Z", "A", "B", "1", None),
            ("yellow", f"{day} 12:00:00Z", "B", "B", "2", "1"), ("yellow", "2025-03-02 00:00:00Z", "A", "B", "1", "1"), ("green", f"{day} 12:00:00Z", "B", "B", "1", "1")]
    df = spark.createDataFrame(rows, "taxi_type string, at string, pickup_zone string, dropoff_zone string, vendor_id string, ratecode string").select(
        "*", F.col("at").cast("timestamp").alias("requested_at"), F.lit("1").alias("passenger_bucket"), F.lit("1").alias("store_and_fwd_flag"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {(r.taxi_type, str(r.request_date)): r[2:] for r in drift.unseen_shares(df, seen).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {("yellow", day): (4, 2, 2, 0.75), ("yellow", "2025-03-02"): (1, 0, 0, 0.0), ("green", day): (1, 1, 1, 1.0)}


def test_drift_and_layout_match_reference_sql(spark, sf01):
    con = duck(sf01)
    assert_same_rows(requests.request_drift_report(spark, sf01), con, requests.REQUEST_DRIFT_REPORT_SQL)
    assert_same_rows(models.encode_features(spark, sf01), con, models.ENCODE_FEATURES_SQL)


def test_only_rows_with_a_repeated_hash_are_compared_in_full(spark):
    from farebox.operators import cleaning

    nan = float("nan")
    rows = [("a", nan, None), ("a", nan, None), ("a", 0.0, 1), ("a", -0.0, 1), ("a", 0.0, 2), ("b", 1.0, 1), ("b", 1.0, None)]
    report = cleaning.duplicate_rows(spark.createDataFrame(rows, "source_file string, x double, y int"), "yellow")
    assert [tuple(r) for r in report.collect()] == [("yellow", "a", 2, 2)]
    assert "LeftSemi" in report._jdf.queryExecution().optimizedPlan().toString()
