"""Operators on small rows built here, including odd ones (nulls, NaN, ties, repeats)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from farebox.functions import features as fx
from farebox.operators import cleaning, enrich, geo, metrics, sampling, summaries
from farebox.sources import trips as trip_source
from farebox.sources import zones as zone_source

NAN = float("nan")


def _ts(*a):
    return dt.datetime(*a)


def test_feature_edge_cases(spark):
    schema = ("p timestamp_ntz, d timestamp_ntz, VendorID int, RatecodeID double, flag string, "
              "pc double, tip double, m int")
    rows = [
        (_ts(2025, 1, 6, 1, 0), _ts(2025, 1, 6, 1, 0, 30), None, None, None, None, -1.0, 9),
        (_ts(2025, 1, 12, 23, 59), _ts(2025, 1, 13, 4, 59), 2, 1.0, "", -2.0, 0.0, 10),
        (_ts(2025, 3, 9, 1, 50), _ts(2025, 3, 9, 3, 10), 7, 99.0, "Y", 2.9, None, 11),
        (_ts(2025, 1, 6, 1, 0), _ts(2025, 1, 6, 2, 0), 1, 5.0, "N", 6.0, 3.0, 13),
    ]
    df = spark.createDataFrame(rows, schema).withColumnsRenamed({"p": "pickup_datetime", "d": "dropoff_datetime"})
    out = df.select(
        fx.capped_duration().alias("dur"), fx.pickup_hour().alias("h"), fx.pickup_weekday().alias("wd"),
        fx.vendor_code().alias("v"), fx.ratecode().alias("rc"), fx.store_flag("flag").alias("f"),
        fx.passenger_bucket("pc").alias("pb"), fx.tip_given("tip").alias("tg"), fx.log_tip("tip").alias("lt"),
        fx.month_split("m").alias("ms")).collect()
    assert [r["dur"] for r in out] == [0.5, 180.0, 80.0, 60.0]
    assert [(r["h"], r["wd"]) for r in out] == [(1, 0), (23, 6), (1, 6), (1, 0)]
    assert [r["v"] for r in out] == ["-1", "2", "7", "1"]
    assert [r["rc"] for r in out] == ["99", "1", "99", "5"]
    assert [r["f"] for r in out] == ["Unknown", "Unknown", "Y", "N"]
    assert [r["pb"] for r in out] == ["Unknown", "Unknown", "2", "6+"]
    assert [(r["tg"], r["lt"]) for r in out][:3] == [(0, 0.0), (0, 0.0), (0, None)]
    assert out[3]["tg"] == 1 and abs(out[3]["lt"] - math.log(4)) < 1e-12
    assert [r["ms"] for r in out] == ["train", "valid", "test", "test"]


def test_rint_round_matches_half_even_on_doubles(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (1.105,), (2.675,)], "x double")
    got = [r[0] for r in df.select(fx.rint_round("x", 2)).collect()]
    assert got == [0.12, 1.01, 1.1, 2.68]


def test_lookup_tokens_become_null(spark):
    raw = spark.createDataFrame(
        [(1, "N/A", "Outside of NYC", "N/A"), (2, "Unknown", "NA", None), (3, "Queens", "Jamaica ", "Boro Zone")],
        zone_source.LOOKUP_RAW_SCHEMA)
    got = {r["location_id"]: r for r in zone_source.clean_lookup(raw).collect()}
    assert got[1]["borough"] is None and got[1]["zone"] == "Outside of NYC"
    assert got[2]["borough"] == "Unknown" and got[2]["zone"] is None
    assert got[3]["zone"] == "Jamaica "


def test_zone_enrich_keeps_unmatched_rows(spark):
    lookup = spark.createDataFrame([(1, None, "Outside of NYC", None), (2, "Queens", "Astoria", "Boro")],
                                   "location_id int, borough string, zone string, service_zone string")
    trips = spark.createDataFrame([(1, 2), (99, None)], "PULocationID int, DOLocationID int")
    out = {r["PULocationID"]: r for r in enrich.zone_enrich(trips, lookup).collect()}
    assert (out[1]["pickup_borough"], out[1]["pickup_zone"]) == ("Unknown", "Outside of NYC")
    assert (out[1]["dropoff_borough"], out[1]["dropoff_zone"]) == ("Queens", "Astoria")
    assert (out[99]["pickup_zone"], out[99]["dropoff_zone"]) == ("Unknown", "Unknown")


def test_borough_resolve_takes_first_borough(spark):
    options = spark.createDataFrame([("Union", "Queens"), ("Union", "Brooklyn"), ("Astoria", "Queens")],
                                    "zone string, borough string")
    reqs = spark.createDataFrame([(1, "Union", "nowhere"), (2, None, "Astoria"), (3, "union", "Union")],
                                 "request_id long, pickup_zone string, dropoff_zone string")
    out = {r["request_id"]: (r["pickup_borough"], r["dropoff_borough"])
           for r in enrich.resolve_boroughs(reqs, options).collect()}
    assert out == {1: ("Brooklyn", "Unknown"), 2: ("Unknown", "Queens"), 3: ("Unknown", "Brooklyn")}


def test_measures_average_non_null_tips(spark):
    rows = spark.createDataFrame([("y", 1, 0, 0.0, 5.0), ("y", 1, 1, 4.0, 7.0), ("y", 1, 0, None, 9.0)],
                                 "taxi_type string, pickup_month int, tip_given int, tip_amount double, "
                                 "fare_amount double")
    r = summaries.monthly_summary(rows).first()
    assert (r["trips"], r["tip_rate"], r["avg_tip_amount"], r["avg_fare_amount"]) == (3, 1 / 3, 2.0, 7.0)


@pytest.mark.parametrize("n", [4, 5, 6, 40])
def test_capped_sample_is_exact_and_partition_free(spark, n):
    cap = 5
    rows = [("a", f"f{i % 2}", i) for i in range(n)] + [("b", "g", i) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, _file_name string, _row_index long")
    one = sampling.capped_sample(df.coalesce(1), ["k"], cap, seed=42).collect()
    many = sampling.capped_sample(df.repartition(7), ["k"], cap, seed=42).collect()
    counts = {}
    for r in one:
        counts[r["k"]] = counts.get(r["k"], 0) + 1
    assert counts == {"a": min(n, cap), "b": 3}
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    assert len({(r["_file_name"], r["_row_index"]) for r in one}) == len(one)


def test_capped_sample_follows_content_not_files(spark, scratch):
    from collections import Counter

    # One row makes up most of a group; another group has few copies.
    rows = [("a", 1.5, None)] * 400 + [("a", float(k), "x") for k in range(300)] + [("b", float(k % 40), None) for k in range(90)]
    schema = "k string, fare double, note string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/one")
    spark.createDataFrame(rows[::-1], schema).repartition(7, "fare").write.parquet(f"{scratch}/two")
    for cap in (20, 60, 500):
        one, two = (Counter(map(tuple, sampling.capped_sample(spark.read.parquet(f"{scratch}/{d}"), ["k"], cap, 42).collect())) for d in ("one", "two"))
        assert one == two and one <= Counter(rows)
        assert {k: sum(n for r, n in one.items() if r[0] == k) for k in "ab"} == {"a": min(cap, 700), "b": min(cap, 90)}


def test_capped_sample_is_used_without_reading_the_input_again(spark, scratch):
    spark.createDataFrame([("a", k) for k in range(200)] + [("b", 1)], "k string, n int").write.parquet(f"{scratch}/trips")
    sample = sampling.capped_sample(spark.read.parquet(f"{scratch}/trips"), ["k"], 20, seed=42)
    assert not [f for f in sample.inputFiles() if scratch in f]
    assert sample.count() == 21


def test_preview_rows_are_repeatable(spark):
    df = spark.createDataFrame([("f", i) for i in range(50)], "_file_name string, _row_index long")
    a = sorted(map(tuple, sampling.preview_rows(df.repartition(5), 10, 42).collect()))
    b = sorted(map(tuple, sampling.preview_rows(df.coalesce(1), 10, 42).collect()))
    assert a == b and len(a) == 10


def test_exact_auc_counts_ties_half(spark):
    rows = [(1, 0.9), (1, 0.5), (1, 0.4), (0, 0.7), (0, 0.5), (0, 0.2)]
    df = spark.createDataFrame([("y", lab, s) for lab, s in rows], "k string, label int, s double")
    r = metrics.exact_auc(df, ["k"], "label", "s").first()
    assert abs(r["roc_auc"] - 11 / 18) < 1e-12 and (r["positives"], r["negatives"]) == (3, 3)
    assert metrics.exact_auc(df.where("label = 1"), ["k"], "label", "s").first()["roc_auc"] is None


def test_exact_auc_matches_brute_force_on_many_ties(spark):
    import random

    rnd = random.Random(7)
    rows = [("y", rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(400)]
    pos = [s for _, lab, s in rows if lab == 1]
    neg = [s for _, lab, s in rows if lab == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "k string, label int, s double")
    assert abs(metrics.exact_auc(df, ["k"], "label", "s").first()["roc_auc"] - want) < 1e-12
    assert abs(metrics.binned_auc(df, ["k"], "label", "s").first()["roc_auc"] - want) < 0.005


def test_threshold_metrics_zero_when_undefined(spark):
    df = spark.createDataFrame([("y", 1, 0), ("y", 0, 0)], "k string, label int, pred int")
    r = metrics.threshold_metrics(df, ["k"], "label", "pred").first()
    assert (r["precision_at_0_5"], r["recall_at_0_5"], r["f1_at_0_5"]) == (0.0, 0.0, 0.0)


def test_hurdle_combine(spark):
    df = spark.createDataFrame([(0.8, math.log(5)), (0.8, -0.1)], "p double, y double")
    c, e = metrics.hurdle_combine(F.col("p"), F.col("y"))
    got = [(round(r[0], 12), round(r[1], 12)) for r in df.select(c, e).collect()]
    assert got == [(4.0, 3.2), (0.0, 0.0)]


def _shapes(spark, feats):
    return spark.createDataFrame(feats, zone_source.SHAPES_SCHEMA)


def test_centroids_are_vertex_means_and_last_feature_wins(spark):
    square = "[[[0,0],[4,0],[4,4],[0,4],[0,0]],[[1,1],[2,1],[2,2],[1,1]]]"
    multi = "[[[[0,0],[2,0],[2,2],[0,0]]],[[[10,10],[12,10],[12,12],[10,10]]]]"
    feats = [
        (0, ("Sq", 1, "B"), ("Polygon", square)),
        (1, ("Multi", 2, "B"), ("MultiPolygon", multi)),
        (2, ("Pt", 3, "B"), ("Point", "[1,2]")),
        (3, ("Empty", 4, "B"), ("Polygon", "[]")),
        (4, ("NoGeom", 5, "B"), None),
        (5, None, ("Polygon", square)),
        (6, ("Multi", 2, "B"), ("Polygon", "[[[0,0],[0,2],[2,2],[0,0]]]")),
    ]
    shapes = _shapes(spark, feats)
    pts = geo.outer_ring_points(shapes)
    assert pts.where("feature_pos = 0").count() == 5
    assert pts.where("feature_pos = 1").count() == 8
    assert pts.where("feature_pos in (2, 3, 4, 5)").count() == 0
    got = {r["zone"]: r for r in geo.zone_centroids(shapes).collect()}
    assert set(got) == {"Sq", "Multi"}
    assert (round(got["Sq"]["lat"], 12), round(got["Sq"]["lon"], 12)) == (1.6, 1.6)
    assert got["Multi"]["feature_pos"] == 6


def test_multipolygon_centroid(spark):
    multi = "[[[[0,0],[2,0],[2,2],[0,0]]],[[[10,10],[12,10],[12,12],[10,10]]]]"
    got = geo.zone_centroids(_shapes(spark, [(0, ("M", 1, "B"), ("MultiPolygon", multi))])).first()
    assert (round(got["lat"], 12), round(got["lon"], 12)) == (5.5, 6.0)


def test_scale_and_markers(spark):
    rows = spark.createDataFrame([("a", 0.0, 1.0, 1, 1.0, 1.0), ("b", 0.5, 2.0, 1, 1.0, 1.0),
                                  ("c", 1.0, 3.0, 1, 1.0, 1.0)],
                                 "pickup_zone string, tip_rate double, avg_tip_amount double, trips long, "
                                 "lat double, lon double")
    out = {r["pickup_zone"]: r for r in geo.marker_layer(geo.scale_metric(rows, "Tip Rate", []), "Tip Rate").collect()}
    assert (out["a"]["color"], out["a"]["radius"]) == ("#6e6ec8", 8)
    assert (out["b"]["color"], out["b"]["radius"]) == ("#46af7d", 14)
    assert (out["c"]["color"], out["c"]["radius"]) == ("#1ef032", 20)
    assert out["b"]["label"] == "50.0%"
    flat = rows.withColumn("tip_rate", F.lit(0.3))
    assert {r["t"] for r in geo.scale_metric(flat, "Tip Rate", []).collect()} == {0.0}


def test_file_months_follow_sorted_names(spark):
    df = spark.createDataFrame([("y", "x_2025-04.parquet"), ("y", "x_2025-01.parquet"), ("y", "x_2025-02.parquet"),
                                ("y", "x_2025-02.parquet")], "taxi_type string, source_file string")
    got = {r["source_file"]: (r["pickup_month"], r["raw_rows"]) for r in trip_source.file_months(df).collect()}
    assert got == {"x_2025-01.parquet": (1, 1), "x_2025-02.parquet": (2, 2), "x_2025-04.parquet": (3, 1)}


def test_duplicate_rows_treat_nan_and_null_as_equal(spark):
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("x", T.DoubleType()),
                           T.StructField("y", T.StringType())])
    df = spark.createDataFrame([("f", NAN, None), ("f", NAN, None), ("f", NAN, None), ("f", 1.0, "a"),
                                ("g", 1.0, "a")], schema)
    r = cleaning.duplicate_rows(df, "yellow").collect()
    assert [(x["source_file"], x["distinct_rows"], x["extra_copies"]) for x in r] == [("f", 1, 2)]


def test_csv_lookup_and_geojson_readers(spark, scratch):
    csv_path = f"{scratch}/taxi_zone_lookup.csv"
    with open(csv_path, "w") as fh:
        fh.write('LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n264,Unknown,N/A,N/A\n'
                 '265,N/A,Outside of NYC,\n7,Queens,"Astoria ",Boro Zone\n')
    got = {r["location_id"]: r for r in zone_source.read_zone_lookup(spark, csv_path).collect()}
    assert got[264]["borough"] == "Unknown" and got[264]["zone"] is None
    assert got[265]["borough"] is None and got[265]["service_zone"] is None
    assert got[7]["zone"] == "Astoria "
    doc = ('{"type": "FeatureCollection", "features": ['
           '{"type": "Feature", "properties": {"zone": "Sq", "LocationID": 1, "borough": "B"},'
           ' "geometry": {"type": "Polygon", "coordinates": [[[0,0],[4,0],[4,4],[0,4],[0,0]]]}},'
           '{"type": "Feature", "properties": {"zone": "P", "LocationID": 2, "borough": "B"},'
           ' "geometry": {"type": "Point", "coordinates": [1, 2]}}]}')
    geo_path = f"{scratch}/zones.geojson"
    with open(geo_path, "w") as fh:
        fh.write(doc)
    shapes = zone_source.read_zone_shapes(spark, geo_path)
    assert [r["feature_pos"] for r in shapes.orderBy("feature_pos").collect()] == [0, 1]
    c = geo.zone_centroids(shapes).collect()
    assert [(r["zone"], round(r["lat"], 12), round(r["lon"], 12)) for r in c] == [("Sq", 1.6, 1.6)]
