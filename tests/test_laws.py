"""Stated laws of the estimating and scoring jobs, checked on the sf0.01 tables
against brute-force answers computed here."""

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.plans import evaluation, maps, models, summaries, trips
from farebox.plans.tables import tables_for
from farebox.streaming import requests as stream_requests


@pytest.fixture(scope="module")
def feats(spark, sf01):
    return tables_for(spark, sf01).features(keep_ids=False).toPandas()


def test_tip_quantiles_rank_within_one_percent(spark, sf01, feats):
    got = trips.tip_quantiles(spark, sf01).toPandas()
    tipped = feats[feats.tip_amount > 0]
    for _, r in got.iterrows():
        vals = np.sort(tipped[(tipped.taxi_type == r.taxi_type) & (tipped.pickup_month == r.pickup_month)].tip_amount)
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert v in vals and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_route_count_within_five_percent(spark, sf01):
    clean = tables_for(spark, sf01).clean(keep_ids=False).toPandas()
    got = trips.approx_route_count(spark, sf01).toPandas()
    for _, r in got.iterrows():
        g = clean[(clean.taxi_type == r.taxi_type) & (clean.pickup_month == r.pickup_month)]
        exact = len(set(zip(g.PULocationID.fillna(-1), g.DOLocationID.fillna(-1))))
        assert r.trips == len(g) and abs(r.routes - exact) <= 0.05 * exact


def test_binned_auc_close_to_exact(spark, sf01):
    exact = {r.taxi_type: r for r in evaluation.roc_auc(spark, sf01).collect()}
    for r in evaluation.roc_auc_binned(spark, sf01).collect():
        e = exact[r.taxi_type]
        assert (r.positives, r.negatives) == (e.positives, e.negatives)
        assert abs(r.roc_auc - e.roc_auc) <= 0.005


def test_sampled_zone_rates_within_error_bars(spark, sf01):
    exact = {(r.taxi_type, r.pickup_borough, r.pickup_zone): r.tip_rate
             for r in summaries.full_zone_summary(spark, sf01).collect()}
    for r in trips.sampled_zone_tip_rate(spark, sf01).collect():
        if r.sampled >= 400:
            assert abs(r.tip_rate - exact[(r.taxi_type, r.pickup_borough, r.pickup_zone)]) <= 4 * r.stderr + 0.01


def test_centroids_match_brute_force(spark, sf01):
    shapes = tables_for(spark, sf01).shapes().toPandas()
    want = {}
    for _, f in shapes.sort_values("feature_pos").iterrows():
        if f.properties is None or f.geometry is None or f.properties["zone"] is None:
            continue
        kind, raw = f.geometry["type"], f.geometry["coordinates"]
        try:
            coords = json.loads(raw) if raw else None
        except ValueError:
            coords = None
        if not coords:
            continue
        if kind == "Polygon":
            pts = coords[0]
        elif kind == "MultiPolygon":
            pts = [p for part in coords if part for p in part[0]]
        else:
            continue
        if pts:
            want[f.properties["zone"]] = (np.mean([p[1] for p in pts]), np.mean([p[0] for p in pts]))
    got = {r.zone: (r.lat, r.lon) for r in maps.zone_centroids(spark, sf01).collect()}
    assert got.keys() == want.keys()
    for z, (lat, lon) in want.items():
        assert abs(got[z][0] - lat) < 1e-9 and abs(got[z][1] - lon) < 1e-9


def test_metric_scale_lies_in_unit_interval(spark, sf01):
    ts = [r.t for r in maps.metric_scale(spark, sf01).collect()]
    assert ts and all(0.0 <= t <= 1.0 for t in ts)


def test_model_quality_and_scoring_laws(spark, sf01):
    ev = {r.taxi_type: r for r in models.hurdle_metrics(spark, sf01).collect()}
    reg = models.tip_regressor(spark, sf01).toPandas()
    for fleet, r in ev.items():
        assert r.roc_auc >= 0.58
        sd = reg[reg.taxi_type == fleet].log_tip_amount.std(ddof=0)
        assert r.rmse_log_tip <= 0.8 * sd
    scored = models.score_test_trips(spark, sf01).toPandas()
    assert ((scored.expected_tip >= 0) & (scored.expected_tip <= scored.conditional_tip + 1e-12)).all()
    for fleet, g in scored.groupby("taxi_type"):
        assert abs(g.expected_tip.mean() - g.tip_amount.mean()) <= 0.15 * g.tip_amount.mean()


def test_request_scores_once_per_id_and_rounded_detail(spark, sf01):
    s = models.score_tip_requests(spark, sf01).toPandas()
    assert s.request_id.is_unique and set(s.taxi_type) <= {"yellow", "green"}
    detail = models.prediction_detail(spark, sf01).toPandas()
    assert len(detail) == 3 * len(s)
    p = detail[detail.metric == "Tip probability"].set_index("request_id").value
    assert (abs(p - s.set_index("request_id").tip_probability.round(4).loc[p.index]) <= 1e-4 + 1e-12).all()


def test_streamed_request_scores_equal_batch(spark, sf01, scratch):
    batch = {r.request_id: r.expected_tip for r in models.score_tip_requests(spark, sf01).collect()}
    streamed = stream_requests.streaming_request_scoring(spark, sf01, scratch).collect()
    assert len(streamed) == len(batch)
    assert all(abs(batch[r.request_id] - r.expected_tip) <= 1e-9 for r in streamed)


def test_model_roundtrip_scores_identically(spark, sf01):
    rows = models.model_roundtrip(spark, sf01).collect()
    assert rows and all(abs(r.tip_probability_before - r.tip_probability_after) <= 1e-12 and
                        abs(r.expected_tip_before - r.expected_tip_after) <= 1e-12 * max(1, r.expected_tip_before)
                        for r in rows)


def test_sample_rows_are_model_rows(spark, sf01):
    sample = summaries.sample_rows(spark, sf01)
    model = tables_for(spark, sf01).model_table()
    assert sample.count() == 500 and sample.exceptAll(model).count() == 0


def test_metrics_document_round_trip(spark, sf01):
    got = {(r.taxi_type, r.metric): r.value for r in evaluation.metrics_json_export(spark, sf01).collect()}
    auc = {r.taxi_type: r.roc_auc for r in evaluation.roc_auc(spark, sf01).collect()}
    for fleet, v in auc.items():
        assert abs(got[(fleet, "roc_auc")] - v) < 1e-12
    assert len(got) == 2 * 6


def test_summary_roundtrip_keeps_text(spark, sf01):
    from farebox.plans import artifacts

    back = artifacts.summary_roundtrip(spark, sf01)
    zs = summaries.zone_summary(spark, sf01)
    assert back.exceptAll(zs).count() == 0 and zs.exceptAll(back).count() == 0
    assert back.where(F.col("pickup_zone").isNull()).count() == 0


def test_preview_is_the_same_in_another_file_layout(spark, sf01, tmp_path):
    for table in ("yellow_trips", "green_trips", "zone_lookup"):
        rows = spark.read.parquet(f"{sf01}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    before, after = (Counter(map(str, summaries.sample_rows(spark, d).collect())) for d in (sf01, str(tmp_path)))
    assert before == after and before.total() == 500


def test_metrics_read_only_the_test_months(spark, sf01, capsys):
    evaluation.threshold_metrics(spark, sf01).explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) >= 2 and all("source_file" in line for line in pushed if "fare_amount" in line)
