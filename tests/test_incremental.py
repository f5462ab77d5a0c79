"""Incremental and streaming jobs: arrivals in pieces, restarts and re-deliveries."""

import pytest
from pyspark.sql import functions as F
from farebox.operators import summaries
from farebox.plans.tables import TripTables
from farebox.sources import trips as trip_source
from farebox.sources.store import BatchStore, VersionedStore
from farebox.streaming import loading
from farebox.streaming import trips as stream_trips


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def _stage(spark, root, fleet, names, dest):
    for name in names:
        spark.read.parquet(str(root / "all" / fleet / name)).coalesce(1).write.mode("append").parquet(
            str(dest / fleet))


def test_upsert_replaces_redelivered_files(spark, sf001, tmp_path):
    t = TripTables(spark, sf001)
    scan = t.scan()
    files = sorted(r[0] for r in scan.select("source_file").distinct().collect())
    store = str(tmp_path / "store")
    late_half = files[len(files) // 2:]
    loading.merge_delivery(spark, scan.where(F.col("source_file").isin(late_half)), store)
    loading.merge_delivery(spark, scan.where(~F.col("source_file").isin(late_half)), store)
    first = _rows(loading.stored_monthly_summary(spark, store))
    loading.merge_delivery(spark, scan.where(F.col("source_file") == files[0]), store)
    again = _rows(loading.stored_monthly_summary(spark, store))
    want = summaries.monthly_summary(t.features(keep_ids=False))
    assert first == again == _rows(want.select("taxi_type", "pickup_month", "trips", "tip_rate",
                                               "avg_tip_amount", "avg_fare_amount"))


def test_versioned_store_shows_only_committed_runs(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "v"))
    assert store.latest() is None
    run1, dir1 = store.new_run()
    spark.range(3).write.parquet(f"{dir1}/t")
    store.commit(run1)
    run2, dir2 = store.new_run()
    spark.range(5).write.parquet(f"{dir2}/t")
    assert store.latest() == dir1
    store.commit(run2)
    assert spark.read.parquet(f"{store.latest()}/t").count() == 5


def test_batch_store_skips_replayed_batches(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "b"))
    assert store.write(0, {"x": spark.range(2)})
    assert not store.write(0, {"x": spark.range(7)})
    assert store.write(1, {"x": spark.range(3)})
    assert store.read_all("x", spark.range(1).schema).count() == 5
    assert store.read_latest("x", spark.range(1).schema).count() == 3


def test_stream_path_keeps_patterns():
    assert stream_trips.stream_path("/d/yellow_trips.parquet") == "/d/yellow_trips.parque[t]"
    assert stream_trips.stream_path("/d/landing") == "/d/landing"
    assert stream_trips.stream_path("/d/*.parquet") == "/d/*.parquet"


def test_missing_fleet_files_fail_clearly(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        trip_source.scan_trips(spark, {"yellow": str(tmp_path / "nothing-here")})
