"""Results follow the input files and the wall clock, whatever the session has seen before."""

import datetime

import pytest
from pyspark.sql import functions as F

from farebox.operators.summaries import exact_money_mean
from farebox.plans import artifacts, trips
from farebox.streaming import loading
from farebox.streaming.trips import wall_clock_hour


def _deliver(spark, data_dir, out, month, whole_passengers=False):
    """Writes one month of both fleets as files that don't name themselves."""
    import pyarrow.parquet as pq

    for fleet in ("yellow", "green"):
        name = f"{fleet}_tripdata_2025-{month:02d}.parquet"
        table = pq.read_table(f"{data_dir}/{fleet}_trips.parquet", filters=[("source_file", "=", name)]).drop(["source_file"])
        if whole_passengers:
            k = table.column_names.index("passenger_count")
            table = table.set_column(k, "passenger_count", table["passenger_count"].cast("int64"))
        folder = out / f"{fleet}_trips.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(table, folder / name)


def test_delivered_files_are_read_with_their_own_types_and_as_they_arrive(spark, sf001, tmp_path):
    _deliver(spark, sf001, tmp_path, 1)
    _deliver(spark, sf001, tmp_path, 2, whole_passengers=True)

    def counts(data_dir):
        rows = trips.clean_trips(spark, data_dir).groupBy("source_file", "pickup_month").count().collect()
        return {r.source_file: (r.pickup_month, r["count"]) for r in rows}

    whole = counts(sf001)
    assert counts(str(tmp_path)) == {f: v for f, v in whole.items() if v[0] <= 2}
    _deliver(spark, sf001, tmp_path, 3)
    assert counts(str(tmp_path)) == {f: v for f, v in whole.items() if v[0] <= 3}


def test_an_empty_delivery_keeps_its_month(spark, sf001, tmp_path, scratch):
    import pyarrow.parquet as pq

    for month in (1, 2, 3, 4):
        _deliver(spark, sf001, tmp_path, month, whole_passengers=month == 2)
    for fleet in ("yellow", "green"):
        march = tmp_path / f"{fleet}_trips.parquet" / f"{fleet}_tripdata_2025-03.parquet"
        pq.write_table(pq.read_table(march).slice(0, 0), march)
    months = {(r.taxi_type, r.pickup_month): r.raw_rows for r in trips.file_month(spark, str(tmp_path)).collect()}
    assert len(months) == 8 and [k for k, n in months.items() if n == 0] == [("green", 3), ("yellow", 3)]
    clean = trips.clean_trips(spark, str(tmp_path))
    assert {r[0] for r in clean.select("pickup_month").distinct().collect()} == {1, 2, 4}
    report = loading.ingest_trip_files(spark, str(tmp_path), scratch)
    assert {(r.taxi_type, r.source_file): r.raw_rows for r in report.collect()} == {
        (r.taxi_type, r.source_file): r.raw_rows for r in trips.file_month(spark, str(tmp_path)).collect()}
    stored = loading.stored_clean_trips(spark, scratch).select(*clean.columns)
    assert stored.count() and stored.exceptAll(clean).isEmpty() and clean.exceptAll(stored).isEmpty()


def test_kept_tables_follow_new_files(spark, sf001, tmp_path):
    import shutil

    from farebox.plans.tables import tables_for

    shutil.copy(f"{sf001}/zone_lookup.parquet", tmp_path)
    _deliver(spark, sf001, tmp_path, 1)
    first = tables_for(spark, str(tmp_path))
    assert tables_for(spark, str(tmp_path)) is first
    _deliver(spark, sf001, tmp_path, 2)
    assert tables_for(spark, str(tmp_path)) is not first
    assert {r[0] for r in tables_for(spark, str(tmp_path)).model_table().select("pickup_month").distinct().collect()} == {1, 2}


def test_hours_ignore_clock_changes(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00' AS t").select(wall_clock_hour(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == datetime.datetime(2025, 3, 9, 2)


def test_one_huge_tip_does_not_end_a_summary(spark):
    df = spark.createDataFrame([(1e18,), (1.0,), (None,)], "tip double")
    assert df.agg(exact_money_mean("tip")).first()[0] == pytest.approx(5e17)


def test_scoring_without_a_build_fails_clearly(spark, sf001, scratch):
    with pytest.raises(FileNotFoundError, match="No complete build"):
        artifacts.score_with_stored_build(spark, sf001, scratch)
