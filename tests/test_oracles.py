"""Each job against its DuckDB reference SQL on the sf0.01 tables."""

import pytest

from farebox.plans import evaluation, requests, summaries, trips
from tests.oracle import assert_same_rows, duck

CASES = [
    (trips.trip_scan, trips.TRIP_SCAN_SQL, False),
    (trips.file_month, trips.FILE_MONTH_SQL, False),
    (trips.zone_lookup_clean, trips.ZONE_LOOKUP_CLEAN_SQL, False),
    (trips.clean_trips, trips.CLEAN_TRIPS_SQL, False),
    (trips.trip_features, trips.TRIP_FEATURES_SQL, False),
    (trips.zone_enrich, trips.ZONE_ENRICH_SQL, False),
    (trips.capped_sample, trips.CAPPED_SAMPLE_SQL, False),
    (trips.data_quality_report, trips.DATA_QUALITY_REPORT_SQL, False),
    (trips.quarantine_rejected_trips, trips.QUARANTINE_REJECTED_TRIPS_SQL, False),
    (trips.duplicate_trip_report, trips.DUPLICATE_TRIP_REPORT_SQL, False),
    (trips.late_trip_report, trips.LATE_TRIP_REPORT_SQL, False),
    (trips.lookup_coverage, trips.LOOKUP_COVERAGE_SQL, False),
    (trips.zone_name_conflicts, trips.ZONE_NAME_CONFLICTS_SQL, False),
    (summaries.prepare_model_table, summaries.PREPARE_MODEL_TABLE_SQL, False),
    (summaries.monthly_summary, summaries.MONTHLY_SUMMARY_SQL, True),
    (summaries.hourly_summary, summaries.HOURLY_SUMMARY_SQL, True),
    (summaries.zone_summary, summaries.ZONE_SUMMARY_SQL, True),
    (summaries.zone_options, summaries.ZONE_OPTIONS_SQL, True),
    (summaries.dataset_profile, summaries.DATASET_PROFILE_SQL, False),
    (summaries.split_stats, summaries.SPLIT_STATS_SQL, False),
    (summaries.train_test_split, summaries.TRAIN_TEST_SPLIT_SQL, False),
    (summaries.monthly_trend, summaries.MONTHLY_TREND_SQL, True),
    (summaries.hourly_trend, summaries.HOURLY_TREND_SQL, True),
    (summaries.top_zones, summaries.TOP_ZONES_SQL, True),
    (summaries.borough_zones, summaries.BOROUGH_ZONES_SQL, True),
    (summaries.monthly_summary_full, summaries.MONTHLY_SUMMARY_FULL_SQL, True),
    (summaries.weekday_hour_summary, summaries.WEEKDAY_HOUR_SUMMARY_SQL, False),
    (summaries.borough_flow_summary, summaries.BOROUGH_FLOW_SUMMARY_SQL, False),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL, False),
    (evaluation.threshold_metrics, evaluation.THRESHOLD_METRICS_SQL, False),
    (evaluation.regression_metrics, evaluation.REGRESSION_METRICS_SQL, False),
    (evaluation.hurdle_arithmetic, evaluation.HURDLE_ARITHMETIC_SQL, False),
    (evaluation.fleet_month_metrics, evaluation.FLEET_MONTH_METRICS_SQL, False),
    (requests.dedup_requests, requests.DEDUP_REQUESTS_SQL, False),
    (requests.borough_resolve, requests.BOROUGH_RESOLVE_SQL, False),
    (requests.request_features, requests.REQUEST_FEATURES_SQL, False),
    (requests.validate_requests, requests.VALIDATE_REQUESTS_SQL, False),
]


@pytest.fixture(scope="module")
def con(sf01):
    c = duck(sf01)
    yield c
    c.close()


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf01, con, job, query, ordered):
    assert_same_rows(job(spark, sf01), con, query, ordered=ordered)
