"""History queries against DuckDB SQL that states what they return."""

import pytest

from fleetscope.plans import dashboard_queries as dq
from fleetscope.plans import history_queries as hq
from fleetscope.plans import history_sql as hsql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = {
    "history_scan": (hq.history_scan, hsql.HISTORY_SCAN_SQL),
    "record_count": (hq.record_count, hsql.RECORD_COUNT_SQL),
    "distinct_vehicles": (hq.distinct_vehicles, hsql.DISTINCT_VEHICLES_SQL),
    "vehicle_count": (hq.vehicle_count, hsql.VEHICLE_COUNT_SQL),
    "fleet_summary": (hq.fleet_summary, hsql.FLEET_SUMMARY_SQL),
    "daily_fleet_summary": (hq.daily_fleet_summary, hsql.DAILY_FLEET_SUMMARY_SQL),
    "vehicle_profile": (hq.vehicle_profile, hsql.VEHICLE_PROFILE_SQL),
    "history_batch_job": (hq.history_batch_job, hsql.VEHICLE_PROFILE_SQL),
    "serving_table_merge": (hq.serving_table_merge, hsql.VEHICLE_PROFILE_SQL),
    "vehicle_stats": (hq.vehicle_stats, hsql.VEHICLE_STATS_SQL),
    "vehicle_overspeed_count": (hq.vehicle_overspeed_count, hsql.VEHICLE_OVERSPEED_COUNT_SQL),
    "overspeed_readings": (hq.overspeed_readings, hsql.OVERSPEED_READINGS_SQL),
    "serving_preview": (hq.serving_preview, hsql.SERVING_PREVIEW_SQL),
    "top_avg_speed": (hq.top_avg_speed, hsql.TOP_AVG_SPEED_SQL),
    "top_historical": (hq.top_historical, hsql.TOP_AVG_SPEED_SQL),
    "top_max_rpm": (hq.top_max_rpm, hsql.TOP_MAX_RPM_SQL),
    "top_avg_load": (hq.top_avg_load, hsql.TOP_AVG_LOAD_SQL),
    "top_overspeed": (hq.top_overspeed, hsql.TOP_OVERSPEED_SQL),
    "health_score": (hq.health_score, hsql.HEALTH_SCORE_SQL),
    "tiered_health_score": (hq.tiered_health_score, hsql.TIERED_HEALTH_SCORE_SQL),
    "threshold_alerts": (hq.threshold_alerts, hsql.THRESHOLD_ALERTS_SQL),
    "status_flags": (hq.status_flags, hsql.STATUS_FLAGS_SQL),
    "vehicle_alert_counts": (hq.vehicle_alert_counts, hsql.VEHICLE_ALERT_COUNTS_SQL),
    "vehicle_health_profile": (hq.vehicle_health_profile, hsql.VEHICLE_HEALTH_PROFILE_SQL),
    "history_bucket_metrics": (hq.history_bucket_metrics, hsql.HISTORY_BUCKET_METRICS_SQL),
    "build_events": (hq.build_events, hsql.BUILD_EVENTS_SQL),
    "vehicle_lookup": (dq.vehicle_lookup, hsql.VEHICLE_LOOKUP_SQL),
    "idling_report": (hq.idling_report, hsql.IDLING_REPORT_SQL),
    "vehicle_avg_speed": (hq.vehicle_avg_speed, hsql.VEHICLE_AVG_SPEED_SQL),
    "vehicle_max_rpm": (hq.vehicle_max_rpm, hsql.VEHICLE_MAX_RPM_SQL),
    "vehicle_avg_load": (hq.vehicle_avg_load, hsql.VEHICLE_AVG_LOAD_SQL),
    "trip_profile": (hq.trip_profile, hsql.TRIP_PROFILE_SQL),
    "vehicle_daily_profile": (hq.vehicle_daily_profile, hsql.VEHICLE_DAILY_PROFILE_SQL),
    "speeding_hotspots": (hq.speeding_hotspots, hsql.SPEEDING_HOTSPOTS_SQL),
    "fleet_health_trend": (hq.fleet_health_trend, hsql.FLEET_HEALTH_TREND_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, data_root, scale, name):
    query, sql = CASES[name]
    tables = f"{data_root}/{scale}"
    # Sums of doubles differ in their last bits between engines; compare them to 6 places.
    assert_same_rows(spark_rows(query(spark, tables)), duckdb_rows(sql, tables))
