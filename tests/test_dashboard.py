"""Every logged request gets its route's answer: live window, serving list, alerts, vehicle or not found."""

import json

from fleetscope.operators import live_tables as LT
from fleetscope.operators import serving as SV
from fleetscope.plans.dashboard_job import answer_requests
from tests.test_buckets import readings


def test_routes(spark):
    rows = readings(spark)
    table = LT.bucket_table(rows)
    alerts = LT.alert_rows(rows)
    serving = spark.createDataFrame(
        [("A", 101.67, 5100.0, 43.33, 2), ("B", 40.0, 2000.0, 50.0, 0)],
        "vehicle_id string, avg_speed double, max_rpm double, avg_engine_load double, overspeed_events bigint",
    )
    stats = spark.createDataFrame([("A", 101.67, 130.0, 3200.0, 5100.0), ("A B", 1.0, 1.0, 1.0, 1.0)],
                                  "vehicle_id string, avg_speed double, max_speed double, avg_rpm double, "
                                  "max_rpm double")
    at = 28401124 * 60 + 30
    requests = spark.createDataFrame(
        [(1, at, "GET", "/api/live?refresh=5000"), (2, at, "GET", "/api/batch"), (3, at, "GET", "/api/alerts"),
         (4, at, "GET", "/api/vehicle/A"), (5, at, "HEAD", "/api/vehicle/A%20B"), (6, at, "GET", "/api/vehicle/Z"),
         (7, at, "GET", "/api/vehicle/"), (8, at, "GET", "/health"), (9, 1, "GET", "/api/live")],
        "request_id bigint, at bigint, method string, path string",
    ).selectExpr("request_id", "timestamp_seconds(at) AS requested_at", "method", "path")
    got = {r.request_id: r for r in answer_requests(requests, table, alerts, serving, "lists/1", stats).collect()}
    assert [got[i].route for i in range(1, 10)] == [
        "live", "batch", "alerts", "vehicle", "vehicle", "vehicle", "not_found", "not_found", "live"]
    assert [got[i].status for i in range(1, 10)] == [200, 200, 200, 200, 200, 404, 404, 404, 200]
    live = json.loads(got[1].response)
    assert (live["avg_speed"], live["active_vehicles"]) == (71.88, 5)
    assert [v["vehicle_id"] for v in live["top_vehicles"]] == ["A", "B", "D", "E"]
    batch = json.loads(got[2].response)
    assert (batch["vehicle_list"], batch["vehicle_count"]) == ("lists/1", 2)
    assert [v["vehicle_id"] for v in batch["top_vehicles"]] == ["A", "B"]
    newest = json.loads(got[3].response)
    assert newest[0]["rank"] == 1 and len(newest) == alerts.count()
    assert json.loads(got[5].response)["vehicle_id"] == "A B"
    assert json.loads(got[9].response) == {
        "avg_speed": 0.0, "avg_rpm": 0.0, "avg_engine_load": 0.0, "fleet_health": 0.0, "active_vehicles": 0,
        "high_rpm_count": 0, "high_load_count": 0, "top_vehicles": []}


def test_live_pages_equal_the_summary_of_their_minute(spark):
    table = LT.bucket_table(readings(spark))
    first = 28401120
    requests = spark.range(first, first + 12).selectExpr(
        "id AS request_id", "timestamp_seconds(id * 60 + 59) AS requested_at", "'/api/live' AS path")
    got = {r.request_id: r for r in SV.live_page_answers(requests, table).collect()}
    assert len(got) == 12
    for minute in range(first, first + 12):
        assert tuple(got[minute])[1:] == tuple(SV.live_summary(table, minute * 60).head())
