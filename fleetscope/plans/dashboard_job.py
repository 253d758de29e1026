"""Answer the dashboard's request log from the stored tables, one response per request.

Routes: ``/api/live`` gets the rolling summary of the five-minute window
ending at the request's minute; ``/api/batch`` where the serving table is
stored, its size and five fastest vehicles; ``/api/alerts`` the twenty newest alerts;
``/api/vehicle/<id>`` that vehicle's stats or not found; anything else is
not found. Each answer is a join on a key (window end bucket, vehicle id) or
a one-row scalar subquery, never a per-request scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators import serving as SV
from fleetscope.settings import DEFAULT_WINDOWS, Windows

RESPONSE_COLUMNS = ("request_id", "requested_at", "method", "path", "route", "status", "response")


def route_of(path: Column) -> Column:
    base = SV.requested_route(path)
    return (
        F.when(base == "/api/live", F.lit("live"))
        .when(base == "/api/batch", F.lit("batch"))
        .when(base == "/api/alerts", F.lit("alerts"))
        .when(SV.requested_vehicle(path).isNotNull(), F.lit("vehicle"))
        .otherwise(F.lit("not_found"))
    )


def answer_requests(requests: DataFrame, bucket_table: DataFrame, alerts: DataFrame, serving: DataFrame,
                    serving_list: str, stats: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Every request with its route, HTTP status and JSON response text.

    ``serving_list`` is where ``serving`` is stored; history pages refer to it.
    """
    live = SV.live_page_answers(requests, bucket_table, windows)
    batch = SV.batch_page_answers(requests, serving, serving_list, windows.top_n)
    vehicles = SV.vehicle_lookup(requests, stats).where("found").drop("found")
    newest = SV.recent_alerts(alerts, windows.recent_alerts)
    entries = F.array_sort(F.collect_list(F.struct("rank", "vehicle_id", "epoch_s", "alert")))
    alert_response = newest.agg(F.to_json(entries).alias("response")).scalar()
    alert_pages = requests.where(route_of(F.col("path")) == "alerts").select("request_id", alert_response.alias("response"))
    # Each kind of page is answered on its own key; the answers then meet their requests by id.
    answers = alert_pages
    for page in (live, batch, vehicles):
        fields = F.struct(*(c for c in page.columns if c != "request_id"))
        answers = answers.union(page.select("request_id", F.to_json(fields)))
    return requests.join(answers, "request_id", "left").select(
        "request_id",
        "requested_at",
        "method",
        "path",
        route_of(F.col("path")).alias("route"),
        F.when(F.col("response").isNull(), F.lit(404)).otherwise(F.lit(200)).alias("status"),
        F.coalesce("response", F.lit('{"error":"not found"}')).alias("response"),
    )
