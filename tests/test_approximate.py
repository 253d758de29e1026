"""Sketch estimates stay within their stated error of the exact counts on the given tables."""

import pytest

from fleetscope.plans import history_queries as hq
from fleetscope.plans import stream_queries as sq


def within(estimate, exact):
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_estimates(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    exact = hq.vehicle_count(spark, tables).head()[0]
    assert hq.approx_vehicle_count(spark, tables).head()[0] == exact
    buckets = {r.bucket_id: len(r.active_vehicle_ids) for r in sq.bucket_active_vehicles(spark, tables).collect()}
    approx = {r.bucket_id: r.approx_active_vehicles for r in sq.approx_bucket_active_vehicles(spark, tables).collect()}
    assert set(approx) == set(buckets)
    assert all(within(approx[b], n) for b, n in buckets.items())
    assert all(approx[b] == 0 for b, n in buckets.items() if n == 0)
    windows = {r.window_end_bucket: r.active_vehicles for r in sq.window_active_vehicles(spark, tables).collect()}
    approx_w = {r.window_end_bucket: r.approx_active_vehicles
                for r in sq.approx_window_active_vehicles(spark, tables).collect()}
    assert set(approx_w) == set(windows)
    assert all(within(approx_w[w], n) for w, n in windows.items())
