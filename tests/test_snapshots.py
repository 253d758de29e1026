"""Snapshot names sort in the order they were issued, whatever the clock does."""

from fleetscope.sources import snapshots


def _names_for(monkeypatch, clock_readings):
    readings = iter(clock_readings)
    monkeypatch.setattr(snapshots.time, "time_ns", lambda: next(readings))
    monkeypatch.setattr(snapshots, "_last_stamp_ns", 0)
    return [snapshots.new_snapshot("/tables/serving") for _ in clock_readings]


def test_names_sort_in_issue_order_across_a_second_boundary(monkeypatch):
    second = 1_700_000_000 * 10**9
    names = _names_for(monkeypatch, [second - 1_000, second - 1, second, second + 5])
    assert sorted(names) == names


def test_names_sort_in_issue_order_when_the_clock_steps_back(monkeypatch):
    second = 1_700_000_000 * 10**9
    names = _names_for(monkeypatch, [second + 900_000_000, second + 10, second - 3 * 10**9, second + 900_000_000])
    assert sorted(names) == names
    assert len(set(names)) == len(names)


def test_each_name_takes_its_second_and_fraction_from_one_reading(monkeypatch):
    name = _names_for(monkeypatch, [1_700_000_000 * 10**9 + 123_456_789])[0]
    assert "snapshot=20231114T221320-123456789-" in name
