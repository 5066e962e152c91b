"""A forecast table that is refreshed as made-up readings arrive."""

from __future__ import annotations

import datetime as dt

from tidemark.plans.forecast_refresh import current_forecasts, refresh_forecasts

START, NOON = dt.datetime(2024, 1, 1), dt.timedelta(hours=12)
READINGS = "series_id string, ts timestamp_ntz, value double, received_at timestamp_ntz"


def arriving(series: str, days: range, value: float, delay: int = 0) -> list[tuple]:
    at = [START + dt.timedelta(days=d) for d in days]
    return [(series, day, value, day + NOON + dt.timedelta(days=delay)) for day in at]


def test_only_series_with_new_readings_are_refitted(spark, tmp_path):
    first, second = START + dt.timedelta(days=60), START + dt.timedelta(days=70)
    rows = arriving("old", range(50), 5.0) + arriving("growing", range(70), 7.0) + arriving("short", range(5), 1.0)
    rows += arriving("late", range(50), 2.0) + arriving("late", range(20, 21), 2.0, delay=42)
    readings, table = spark.createDataFrame(rows, READINGS), str(tmp_path / "forecasts")
    refresh_forecasts(readings, table, first)
    stored = {(r.series_id, r.step): tuple(r) for r in current_forecasts(spark, table).collect()}
    assert len(stored) == 90 and {r[4] for r in stored.values()} == {first}
    for _ in range(2):  # the same run again changes nothing
        refresh_forecasts(readings, table, second)
        rows = {(r.series_id, r.step): r for r in current_forecasts(spark, table).collect()}
        assert {(r.series_id, r.fitted_at) for r in rows.values()} == {("old", first), ("late", second), ("growing", second)}
        assert len(rows) == 90 and tuple(rows["old", 3]) == stored["old", 3]
        assert rows["growing", 1].ds == dt.date(2024, 3, 11) and abs(rows["growing", 30].forecast - 7) < 1e-6
