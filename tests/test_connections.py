"""Connections and service history against brute force and day-by-day runs."""

from __future__ import annotations

import collections
import datetime as dt
import math

from skyroute.operators import connections, service
from skyroute.sources.tables import read_table


def test_layovers_match_a_walk_over_each_itinerary(spark, data_root):
    segments = read_table(spark, f"{data_root}/sf0.01", "flight_segments")
    journeys = collections.defaultdict(list)
    for r in connections.itinerary_legs(segments).collect():
        journeys[r[:4]].append((r.departs, r.leg_seq, r.arrives is None, r.arrives or 0, r.flight_id,
                                r.origin, r.destination))
    minutes, using = collections.defaultdict(list), collections.defaultdict(set)
    for key, legs in journeys.items():
        legs.sort()
        for a, b in zip(legs, legs[1:]):
            if a[6] == b[5] and not a[2] and b[0] >= a[3]:
                minutes[a[6]].append((b[0] - a[3]) / 60)
                using[a[6]].add(key)
    got = {r.airport: r for r in connections.layover_airports(segments).collect()}
    assert got.keys() == minutes.keys()
    for airport, values in minutes.items():
        values.sort()
        row, n = got[airport], len(values)
        assert (row.connections, row.itineraries) == (n, len(using[airport]))
        for share, value in ((0.1, row.p10_minutes), (0.5, row.p50_minutes), (0.9, row.p90_minutes)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert min(abs(i - math.ceil(share * n)) for i in ranks) <= max(1, 0.01 * n)


def test_history_day_by_day_equals_all_at_once(spark, tmp_path):
    def published(day: int, *pairs: str):
        return spark.createDataFrame([(p[0], p[1], f"2026-03-{day:02} 06:00:00") for p in pairs],
                                     "origin_iata string, destination_iata string, updated string")

    days = [published(1, "AB", "AC"), published(2, "AB", "AB"), published(5, "AC", "AB"), published(6, "AC")]
    steps, whole = str(tmp_path / "steps"), str(tmp_path / "whole")
    service.record_run_days(published(1, "XY"), steps)  # replaced by the same day's rerun
    for day in days:
        service.record_run_days(day, steps)
    service.record_run_days(days[0].union(days[1]).union(days[2]).union(days[3]), whole)
    rows = sorted(service.service_periods(spark, steps).collect())
    assert rows == sorted(service.service_periods(spark, whole).collect())
    date = dt.date
    assert [tuple(r) for r in rows] == [
        ("A", "B", date(2026, 3, 1), date(2026, 3, 5), 3, 4, False),
        ("A", "C", date(2026, 3, 1), date(2026, 3, 1), 1, 1, False),
        ("A", "C", date(2026, 3, 5), date(2026, 3, 6), 2, 2, True)]
