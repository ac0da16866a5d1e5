"""Further query checks against direct computations on the sample tables."""

from __future__ import annotations

import datetime as dt
import json
import re
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from skyroute.functions.times import leg_instant
from skyroute.operators import responses as ops
from skyroute.operators.published import route_details, rows_to_json, search_columns
from skyroute.operators.segments import stale_segments, valid_segments
from skyroute.plans import published_jobs, response_jobs, segment_jobs
from skyroute.schemas import PUBLISHED_COLUMNS
from skyroute.sources.tables import read_table

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
KNOWN = {"carrier": {"code": "code", "name": "name", "shortName": "short_name"},
         "city": {"code": "code", "country": "country", "name": "name"},
         "airport": {"code": "code", "city": "city", "latitude": "latitude",
                     "longitude": "longitude", "name": "name"},
         "aircraft": {"code": "code", "name": "name", "width": "width"}}


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def landed_frame(request, spark, data_root):
    path = f"{data_root}/{request.param}"
    return path, read_table(spark, path, "schedule_responses")


def test_scan_responses(landed_frame):
    _, landed = landed_frame
    docs = landed.toPandas().drop_duplicates("response_id")
    got = {r.response_id: r for r in ops.scan_responses(landed).collect()}
    assert set(got) == set(docs.response_id)
    for rid, name, body in zip(docs.response_id, docs.file_name, docs.body):
        row = got[rid]
        try:
            ET.fromstring(body)
            ok = True
        except ET.ParseError:
            ok = False
        assert row.well_formed is ok
        assert row.body_chars == len(body)
        match = re.fullmatch(r"results([^-]+)-([^-]+)-batch([0-9]+)\.xml", name)
        assert (row.query_type, row.flight_type, row.batch_num) == (
            match.group(1), match.group(2), int(match.group(3)))


def test_dimension_elements(landed_frame):
    _, landed = landed_frame
    docs = landed.toPandas().drop_duplicates("response_id")
    expected = []
    for rid, body in zip(docs.response_id, docs.body):
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            continue
        for pos, node in enumerate(root.iter(), start=1):
            if node.tag in KNOWN:
                values = dict.fromkeys(["code", "name", "short_name", "city", "country",
                                        "latitude", "longitude", "width"])
                for attr, column in KNOWN[node.tag].items():
                    values[column] = node.attrib.get(attr)
                expected.append((rid, pos, node.tag, *values.values()))
    got = ops.dimension_elements(landed).select(
        "response_id", "pos", "tag", "code", "name", "short_name", "city", "country",
        "latitude", "longitude", "width").collect()

    def position(row):
        return row[0], row[1]

    assert sorted(map(tuple, got), key=position) == sorted(expected, key=position)


def test_rows_to_json(spark, data_root):
    published = read_table(spark, f"{data_root}/odd", "published_routes")
    rows = published.toPandas()
    got = sorted(json.dumps(json.loads(r.json), sort_keys=True)
                 for r in rows_to_json(search_columns(published)).collect())
    expected = []
    for _, r in rows.iterrows():
        duration = r.duration if r.duration is not None and DECIMAL.fullmatch(r.duration) else None
        values = {"flight_type": r.flight_type, "origin_iata": r.origin_iata,
                  "origin_country": r.origin_country, "destination_iata": r.destination_iata,
                  "destination_country": r.destination_country, "num_stops": r.num_stops,
                  "duration_hours": None if duration is None else str(float(duration)),
                  "departure_dt": r.departure_dt, "arrival_dt": r.arrival_dt,
                  "airlines": r.airline_names}
        expected.append(json.dumps({k: "" if v is None else v for k, v in values.items()},
                                   sort_keys=True))
    assert got == sorted(expected)


def test_route_details_rows_match(spark, data_root):
    published = read_table(spark, f"{data_root}/sf0.01", "published_routes")
    pair = published.groupBy("origin_country", "destination_country").count().orderBy(
        F.col("count").desc()).first()
    details = route_details(published, pair.origin_country, pair.destination_country).collect()
    assert len(details) == min(10, pair["count"])
    assert all((r.origin_country, r.destination_country) == (pair.origin_country,
                                                            pair.destination_country)
               for r in details)
    none = route_details(published, "nowhere", pair.destination_country)
    assert none.count() == 0


def test_stale_segments_by_window(spark, data_root):
    staged = read_table(spark, f"{data_root}/sf0.1", "flight_segments")
    run_date, days_after = dt.date(2026, 3, 2), 14
    got = {(r.flight_type, r.query_type, r.batch_num, r.solution_id, r.leg_seq, r.flight_id,
            r.side) for r in stale_segments(staged, run_date, days_after).collect()}
    start = dt.datetime(2026, 3, 2)
    end = start + dt.timedelta(days=15)
    expected = set()
    for r in valid_segments(staged).select("*", leg_instant("departure_time").alias("d")).collect():
        if r.d is None:
            continue
        side = "early" if r.d < start else "late" if r.d >= end else None
        if side:
            expected.add((r.flight_type, r.query_type, r.batch_num, r.solution_id, r.leg_seq,
                          r.flight_id, side))
    assert got == expected and any(s == "early" for *_, s in got)


def test_conformed_layout(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    names = [r.column_name for r in segment_jobs.conform_schema(spark, data_dir)
             .orderBy("column_position").collect()]
    assert names == PUBLISHED_COLUMNS
    rows = segment_jobs.conformed_itineraries(spark, data_dir, dt.datetime(2026, 3, 2, 4, 5, 6))
    first = rows.first()
    assert first.updated == "2026-03-02 04:05:06"
    assert all(first[c] is None for c in PUBLISHED_COLUMNS[28:49])
    assert re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}", first.departure_dt)


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    data_dir = f"{data_root}/odd"
    jobs = [segment_jobs.parse_leg_times, segment_jobs.itinerary_duration,
            published_jobs.daily_route_trend, published_jobs.typed_casts,
            response_jobs.latest_response_per_file]
    before = [sorted(map(str, job(spark, data_dir).collect())) for job in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = [sorted(map(str, job(spark, data_dir).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_quality_audit_agrees_with_the_single_reports(spark, data_root):
    from skyroute.operators import stats
    from skyroute.operators.segments import rejected_segments
    from skyroute.plans import quality_jobs
    data_dir = f"{data_root}/odd"
    staged = read_table(spark, data_dir, "flight_segments")
    audit = {(r.check, r.item): r.value for r in quality_jobs.data_quality_audit(
        spark, data_dir).collect()}
    nulls = {r.column_name: r.null_count for r in stats.null_profile(staged).collect()}
    assert {i: v for (c, i), v in audit.items() if c == "null values"} == nulls
    cleaning = stats.cleaning_audit(staged).first()
    assert audit[("cleaning", "rows removed")] == cleaning.rows_removed
    assert audit[("cleaning", "null or empty origin")] == cleaning.null_or_empty_origin
    rejected = sum(v for (c, _), v in audit.items() if c == "rejected segments")
    assert rejected == rejected_segments(staged).count()
