"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt
import json
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from skyroute.functions.times import elapsed_seconds, hours_half_up, leg_instant, leg_offset_minutes
from skyroute.operators import itineraries as roll
from skyroute.operators import requests, responses, search
from skyroute.operators.published import airline_duration_stats
from skyroute.schemas import PUBLISHED_COLUMNS, TABLE_SCHEMAS

# A made-up schedule response, written for these tests.
GOLDEN_RESPONSE = """<result>
  <data>
    <carrier code="ZZ" name="Zed Air" shortName="Zed"/>
    <city code="ROM" country="IT" name="Rome"/>
    <city code="ADD" country="ET" name="Addis Ababa"/>
    <city code="NBO" country="KE" name="Nairobi"/>
    <airport code="FCO" city="ROM" name="Fiumicino" latitude="41.80" longitude="12.25"/>
    <airport code="ADD" city="ADD" name="Bole" latitude="8.98" longitude="38.80"/>
    <airport code="NBO" city="NBO" name="Kenyatta" latitude="-1.32" longitude="36.93"/>
  </data>
  <itineraryFullDetail>
    <solution>
      <flight carrier="ZZ" number="007"/>
      <leg origin="FCO" destination="ADD" departure="2025-03-27T23:00+01:00" arrival="2025-03-28T07:00+03:00">
        <aircraft code="W1" name="Wide One" width="wide"/>
      </leg>
      <flight carrier="ZZ" number="12"/>
      <leg origin="ADD" destination="NBO" departure="2025-03-28T08:15+03:00" arrival="2025-03-28T10:20+03:00">
        <aircraft code="N1" name="Narrow One" width="narrow"/>
      </leg>
    </solution>
    <solution>
      <flight carrier="ZZ" number="30"/>
      <leg origin="FCO" destination="NBO" departure="2025-03-27T10:00+01:00" arrival="2025-03-27T19:00+03:00">
        <aircraft code="W1" name="Wide One" width="wide"/>
      </leg>
    </solution>
    <solution>
      <flight carrier="ZZ" number="99"/>
      <leg origin="FCO" destination="NBO" departure="2025-03-27T11:00+01:00">
        <aircraft code="W1" name="Wide One" width="wide"/>
      </leg>
    </solution>
  </itineraryFullDetail>
</result>"""


def _responses(spark, rows):
    schema = TABLE_SCHEMAS["schedule_responses"]
    df = spark.createDataFrame(
        [(rid, name, dt.datetime(2025, 3, 20, 4, 0, rid), body) for rid, name, body in rows],
        schema)
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def _countries(spark):
    return spark.createDataFrame([(1, "IT", "Italy"), (2, "ET", "Ethiopia"), (3, "KE", "Kenya")],
                                 TABLE_SCHEMAS["country_codes"])


def test_golden_segments(spark):
    df = _responses(spark, [(1, "resultsORIGIN-J-batch1.xml", GOLDEN_RESPONSE)])
    rows = responses.xml_segments(df).orderBy("solution_id", "seq").collect()
    assert [(r.solution_id, r.seq, r.flight_id, r.valid) for r in rows] == [
        (1, 1, "ZZ007", True), (1, 2, "ZZ12", True), (2, 1, "ZZ30", True), (3, 1, "ZZ99", False)]
    assert rows[3].origin == "" and rows[3].departure_time is None
    candidates = responses.ingest_candidates(df).collect()
    assert sorted(r.reason or "" for r in candidates) == ["", "", "", "missing arrival"]


def test_solution_number_alone_merges_batches(spark, tmp_path):
    """The same response landed as batch 2: four itineraries on the full key,
    two (of 4 and 2 legs) on the solution number alone."""
    df = _responses(spark, [(1, "resultsORIGIN-J-batch1.xml", GOLDEN_RESPONSE),
                            (2, "resultsORIGIN-J-batch2.xml", GOLDEN_RESPONSE)])
    segments = responses.ingest_segments(responses.ingest_candidates(df))
    airports = spark.createDataFrame(
        [("FCO", "Fiumicino", "IT", "41.80", "12.25"), ("ADD", "Bole", "ET", "8.98", "38.80"),
         ("NBO", "Kenyatta", "KE", "-1.32", "36.93")],
        "code string, name string, country_code string, latitude string, longitude string")
    carriers = spark.createDataFrame([("ZZ", "Zed Air")], "code string, name string")
    from skyroute.operators.enrich import enrich_with
    enriched = enrich_with(segments, airports, carriers)
    assert roll.itineraries(enriched).count() == 4
    merged = roll.itineraries_by_solution_id(enriched).orderBy("solution_id").collect()
    assert [(r.solution_id, r.num_legs) for r in merged] == [(1, 4), (2, 2)]


@pytest.mark.parametrize("start,end,hours", [
    ("2025-03-27 14:55:00+01:00", "2025-04-14 00:50:00+03:00", 415.92),
    ("2025-04-16 22:10:00+02:00", "2025-04-22 20:00:00+03:00", 140.83),
])
def test_published_durations(spark, start, end, hours):
    df = spark.createDataFrame([(start, end)], "a string, b string")
    got = df.select(hours_half_up(elapsed_seconds(leg_instant("a"), leg_instant("b")))).first()[0]
    assert got == hours


def test_leg_time_forms(spark):
    texts = ["2025-03-27 14:55:00+01:00", "2025-03-27T14:55+01:00", "2025-03-27T14:55Z",
             "2025-03-27T14:55", "2026-03-14 05:12:09.412337", "", None, "2025-02-30T10:00+00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(leg_instant("t").alias("i"), leg_offset_minutes("t").alias("o")).collect()
    assert rows[0].i == dt.datetime(2025, 3, 27, 13, 55) and rows[0].o == 60
    assert rows[1].i == dt.datetime(2025, 3, 27, 13, 55)
    assert rows[2].i == dt.datetime(2025, 3, 27, 14, 55) and rows[2].o == 0
    assert all(r.i is None and r.o is None for r in rows[3:])


def test_request_batches_of_fifteen(spark):
    # A made-up airport sheet: 31 origin codes, one destination, one bad flag.
    roles = spark.createDataFrame([(i + 1, f"A{i:02d}", "X", None) for i in range(31)]
                                  + [(40, "DST", None, "X"), (41, "BAD", "x", None)],
                                  TABLE_SCHEMAS["airport_roles"])
    batches = requests.request_batches(roles).filter("query_type = 'ORIGIN'").orderBy("batch_num")
    assert [(r.batch_num, len(r.codes), r.secondary_count) for r in batches.collect()] == [
        (1, 15, 1), (2, 15, 1), (3, 1, 1)]
    single = requests.request_batches(roles, batching=False).filter("query_type = 'ORIGIN'")
    assert [len(r.codes) for r in single.collect()] == [31]


def test_scalar_parameters_must_be_single(spark):
    # Made-up parameter rows for this test.
    params = spark.createDataFrame(
        [(1, "daysAfter", None, "14"), (2, "notes", None, "a"), (3, "notes", None, "b")],
        TABLE_SCHEMAS["search_parameters"])
    assert requests.parameter_value(params, "daysAfter").first().value == "14"
    with pytest.raises(Exception):
        requests.parameter_value(params, "notes").collect()
    with pytest.raises(Exception):
        requests.parameter_value(params, "maxStopCount").collect()


@pytest.mark.parametrize("rows,expected", [
    ([(1, "A", None)], ["F", "H", "J", "L"]),
    ([(1, "Z", "X"), (2, "h", "X")], ["F", "H", "J", "L"]),
    ([(1, "Q", "X"), (2, "C", "X"), (3, "Q", "X"), (4, "D", "x")], ["Q", "C"]),
])
def test_selected_service_types(spark, rows, expected):
    sheet = spark.createDataFrame(rows, TABLE_SCHEMAS["service_types"])
    got = requests.selected_service_types(sheet).orderBy("position").collect()
    assert [r.code for r in got] == expected


def test_request_xml_parses_back(spark):
    # Made-up sheets for this test; one value needs escaping.
    roles = spark.createDataFrame([(1, "AAA", "X", "X"), (2, "BBB", "X", None),
                                   (3, "CCC", None, "X")], TABLE_SCHEMAS["airport_roles"])
    params = spark.createDataFrame(
        [(1, "search", "channel", "a&b"), (2, "search", "channel", "night"),
         (3, "search", "dropped", None), (4, "searchControl", "maxSolutions", "250"),
         (5, "minConnectionTime", None, "45"), (6, "maxStopCount", None, "3"),
         (7, "daysAfter", None, "14"), (8, "summarizer", None, "itineraryFullDetail")],
        TABLE_SCHEMAS["search_parameters"])
    grid = requests.request_grid(requests.request_batches(roles), ["J"])
    rendered = requests.render_requests(grid, requests.request_settings(params),
                                        dt.date(2026, 3, 2))
    docs = {r.query_type: ET.fromstring(r.xml) for r in rendered.collect()}
    origin = docs["ORIGIN"]
    assert origin.attrib == {"channel": "night"}
    control = origin.find("inputs/searchControl")
    assert control.attrib == {"maxSolutions": "250"}
    assert control.find("permittedServiceType").text == "J"
    sl = control.find("slice")
    assert [sl.find(t).text for t in ("date", "minConnectionTime", "maxStopCount", "daysAfter")] \
        == ["2026-03-02", "45", "3", "14"]
    assert [e.text for e in sl.findall("origin")] == ["AAA", "BBB"]
    assert [e.text for e in sl.findall("destination")] == ["CCC"]
    assert origin.find("summarizer").text == "itineraryFullDetail"


def _published_rows(spark, n, **fixed):
    # Made-up published rows for these tests.
    base = {c: "None" for c in PUBLISHED_COLUMNS}
    rows = []
    for i in range(n):
        row = dict(base, flights=f"F{i:03d}", departure_dt=f"2026-03-05 10:{i % 60:02d}:00+01:00",
                   origin_country="Côte d'Ivoire", destination_country="Kenya",
                   airline_names="Zed Air", duration="1.5", num_stops="1")
        row.update(fixed)
        rows.append(tuple(row[c] for c in PUBLISHED_COLUMNS))
    return spark.createDataFrame(rows, TABLE_SCHEMAS["published_routes"])


def test_search_pages(spark):
    published = _published_rows(spark, 250)
    sizes = [search.search_page(published, p).count() for p in (1, 2, 3, 4)]
    assert sizes == [100, 100, 50, 0]
    page = search.search_page(published, 3).orderBy("position").collect()
    assert page[0].position == 201 and page[0].total_pages == 3


def test_search_continues_after_a_row(spark):
    published = _published_rows(spark, 7).unionByName(_published_rows(
        spark, 5, departure_dt="2026-03-05 10:02:00+01:00", duration="None")).coalesce(1)
    published = published.unionByName(published)
    everything = search.published_search(published, {}, size=100).drop("total_pages").collect()
    found = everything[:5]
    while page := search.search_after(published, {}, found[-1].asDict(), found.count(found[-1]), 5).collect():
        found += page
    assert found == everything and len(found) == 24


def test_search_filters_are_literal(spark):
    published = _published_rows(spark, 3).unionByName(
        _published_rows(spark, 2, origin_country="x' OR '1'='1"))
    found = search.published_search(published, {"origin": "Côte d'Ivoire", "Num Stops": "1"})
    assert found.count() == 3 and found.first().total_pages == 1
    assert search.published_search(published, {"origin": "x' OR '1'='1"}).count() == 2
    with pytest.raises(ValueError):
        search.published_search(published, {"nope": "1"})


def test_search_response_body(spark):
    published = _published_rows(spark, 3)
    page = search.published_search(published, {"destination": "Kenya"})
    body = json.loads(search.search_response(page, 1))
    assert body["page"] == 1 and body["totalPages"] == 1 and len(body["results"]) == 3
    first = body["results"][0]
    assert first["origin_country"] == "Côte d'Ivoire" and first["duration_hours"] == "1.5"
    assert first["origin_iata"] == "None" and "via_iata" not in first


def test_airline_needs_more_than_five_legs(spark):
    five = _published_rows(spark, 5, airline_names="Five Air")
    six = _published_rows(spark, 3, airline_names="Six Air|Six Air")
    got = airline_duration_stats(five.unionByName(six)).collect()
    assert [(r.airline, r.flight_count) for r in got] == [("Six Air", 6)]
