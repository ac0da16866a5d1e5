"""The response queries against a plain Python walk of every document of the
sample table, written directly from their definitions."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from skyroute.functions import xml
from skyroute.operators import responses as ops
from skyroute.sources.tables import read_table


FOLDERS = ["sf0.01", "odd", "sf0.1"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


def _distinct_documents(spark, data_dir):
    frame = read_table(spark, data_dir, "schedule_responses").toPandas()
    return frame.drop_duplicates("response_id").sort_values("response_id")


def _elements(body):
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    out = []

    def visit(node, depth):
        index = len(out)
        out.append([node.tag.rsplit("}", 1)[-1], dict(node.attrib), depth, len(out) + 1, None])
        for child in node:
            if isinstance(child.tag, str):
                visit(child, depth + 1)
        out[index][4] = len(out)

    visit(root, 0)
    return out  # tag, attrs, depth, pos, end_pos


@pytest.fixture(scope="module")
def walked(spark, data_root, folder):
    docs = _distinct_documents(spark, f"{data_root}/{folder}")
    result = {"elements": [], "segments": [], "solutions": [], "legs": [], "yield": [],
              "candidates": []}
    for rid, name, body in zip(docs.response_id, docs.file_name, docs.body):
        elements = _elements(body)
        if elements is None:
            result["yield"].append((rid, name, False, 0, 0))
            continue
        for tag, attrs, depth, pos, _ in elements:
            result["elements"].append((rid, pos, depth, tag, tuple(sorted(attrs.items()))))
        marker = next((e[3] for e in elements if e[0] == "itineraryFullDetail"), None)
        solution, flight, leg, seq = 0, None, None, 0
        valid_count = 0
        open_solutions = []
        for tag, attrs, depth, pos, end in elements:
            if marker is None or pos < marker:
                continue
            if tag == "solution":
                solution += 1
                flight, leg, seq = None, None, 0
                open_solutions.append([solution, pos, end, 0, 0, 0])
            elif solution and tag == "flight":
                flight = (attrs.get("carrier"), attrs.get("number"))
            elif solution and tag == "leg":
                keys = ("origin", "destination", "departure", "arrival")
                if all(k in attrs for k in keys):
                    leg = tuple(attrs[k] for k in keys)
                else:
                    leg = ("", "", None, None)
            elif solution and tag == "aircraft":
                seq += 1
                carrier, number = flight if flight else (None, None)
                origin, destination, dep, arr = leg if leg else (None, None, None, None)
                valid = all(v not in (None, "") for v in (carrier, number, origin, destination))
                flight_id = None if carrier is None or number is None else carrier + number
                result["segments"].append((rid, solution, seq, flight_id, carrier, origin,
                                           destination, dep, arr, attrs.get("name"),
                                           attrs.get("width"), valid))
                if valid and dep not in (None, "") and arr not in (None, ""):
                    valid_count += 1
            for s in open_solutions:
                if s[1] < pos <= s[2]:
                    if tag == "leg":
                        s[3] += 1
                        s[5] += 1
                        carried = None
                        for e in elements:
                            if s[1] < e[3] < pos and e[0] == "flight":
                                carried = (e[1].get("carrier"), e[1].get("number"))
                        result["legs"].append((rid, s[0], s[5]) + (carried or (None, None)) + (
                            attrs.get("origin"), attrs.get("destination"), attrs.get("departure"),
                            attrs.get("arrival")))
                    if tag == "aircraft":
                        s[4] += 1
        for s in open_solutions:
            result["solutions"].append((rid, s[0], s[3], s[4]))
        result["yield"].append((rid, name, True, valid_count, solution))
    return result


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_elements(spark, data_root, folder, walked):
    landed = read_table(spark, f"{data_root}/{folder}", "schedule_responses")
    got = sorted(((r.response_id, r.pos, r.depth, r.tag, tuple(sorted(r.attrs.items())))
                  for r in ops.element_rows(landed).collect()))
    assert got == sorted(walked["elements"])


def test_segments(spark, data_root, folder, walked):
    landed = read_table(spark, f"{data_root}/{folder}", "schedule_responses")
    got = ops.xml_segments(landed).select(
        "response_id", "solution_id", "seq", "flight_id", "airline_code", "origin",
        "destination", "departure_time", "arrival_time", "aircraft", "width", "valid")
    assert sorted(_rows(got), key=_key) == sorted(walked["segments"], key=_key)


def test_solutions(spark, data_root, folder, walked):
    landed = read_table(spark, f"{data_root}/{folder}", "schedule_responses")
    assert _rows(ops.number_solutions(landed)) == sorted(walked["solutions"])


def test_carry_forward(spark, data_root, folder, walked):
    landed = read_table(spark, f"{data_root}/{folder}", "schedule_responses")
    assert sorted(_rows(ops.carry_forward(landed)), key=_key) == sorted(walked["legs"], key=_key)


def test_response_yield(spark, data_root, folder, walked):
    landed = read_table(spark, f"{data_root}/{folder}", "schedule_responses")
    assert _rows(ops.response_yield(landed)) == sorted(walked["yield"])


def test_dedup_cities_keeps_first(spark, data_root, folder):
    landed = read_table(spark, f"{data_root}/{folder}", "schedule_responses")
    docs = _distinct_documents(spark, f"{data_root}/{folder}")
    first = {}
    for rid, body in zip(docs.response_id, docs.body):
        for tag, attrs, _, _, _ in _elements(body) or []:
            if tag == "city" and attrs.get("code") not in first:
                first[attrs.get("code")] = (attrs.get("country"), attrs.get("name"))
    cities = ops.dimension_elements(landed).filter("tag = 'city'").select(
        "response_id", "pos", "code", "country", "name")
    from skyroute.operators.dimensions import first_city_per_code
    got = {r.code: (r.country, r.name) for r in first_city_per_code(cities).collect()}
    assert got == first


def test_malformed_bodies_are_flagged(spark):
    # Made-up documents for this test: one cut short, one well formed.
    frame = pd.DataFrame({"response_id": [1, 2], "file_name": ["resultsORIGIN-J-batch1.xml",
                                                               "bad-name.xml"],
                          "fetched_at": pd.to_datetime(["2026-03-02", "2026-03-03"]),
                          "body": ["<a><b></a>", "<a/>"]})
    landed = spark.createDataFrame(frame)
    rows = {r.response_id: r for r in ops.scan_responses(landed).collect()}
    assert rows[1].well_formed is False and rows[2].well_formed is True
    assert (rows[1].query_type, rows[1].flight_type, rows[1].batch_num) == ("ORIGIN", "J", 1)
    assert (rows[2].query_type, rows[2].flight_type, rows[2].batch_num) == (None, None, None)
    assert [r.response_id for r in ops.malformed_responses(landed).collect()] == [1]


def test_one_rule_decides_what_is_well_formed(spark):
    bodies = ["<a/>", "<a><x:b/></a>", "<a xmlns:x='u'><x:b/></a>", "<a>", "", None]
    frame = spark.createDataFrame(list(enumerate(bodies)), "response_id long, body string")
    parsed = {r.response_id for r in xml.xml_elements(frame).collect()}
    well_formed = {r.response_id for r in frame.filter(xml.well_formed("body")).collect()}
    assert parsed == well_formed == {0, 2}
