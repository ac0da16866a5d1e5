"""Archives of responses and requests, saved response files, and solutions inside solutions.

All documents and sheets here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from skyroute.functions.xml import xml_elements
from skyroute.operators.responses import distinct_payloads, element_rows, number_solutions
from skyroute.plans import request_jobs
from skyroute.sinks.archive import write_payload_archive
from skyroute.sources.tables import read_response_files

RESPONSES = "response_id long, file_name string, fetched_at timestamp, body string"


def responses(spark, *rows):
    at = dt.datetime(2026, 3, 2, 6)
    return spark.createDataFrame([(i, name, at, body) for i, name, body in rows], RESPONSES)


def test_payload_archive_keeps_every_response_once(spark, tmp_path):
    name = "resultsORIGIN-H-batch2.xml"
    landed = responses(spark, (1, name, "<a/>"), (1, name, "<a/>"), (2, name, "<b>é\r\n</b>"),
                       (3, "resultsDESTINATION-J-batch1.xml", "<broken"), (4, "notes.txt", ""))
    archived = write_payload_archive(distinct_payloads(landed), str(tmp_path / "archive"))
    rows = {(r.response_id, r.flight_type, r.query_type, r.batch_num, r.body) for r in archived.collect()}
    assert archived.count() == 4
    assert rows == {(1, "H", "ORIGIN", 2, "<a/>"), (2, "H", "ORIGIN", 2, "<b>é\r\n</b>"),
                    (3, "J", "DESTINATION", 1, "<broken"), (4, None, None, None, "")}


def test_request_planning_archives_each_request(spark, tmp_path):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    table("airport_roles", [(1, "BBB", "X", None), (2, "AAA", "X", "X"), (3, "CCC", None, "X"), (4, "DDD", "x", None),
                            (5, None, "X", "X")], "row_pos int, iata_code string, origin string, destination string")
    table("service_types", [(1, "Z", "X"), (2, "H", "X"), (3, "H", "X"), (4, "J", None)],
          "row_pos int, code string, selected string")
    scalars = {"minConnectionTime": "45", "maxStopCount": "2", "daysAfter": "20", "summarizer": "itineraryFullDetail"}
    table("search_parameters", [(n, e, None, v) for n, (e, v) in enumerate(scalars.items(), 1)]
          + [(8, "search", "mode", "old"), (9, "search", "mode", "new")],
          "row_pos int, element string, attribute string, value string")
    planned = request_jobs.request_planning(spark, str(tmp_path), dt.date(2026, 3, 2), str(tmp_path / "archive"))
    rows = {r.query_type: r for r in planned.collect()}
    assert {q: (r.flight_type, r.batch_num, r.primary_codes, r.secondary_codes) for q, r in rows.items()} == {
        "ORIGIN": ("H", 1, ["AAA", "BBB"], ["CCC"]), "DESTINATION": ("H", 1, ["AAA", "CCC"], ["BBB"])}
    for row in rows.values():
        document = ET.fromstring(row.xml)
        assert document.attrib["mode"] == "new"
        assert all(code in row.xml for code in ("AAA", "BBB", "CCC"))


def test_legs_after_a_nested_solution_count_for_the_outer_one(spark):
    body = ("<r><solution><leg/></solution><itineraryFullDetail><solution><leg/><solution><leg/><aircraft/></solution>"
            "<leg/><aircraft/></solution><leg/><solution/></itineraryFullDetail></r>")
    found = number_solutions(responses(spark, (7, "a", body), (7, "a", body)))
    assert sorted(tuple(r) for r in found.collect()) == [(7, 1, 3, 2), (7, 2, 1, 1), (7, 3, 0, 0)]


def test_saved_files_give_the_same_elements_in_a_batch_and_a_stream(spark, tmp_path):
    for n in range(5):
        (tmp_path / f"resultsORIGIN-H-batch{n}.xml").write_text(f"<r><leg origin='A{n}'/>\n<leg/></r>" if n else "<r>", "utf-8")
    batch = element_rows(read_response_files(spark, str(tmp_path)))
    query = (xml_elements(read_response_files(spark, str(tmp_path), stream=True)).select(*batch.columns)
             .writeStream.format("memory").queryName("saved_elements").trigger(availableNow=True).start())
    query.awaitTermination()
    rows = [sorted(map(str, df.collect())) for df in (batch, spark.table("saved_elements"))]
    assert rows[0] == rows[1]
    assert len(rows[0]) == 12
    assert batch.filter(F.col("attrs")["origin"].isNotNull()).count() == 4
