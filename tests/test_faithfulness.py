"""Late landings, exact file round trips, filters and stage reports, with hand-written expectations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyroute.functions.text import decimal_value
from skyroute.operators.search import matching_rows
from skyroute.plans.segment_jobs import window_start_day
from skyroute.schemas import PUBLISHED_COLUMNS, TABLE_SCHEMAS
from skyroute.streaming.landing import run_landing_counts


def test_responses_count_however_late_they_land(spark, tmp_path):
    # Made-up landings: the third lands 20 days before the others' days, and a copy arrives last.
    landings = [(1, "2026-03-22"), (2, "2026-03-21"), (3, "2026-03-02"), (1, "2026-03-22")]
    source = tmp_path / "landed"
    for response_id, day in landings:
        rows = [(response_id, "resultsORIGIN-J-batch1.xml", dt.datetime.fromisoformat(day), "<a/>")]
        table = spark.createDataFrame(rows, "response_id long, file_name string, fetched_at timestamp, body string")
        table.select([F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS["schedule_responses"]]).coalesce(1).write.mode(
            "append").parquet(str(source))
        counted = run_landing_counts(spark, str(source), str(tmp_path / "counts"), str(tmp_path / "checkpoint"))
    assert {str(r.day): r.responses for r in counted.collect()} == {"2026-03-22": 1, "2026-03-21": 1, "2026-03-02": 1}


def test_contradicting_filters_match_nothing(spark):
    row = {c: "x" for c in PUBLISHED_COLUMNS} | {"origin_country": "Spain", "airline_codes": "IB|VY"}
    published = spark.createDataFrame([row]).select(PUBLISHED_COLUMNS)
    assert matching_rows(published, {"origin": "Spain", "airline_code(s)": "IB|VY"}).count() == 1
    assert matching_rows(published, {"origin": "Spain", "Origin Country": "Kenya"}).count() == 0


def test_numbers_with_an_exponent(spark):
    texts = spark.createDataFrame([("1.2E7",), ("4.0E-4",), ("nan",), ("E5",), ("None",)], "t string")
    assert [r[0] for r in texts.select(decimal_value("t")).collect()] == [12000000.0, 0.0004, None, None, None]


def test_window_start_does_not_depend_on_the_history(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(k) for k in range(150)]
    legs = [(f"{d}T10:00+00:00",) for d in days] + [(f"{days[90 + k % 3]}T11:00+00:00",) for k in range(9)]
    assert window_start_day(spark.createDataFrame(legs, "departure_time string"), 2) == days[90]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_conformed_columns_are_read_back(spark, data_root, folder):
    from skyroute.plans.segment_jobs import conform_schema

    assert conform_schema(spark, f"{data_root}/{folder}").count() == 50
