"""Jobs that work in rounds, batches or stored summaries, against exact results."""

from __future__ import annotations

import collections
import datetime as dt
import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyroute.operators import airport_graph, route_sketches
from skyroute.plans import response_jobs
from skyroute.session import run_folder
from skyroute.sources.tables import read_table
from skyroute.streaming import landing, top_routes

LINKS = "flight_type string, origin string, destination string, flight_id string, airline_code string, " \
        "solution_id long, departure_time string"


def links(spark, edges):
    return spark.createDataFrame([("P", a, b, f"X{n}", "X", 1, "t") for n, (a, b) in enumerate(edges)], LINKS)


def test_importance_solves_its_equations(spark, tmp_path):
    rng = random.Random(4)
    edges = [(f"A{rng.randrange(12)}", f"A{rng.randrange(12)}") for _ in range(60)] + [("A1", "END"), ("A2", "END")]
    weight = collections.Counter((a, b) for a, b in edges if a != b)
    names = sorted({x for pair in weight for x in pair})
    matrix = np.array([[weight[a, b] for b in names] for a in names], float)
    out = matrix.sum(1, keepdims=True)
    followed = np.where(out > 0, matrix / np.maximum(out, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * followed.T, np.full(len(names), 0.15 / len(names)))
    graph = links(spark, edges)
    got = dict(airport_graph.airport_importance(graph.union(graph), str(tmp_path / "a")).collect())
    assert got.keys() == set(names)
    assert max(abs(got[a] / x - 1) for a, x in zip(names, exact)) < 0.001
    assert airport_graph.airport_importance(graph.limit(0), str(tmp_path / "b")).count() == 0


def test_return_groups_of_chains_and_rings(spark, tmp_path):
    chain = [(f"C{k}", f"C{k + 1}") for k in range(6)]
    rings = [("R1", "R2"), ("R2", "R3"), ("R3", "R1"), ("S1", "S2"), ("S2", "S1"), ("R3", "S1"), ("C0", "R1"), ("Z", "Z")]
    got = {r.airport: (r.group_id, r.airports) for r in
           airport_graph.return_groups(links(spark, chain + rings), str(tmp_path / "a")).collect()}
    assert got == ({f"C{k}": (f"C{k}", 1) for k in range(7)} | {f"R{k}": ("R1", 3) for k in (1, 2, 3)}
                   | {"S1": ("S1", 2), "S2": ("S1", 2), "Z": ("Z", 1)})
    assert airport_graph.return_groups(links(spark, chain).limit(0), str(tmp_path / "b")).count() == 0


def test_route_sketches_day_by_day(spark, data_root, tmp_path):
    published = read_table(spark, f"{data_root}/sf0.1", "published_routes")
    day = F.substring("updated", 1, 10)
    routes = collections.defaultdict(list)
    for r in published.select(day.alias("day"), "origin_iata", "destination_iata").collect():
        routes[r.day].append(r[1:])
    days = sorted(routes)
    route_sketches.record_route_sketches(published.filter(day == days[0]).limit(5), str(tmp_path))  # a rerun replaces it
    route_sketches.record_route_sketches(published.filter(day < days[4]), str(tmp_path))
    route_sketches.record_route_sketches(published.filter(day >= days[4]), str(tmp_path))
    spans = route_sketches.routes_by_span(spark, str(tmp_path)).collect()
    assert len(spans) == len(days) * (len(days) + 1) // 2
    for first, last, itineraries, estimate in spans:
        rows = [r for d in days if str(first) <= d <= str(last) for r in routes[d]]
        assert itineraries == len(rows)
        assert abs(estimate - len(set(rows))) <= max(1, 0.05 * len(set(rows)))


def test_top_routes_stay_within_their_bounds(spark, data_root, tmp_path):
    responses = read_table(spark, f"{data_root}/sf0.1", "schedule_responses")
    counts = collections.Counter(tuple(r) for r in response_jobs.xml_segments(spark, f"{data_root}/sf0.1").filter("valid")
                                 .select("origin", "destination").collect())
    store, total, remembered = str(tmp_path / "store"), sum(counts.values()), 500
    for batch in range(4):
        part = responses.filter(F.pmod("response_id", F.lit(4)) <= batch)  # repeats all earlier landings
        top_routes.add_batch(part, batch, store, remembered)
        if batch == 2:
            top_routes.add_batch(part, batch, store, remembered)  # repeated after a restart
    got = {(r.origin, r.destination): r for r in top_routes.top_routes(spark, store, 0.004).collect()}
    missed = total / remembered
    assert {k for k, n in counts.items() if n >= 0.004 * total} <= got.keys()
    for route, row in got.items():
        assert row.total_segments == total
        assert counts[route] - missed <= row.segments <= counts[route]
        assert counts[route] >= 0.004 * total - missed


@pytest.mark.parametrize("master", ["local-cluster[3,2,1024]", "spark://host:7077"])
def test_executors_of_their_own_write_to_the_shared_warehouse(master):
    session = SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf={"spark.sql.warehouse.dir": "hdfs://store/warehouse/"})
    assert run_folder(session, "latest").startswith("hdfs://store/warehouse/skyroute/latest-")


def landed(spark, folder):
    """Two days of landings, made up for the test, as a table of several files; one landing is repeated."""
    body = '<result><solution><flight><leg origin="AAA" destination="BBB"><aircraft code="X"/></leg></flight></solution></result>'
    rows = [(n, f"resultsORIGIN-P-batch{n}.xml", dt.datetime(2026, 3, 1 + n % 2, 12), body if n else "<result>") for n in range(6)]
    table = spark.createDataFrame(rows + rows[:1], "response_id long, file_name string, fetched_at timestamp_ntz, body string")
    table.repartition(3).write.parquet(f"{folder}/schedule_responses.parquet")
    return len(body)


def test_streams_read_a_table_of_several_files(spark, tmp_path):
    size = landed(spark, tmp_path)
    days = landing.landed_responses_by_day(spark, str(tmp_path)).orderBy("day").collect()
    assert [tuple(r) for r in days] == [(dt.date(2026, 3, 1), 3, 1, 2 * size + 8), (dt.date(2026, 3, 2), 3, 0, 3 * size)]
