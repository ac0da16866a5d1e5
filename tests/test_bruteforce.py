"""Operators without an exact SQL statement, checked against brute force on
the sample tables."""

from __future__ import annotations

import collections
import math

import pandas as pd
from skyroute.operators.published import duration_quantiles
from skyroute.operators.segments import valid_segments
from skyroute.plans import segment_jobs
from skyroute.sources.tables import read_table


def _segments(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "flight_segments")


def test_quantiles_within_rank_tolerance(spark, data_root):
    published = read_table(spark, f"{data_root}/sf0.01", "published_routes")
    frame = published.select("origin_country", "destination_country", "duration").toPandas()
    frame = frame[frame.duration.str.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")]
    frame["hours"] = frame.duration.astype(float)
    groups = {k: sorted(g.hours) for k, g in frame.groupby(["origin_country", "destination_country"])}
    for r in duration_quantiles(published).collect():
        values = groups[(r.origin_country, r.destination_country)]
        n = len(values)
        assert r.n == n
        tolerance = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tolerance


def test_rollup_is_stable_under_repartitioning(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    enriched = segment_jobs.enriched_segments(spark, data_dir)
    from skyroute.operators.itineraries import itineraries
    one = sorted(map(str, itineraries(enriched).collect()))
    many = sorted(map(str, itineraries(enriched.repartition(13, "origin")).collect()))
    assert one == many
    assert sum(r.num_legs for r in itineraries(enriched).select("num_legs").collect()) \
        == enriched.count()


def test_validation_partitions_the_input(spark, data_root):
    staged = _segments(spark, data_root)
    flagged = segment_jobs.segments.validate_segments(staged)
    assert flagged.filter("valid").count() + flagged.filter("not valid").count() == staged.count()
