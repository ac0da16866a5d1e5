"""Sinks, the incremental ingest and the streams: reruns, restarts, read-back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from skyroute.functions.times import utc_date
from skyroute.operators.responses import (
    ingest_candidates,
    ingest_segments,
    latest_responses,
    scan_responses,
)
from skyroute.plans.ingest import (
    committed_landings,
    current_quarantine,
    current_segments,
    ingest_responses,
)
from skyroute.sources.tables import read_table
from skyroute.streaming.landing import run_landing_counts, run_stream_ingest


def _published(spark, data_root, folder="sf0.01"):
    return read_table(spark, f"{data_root}/{folder}", "published_routes")


def test_ingest_resumes_without_duplicates(spark, data_root, tmp_path):
    landed = read_table(spark, f"{data_root}/sf0.01", "schedule_responses")
    store = str(tmp_path / "store")
    ids = sorted(r.response_id for r in landed.select("response_id").distinct().collect())
    first_half = landed.filter(F.col("response_id") <= ids[len(ids) // 2])
    ingest_responses(first_half, store)
    again = ingest_responses(first_half, store)
    assert again["responses"] == 0
    ingest_responses(landed, store)
    expected = ingest_segments(ingest_candidates(latest_responses(landed)))
    got = current_segments(spark, store)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert committed_landings(spark, store).count() == landed.select("response_id").distinct().count()
    rejected = current_quarantine(spark, store)
    expected_rejects = ingest_candidates(landed).filter("reason IS NOT NULL").count()
    assert rejected.count() == expected_rejects + scan_responses(landed).filter(
        "NOT well_formed").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streams_match_batch_and_survive_restart(spark, data_root, tmp_path, folder):
    data_dir = f"{data_root}/{folder}"
    landed = read_table(spark, data_dir, "schedule_responses")
    checkpoint = str(tmp_path / "ckpt")
    output = str(tmp_path / "counts")
    glob = "schedule_responses*.parquet"
    first = run_landing_counts(spark, data_dir, output, checkpoint, glob)
    restarted = run_landing_counts(spark, data_dir, output, checkpoint, glob)
    expected = scan_responses(landed).groupBy(utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(~F.col("well_formed")).alias("malformed"),
        F.sum("body_chars").cast("bigint").alias("body_chars"))
    want = sorted(map(tuple, expected.collect()))
    assert sorted(map(tuple, first.collect())) == want
    assert sorted(map(tuple, restarted.collect())) == want
    store = str(tmp_path / "store")
    streamed = run_stream_ingest(spark, data_dir, store, str(tmp_path / "ckpt2"), glob)
    batch = ingest_segments(ingest_candidates(latest_responses(landed)))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
