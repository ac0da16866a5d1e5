"""Passages that repeat across documents, by content-defined chunking.

A gear hash over the last 16 bytes marks chunk boundaries, on average every 16
bytes.  Boundaries depend on nearby bytes alone, so an insertion moves
them along with the text.  From each boundary a chunk reaches to the first one
that lies at least ``LEAST_CHUNK`` bytes further on; chunks with the same digest
are copies.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroute.llm import words as w

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOUNDARY_BITS = 4
LEAST_CHUNK = 64
# Text that repeats a few bytes over and over may have no boundary; it gets one this often.
MOST_BETWEEN = 256

GEAR = (w.BYTE_CODES >> np.uint64(32)).astype(np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Sum of the last 16 bytes' gear numbers, each shifted by its distance."""
    total = GEAR[data]
    for back in (1, 2, 4, 8):
        total[back:] += total[:-back] << np.uint32(back)
    return total


def text_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and digest of every chunk; texts begin and end with a boundary."""
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(gear_hash(data) >> np.uint32(32 - BOUNDARY_BITS) == 0) + 1]))
    missing = np.maximum(np.diff(cuts) - 1, 0) // MOST_BETWEEN
    steps = np.arange(missing.sum()) - np.repeat(np.cumsum(missing) - missing, missing) + 1
    cuts = np.sort(np.concatenate([cuts, np.repeat(cuts[:-1], missing) + MOST_BETWEEN * steps]))
    last = offsets[np.searchsorted(offsets, cuts, side="right").clip(max=len(offsets) - 1)]
    at = np.searchsorted(cuts, cuts + LEAST_CHUNK)
    whole = at < len(cuts)
    starts, ends, last = cuts[whole], cuts[at[whole]], last[whole]
    starts, ends = starts[ends <= last], ends[ends <= last]
    powers = np.full(len(data), w.STEP, np.uint64)
    inverse = np.full(len(data) + 1, w.STEP_INVERSE, np.uint64)
    powers[:1] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.BYTE_CODES[data] * np.multiply.accumulate(powers))])
    digests = (sums[ends] - sums[starts]) * np.multiply.accumulate(inverse)[starts]
    return starts, ends, w.mixed(digests + (ends - starts).astype(np.uint64)).view(np.int64)


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for texts in w.chunks(batch.column(1)):
            ids = batch.column(0).slice(row, len(texts))
            row += len(texts)
            data, offsets = w.text_bytes(texts)
            if not len(data):
                continue
            starts, ends, digests = text_chunks(data, offsets)
            doc = np.searchsorted(offsets, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(doc)), pa.array((starts - offsets[doc]).astype(np.int32)),
                 pa.array((ends - offsets[doc]).astype(np.int32)), pa.array(digests)], ["doc_id", "start", "end", "digest"])


def repeated_passages(docs: DataFrame, least_bytes: int = 96) -> DataFrame:
    """Runs of at least ``least_bytes`` bytes of ``docs`` (doc_id, text) that occur in other documents too.

    Returns one row per part of a run: doc_id, ``start`` and ``end`` (bytes of the UTF-8 text),
    ``copies`` (of its most frequent chunk) and ``first_doc_id``, the smallest doc_id
    that holds its chunks.  A run has a part for each first_doc_id, which may be shorter than
    ``least_bytes``.  Bytes of a chunk that no earlier document holds are in parts
    of the document itself only, so removing all parts whose first_doc_id is another document
    keeps one copy of every chunk.  A run covers whole chunks, so up to some 50 bytes at either end
    of a passage may be left out.  Rows with the same doc_id count as one document and rows without
    one have no runs; number the rows first where that matters.  Null texts and texts shorter than a chunk have no runs.
    """
    chunks = docs.select("doc_id", "text").mapInArrow(_chunk_rows, "doc_id long, start int, end int, digest long")
    copies = Window.partitionBy("digest")
    found = chunks.withColumns({
        "copies": F.count("*").over(copies), "first_doc_id": F.min("doc_id").over(copies),
        "last_doc_id": F.max("doc_id").over(copies)}).where("first_doc_id < last_doc_id").drop("last_doc_id", "digest")
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= reached, 0).otherwise(1)
    turns = F.when(F.col("first_doc_id") == F.lag("first_doc_id").over(in_order), F.col("begins")).otherwise(1)
    parts = (found.withColumn("begins", begins).withColumn("turns", turns)
             .withColumns({"run": F.sum("begins").over(so_far), "part": F.sum("turns").over(so_far)})
             .groupBy("doc_id", "run", "part").agg(
                 F.min("start").alias("start"), F.max("end").alias("end"), F.max("copies").alias("copies"),
                 F.min("first_doc_id").alias("first_doc_id")))
    run = Window.partitionBy("doc_id", "run")
    own = F.col("first_doc_id") == F.col("doc_id")
    # Chunks overlap.  What a document holds first is cut out of the parts before and after it.
    before = F.max(F.when(own, F.col("end"))).over(run.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(own, F.col("start"))).over(run.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1))
    return (parts.withColumn("length", F.max("end").over(run) - F.min("start").over(run))
            .withColumns({"before": before, "after": after})
            .where(F.col("length") >= least_bytes)
            .select("doc_id", F.when(own, F.col("start")).otherwise(F.greatest("start", "before")).alias("start"),
                    F.when(own, F.col("end")).otherwise(F.least("end", "after")).alias("end"), "copies", "first_doc_id")
            .where("start < end"))
