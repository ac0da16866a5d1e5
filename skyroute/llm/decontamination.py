"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  A document can only
contain a window if it contains the window's rarest word, so that word alone is
looked up: words are ordered by their count in the whole corpus, each window is
filed under its rarest word, and a match gives the one place where the window
could begin.  Length and position bounds then reject places that do not fit
into the document, and a comparison of all words decides.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.llm import words as w

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task holds about this many windows of the benchmark at once; each takes some 120 bytes.
PART_WINDOWS = 2_000_000
# Text that a task takes through all parts of a larger benchmark at once.
GROUP_BYTES = 32 << 20

MATCH_TYPE = "struct<n_words:long, n_hit:long, spans:array<struct<first:int,last:int>>, item_ids:array<long>>"
MATCH_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                         ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                         ("item_ids", pa.list_(pa.int64()))])


def _distinct(blocks: list[tuple[np.ndarray, int, int | None]]) -> dict[str, np.ndarray]:
    """Distinct windows with their words (padded by 0) and length, and the items that hold each."""
    lengths = np.concatenate([np.full(len(block), length, np.uint64) for block, length, _ in blocks])
    named = np.concatenate([np.full(len(block), item is not None) for block, _, item in blocks])
    items = np.concatenate([np.full(len(block), item or 0, np.int64) for block, _, item in blocks])
    keyed = np.column_stack([np.concatenate([block for block, _, _ in blocks]), lengths])
    windows, which = np.unique(keyed, axis=0, return_inverse=True)
    pairs = np.unique(np.column_stack([which.reshape(-1)[named], items[named]]), axis=0)
    return {"words": windows[:, :-1], "length": windows[:, -1].astype(np.int64), "pairs": pairs}


def _window_parts(items: Iterable[tuple[int | None, str | None]], size: int) -> Iterator[dict[str, np.ndarray]]:
    """The windows of all items, in parts of about ``PART_WINDOWS``."""
    blocks, held = [], 0
    for item_id, text in items:
        found, _ = w.word_hashes(*w.text_bytes(pa.array([text], pa.string())), w.ALPHANUMERIC)
        length = min(size, len(found))
        for at in range(0, len(found) - length + 1 if length else 0, PART_WINDOWS):
            words = found[at:at + PART_WINDOWS + length - 1]
            block = np.zeros((len(words) - length + 1, size), np.uint64)
            block[:, :length] = np.lib.stride_tricks.sliding_window_view(words, length)
            blocks.append((block, length, item_id))
            held += len(block)
            if held >= PART_WINDOWS:
                yield _distinct(blocks)
                blocks, held = [], 0
    if blocks:
        yield _distinct(blocks)


def _corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each word of the benchmark occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        totals = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for texts in w.chunks(batch.column(0)):
                found, _ = w.word_hashes(*w.text_bytes(texts), w.ALPHANUMERIC)
                at = np.searchsorted(known, found)
                at[at == len(known)] = 0
                totals += np.bincount(np.where(known[at] == found, at, len(known)), minlength=len(totals))
        seen = np.flatnonzero(totals[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row.word: row.n for row in counted.collect()}


def _filed(windows: dict[str, np.ndarray], vocabulary: np.ndarray, counts: dict[int, int]) -> dict[str, np.ndarray]:
    """Windows in order of the word under which they are filed: their rarest."""
    size = windows["words"].shape[1]
    by_word = np.array([counts.get(i, 0) for i in range(len(vocabulary))], np.int64)
    rarity = by_word[np.searchsorted(vocabulary, windows["words"]).clip(max=len(vocabulary) - 1)]
    rarity[np.arange(size) >= windows["length"][:, None]] = np.iinfo(np.int64).max
    offset = rarity.argmin(axis=1)
    word = windows["words"][np.arange(len(offset)), offset]
    order = np.argsort(word, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    keys, first = np.unique(word[order], return_index=True)
    pairs = np.column_stack([place[windows["pairs"][:, 0]], windows["pairs"][:, 1]])
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    return {"keys": keys, "first": np.append(first, len(order)), "offset": offset[order],
            "words": windows["words"][order], "length": windows["length"][order],
            "item": pairs[:, 1], "item_first": np.searchsorted(pairs[:, 0], np.arange(len(order) + 1))}


def _expanded(first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry k of ``which`` the numbers first[k] to first[k + 1], with the entry's position."""
    counts = first[which + 1] - first[which]
    source = np.repeat(np.arange(len(which)), counts)
    ends = np.cumsum(counts)
    return source, np.arange(len(source)) - np.repeat(ends - counts, counts) + first[which][source]


def _hits(found: np.ndarray, bounds: np.ndarray, index: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word lies in a matching window, and the pairs of text and item that share one."""
    keys = index["keys"]
    at = np.searchsorted(keys, found)
    at[at == len(keys)] = 0
    places = np.flatnonzero(keys[at] == found) if len(keys) else np.zeros(0, np.int64)
    source, window = _expanded(index["first"], at[places])
    start = places[source] - index["offset"][window]
    doc = np.searchsorted(bounds, places[source], side="right") - 1
    length = index["length"][window]
    fits = (start >= bounds[doc]) & (start + length <= bounds[doc + 1])
    start, doc, window, length = start[fits], doc[fits], window[fits], length[fits]
    for k in range(index["words"].shape[1]):
        same = (k >= length) | (found[np.minimum(start + k, len(found) - 1)] == index["words"][window, k])
        start, doc, window, length = start[same], doc[same], window[same], length[same]

    change = np.zeros(len(found) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + length, -1)
    source, item = _expanded(index["item_first"], window)
    return np.cumsum(change)[:-1] > 0, np.unique(np.column_stack([doc[source], index["item"][item]]), axis=0)


def _described(bounds: np.ndarray, hit: np.ndarray, items: np.ndarray) -> pa.Array:
    """The result for each text, from its words' hits and its items."""
    hits = np.concatenate([[0], np.cumsum(hit)])
    places = np.flatnonzero(hit)
    of = np.searchsorted(bounds, places, side="right") - 1
    begins = np.ones(len(places), bool)
    begins[1:] = (places[1:] != places[:-1] + 1) | (of[1:] != of[:-1])
    ends = np.roll(begins, -1)
    spans = pa.StructArray.from_arrays([pa.array(places[begins] - bounds[of[begins]], pa.int32()),
                                        pa.array(places[ends] - bounds[of[ends]], pa.int32())], ["first", "last"])
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds), pa.int64()), pa.array(np.diff(hits[bounds]), pa.int64()),
         w.lists(of[begins], spans, len(bounds) - 1), w.lists(items[:, 0], pa.array(items[:, 1], pa.int64()), len(bounds) - 1)],
        fields=list(MATCH_ARROW))


def _loaded(parts: list[Broadcast]) -> Iterator[dict[str, np.ndarray]]:
    """The value of each part; of several, only one stays in memory."""
    for part in parts:
        yield part.value
        if len(parts) > 1 and hasattr(part, "_path"):
            vars(part).pop("_value", None)


def _grouped(batches: Iterator[pa.Array], least_bytes: int) -> Iterator[list[pa.Array]]:
    """Consecutive batches that together have at least ``least_bytes``."""
    group, held = [], 0
    for batch in batches:
        group.append(batch)
        held += batch.nbytes
        if held >= least_bytes:
            yield group
            group, held = [], 0
    if group:
        yield group


def _matches(batches: list[pa.Array], parts: list[Broadcast]) -> Iterator[pa.Array]:
    """The result for each batch, from all parts of the benchmark."""
    texts = [[w.word_hashes(*w.text_bytes(t), w.ALPHANUMERIC) for t in w.chunks(batch)] for batch in batches]
    hits = [[np.zeros(len(found), bool) for found, _ in chunks] for chunks in texts]
    items = [[np.zeros((0, 2), np.int64) for _ in chunks] for chunks in texts]
    for index in _loaded(parts):
        for b, chunks in enumerate(texts):
            for c, (found, bounds) in enumerate(chunks):
                hit, shared = _hits(found, bounds, index)
                hits[b][c] |= hit
                items[b][c] = np.unique(np.concatenate([items[b][c], shared]), axis=0)
        del index
    for chunks, hit, shared in zip(texts, hits, items):
        yield pa.concat_arrays([_described(bounds, h, i) for (_, bounds), h, i in zip(chunks, hit, shared)]
                               or [pa.array([], MATCH_ARROW)])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> Column:
    """What ``docs.text`` has in common with the texts of ``benchmark`` (item_id, text).

    The result is a struct column for ``docs``: ``n_words``, ``n_hit`` (words
    inside a matching window), ``spans`` (first and last word number, from 0, of
    each run of such words) and ``item_ids`` (ascending) of the items with a
    matching window.  An item shorter than ``window`` words is one window.  A null
    or empty text has no words; a null or empty item matches nothing; a
    null item_id marks words but is not listed.

    A task holds ``PART_WINDOWS`` windows at a time.  A larger benchmark comes in
    parts, and each group of texts is matched with one after another.  For each part the corpus is
    read once to count the part's words; one more reading matches all parts.
    """
    context = docs.sparkSession.sparkContext
    parts = []
    for windows in _window_parts(benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator(), window):
        vocabulary = np.unique(windows["words"])
        parts.append(context.broadcast(_filed(windows, vocabulary, _corpus_counts(docs, vocabulary))))
    least_bytes = GROUP_BYTES if len(parts) > 1 else 0

    @F.arrow_udf(MATCH_TYPE)
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for group in _grouped(batches, least_bytes):
            yield from _matches(group, parts)

    return matches(docs["text"])
