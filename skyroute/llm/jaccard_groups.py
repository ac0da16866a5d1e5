"""Groups of documents with similar sets of word shingles, by PartEnum signatures.

Two sets whose Jaccard similarity reaches the threshold differ in a limited
number of elements.  The domain of shingles is partitioned, as finely as the
band of set sizes asks for, and each non-empty partition of a set gives a
signature: a digest of the set's elements there.  Similar sets differ in fewer
partitions than either fills, so enumerating one signature more than can differ,
in an order that all sets share, makes them share at least one.  The order puts
partitions that hold only frequent shingles last: a passage that very many
documents quote brings none of them together.

Sets that share signatures form candidate groups.  Set sizes and parity bitmaps, a
small part of the size of the sets, split these groups wherever no pair can be similar.
The full sets decide within what is left.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from skyroute.llm import words as w
from skyroute.llm.groups import connected_components, in_block_pairs
from skyroute.llm.shared import stored
from skyroute.llm.url_rules import BloomLevel

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
# Similar: at least 3 of 4 elements of the union are shared.  Then the sets differ in
# at most a third of the elements of either, and the smaller has at least 3/4 of the larger.
SHARED, OF = 3, 4

# Band k holds sets of up to SMALLEST_BAND * 16^k elements; in band 0 every element is its own partition.
SMALLEST_BAND = 64

# Shingles in this many texts are frequent; at most MOST_FREQUENT are sent to the tasks.
FREQUENT = 4
MOST_FREQUENT = 4_000_000
# Shingles counted together by one task.
COUNTED = 4_000_000

# Texts that may share a signature for their pairs to be judged one by one.
FEW = 3

# Sets, and bitmaps of sets, compared at once.
BLOCK = 256
BITMAP_BLOCK = 2048
# Least bits of the parity bitmap that describes a set; larger sets have a bit for each element or more.
PARITY_BITS = 512


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin, plus the end.

    A text of fewer words than a shingle has its whole word sequence as its only element.
    """
    found, bounds = w.word_hashes(*w.text_bytes(texts), w.NOT_BLANK)
    counts = np.diff(bounds)
    doc = np.repeat(np.arange(len(counts)), np.maximum(counts - SHINGLE + 1, 0))
    starts = np.arange(len(doc)) - np.repeat(np.cumsum(np.maximum(counts - SHINGLE + 1, 0)) -
                                             np.maximum(counts - SHINGLE + 1, 0), np.maximum(counts - SHINGLE + 1, 0))
    hashes = w.shingle_hashes(found, SHINGLE)[starts + bounds[doc]]
    for length in range(1, SHINGLE):
        short = np.flatnonzero(counts == length)
        doc = np.concatenate([doc, short])
        hashes = np.concatenate([hashes, w.shingle_hashes(found, length)[bounds[short]]])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(counts) + 1))


def _digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal numbers."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mixed(hashes))])[bounds]
    return w.mixed(np.diff(sums) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def parity_bitmaps(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """For each set, which residues of its bitmap's width an odd number of its elements has.

    Widths are powers of two.  Two sets differ in at least as many elements as their bitmaps
    do in bits, once the wider one is folded to the width of the other.
    """
    sizes = np.diff(bounds)
    widths = np.maximum(PARITY_BITS, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    ends = np.cumsum(widths)
    residues = (hashes & np.repeat(widths - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(np.repeat(ends - widths, sizes) + residues, minlength=widths.sum()) & 1
    packed = np.packbits(odd.astype(bool)).tobytes()
    return [packed[end - width:end] for end, width in zip((ends // 8).tolist(), (widths // 8).tolist())]


def _folded(bitmap: bytes, width: int) -> np.ndarray:
    """The bitmap at a width of ``width`` bytes, in words of 64 bits."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, width // 8), axis=0)


def _may_be_similar(apart: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` that differ in ``apart`` elements or more can be similar."""
    return (apart * (OF + SHARED) <= (a + b) * (OF - SHARED)) & (OF * np.minimum(a, b) >= SHARED * np.maximum(a, b))


@F.arrow_udf(BooleanType())
def _bitmaps_allow(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    apart = [np.bitwise_count(_folded(x, width) ^ _folded(y, width)).sum(dtype=np.int64)
             for x, y in zip(a.to_pylist(), b.to_pylist()) for width in [min(len(x), len(y))]]
    return pa.array(_may_be_similar(np.array(apart, np.int64), size_a.to_numpy(), size_b.to_numpy()))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for texts in w.chunks(batch.column("text")):
            hashes, bounds = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(texts)), batch.column("row").slice(row, len(texts)),
                 pa.array(np.diff(bounds)), pa.array(_digests(hashes, bounds)),
                 pa.array(parity_bitmaps(hashes, bounds), pa.binary())],
                ["doc_id", "row", "n_shingles", "digest", "parity"])
            row += len(texts)


def _new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Element hashes, element's set and digests of the sets that this task has not met before."""
    seen: set[int] = set()
    for batch in batches:
        for texts in w.chunks(batch.column(0)):
            hashes, bounds = shingle_sets(texts)
            digests = _digests(hashes, bounds)
            new = np.zeros(len(digests), bool)
            new[np.unique(digests, return_index=True)[1]] = True
            new &= np.array([d not in seen for d in digests.tolist()], bool) & (np.diff(bounds) > 0)
            seen.update(digests[new].tolist())
            keep = np.repeat(new, np.diff(bounds))
            yield hashes[keep], np.repeat(np.cumsum(new) - 1, np.diff(bounds))[keep], digests[new]


def frequent_shingles(docs: DataFrame, total: int) -> np.ndarray:
    """Leading bits of the shingles that occur in at least ``FREQUENT`` different texts.

    All shingles are counted.  Tasks send them packed, four bytes each, to the task that counts their range.
    """
    range_bits = max(1, (total // COUNTED).bit_length())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges(parts: list[np.ndarray]) -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(parts) >> np.uint64(32 - range_bits), return_counts=True)
            keys = np.repeat(keys, np.minimum(counts, FREQUENT))
            bounds = np.searchsorted(keys >> np.uint64(32), np.arange((1 << range_bits) + 1).astype(np.uint64))
            low = keys.astype(np.uint32)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(bounds) - 1)), pa.array([low[a:b].tobytes() for a, b in zip(bounds, bounds[1:])])],
                ["range", "keys"])

        parts, held = [], 0
        for hashes, _, _ in _new_sets(batches):
            parts.append(hashes)
            held += len(hashes)
            if held > COUNTED:
                yield ranges(parts)
                parts, held = [], 0
        if held:
            yield ranges(parts)

    def counted(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, counts = np.unique(np.concatenate([np.frombuffer(b.as_buffer(), np.uint32) for b in table["keys"]]),
                                return_counts=True)
        often = counts >= FREQUENT
        return pa.table({"key": (key[0].as_py() << 32) + low[often].astype(np.int64), "n": counts[often]})

    counts = stored(docs.select("text").mapInArrow(packed, "range long, keys binary").groupBy("range")
                    .applyInArrow(counted, "key long, n long"), "frequent-shingles")
    least = FREQUENT
    while counts.where(F.col("n") >= least).count() > MOST_FREQUENT:
        least *= 2
    keys = np.sort(counts.where(F.col("n") >= least).select("key").toArrow()["key"].to_numpy()).astype(np.uint64)
    return np.append(keys, np.uint64(range_bits))


def _is_frequent(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    keys, range_bits = frequent[:-1], frequent[-1]
    if not len(keys):
        return np.zeros(len(hashes), bool)
    wanted = hashes >> (np.uint64(32) - range_bits)
    return keys[np.searchsorted(keys, wanted).clip(max=len(keys) - 1)] == wanted


def signatures(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray, rare: np.ndarray
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Signatures and their sets, band by band; a set near the top of its band also counts in the next."""
    band, top, below = 0, SMALLEST_BAND, 0
    while below * SHARED // OF < sizes.max(initial=0):
        member = (sizes > below * SHARED // OF) & (sizes <= top)
        inside = member[owner]
        elements, of, is_rare = hashes[inside], owner[inside], rare[inside]
        if len(elements):
            part = elements >> np.uint64(64 - top.bit_length() + 1) if band else elements
            first = np.ones(len(elements), bool)
            first[1:] = (part[1:] != part[:-1]) | (of[1:] != of[:-1])
            first = np.flatnonzero(first)
            digest = w.mixed(np.add.reduceat(w.mixed(elements), first) + np.uint64(band))
            common = ~np.logical_or.reduceat(is_rare, first)
            digest = (digest >> np.uint64(1)) | (common.astype(np.uint64) << np.uint64(63))
            of = of[first]
            order = np.lexsort((digest, of))
            digest, of = digest[order], of[order]
            place = np.arange(len(of)) - np.searchsorted(of, of)
            chosen = place <= sizes[of] // 3
            yield digest[chosen].view(np.int64), of[chosen]
        band, below, top = band + 1, top, top * 16


def _connected(bitmaps: list[bytes], sizes: np.ndarray, sides: np.ndarray, alone: bool,
               similar: Callable[[int, int], bool]) -> np.ndarray:
    """For each set the first one that it is connected with by pairs that bitmaps allow and ``similar`` accepts."""
    widths = np.array([len(b) for b in bitmaps])
    label = np.arange(len(bitmaps))
    for width in np.unique(widths):
        # Similar sets have bitmaps of the same width or of neighbouring ones.
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        bits = np.array([_folded(bitmaps[r], width) for r in rows])
        for at in range(1, len(rows)):
            row, others = rows[at], rows[:at]
            possible = (label[others] != label[row]) & (np.minimum(widths[others], widths[row]) == width)
            if not alone:
                possible &= sides[others] != sides[row]
            near = np.flatnonzero(possible)
            apart = np.bitwise_count(bits[near] ^ bits[at]).sum(axis=1, dtype=np.int64)
            for other in others[near[_may_be_similar(apart, sizes[others[near]], sizes[row])]]:
                if label[other] != label[row] and similar(other, row):
                    low, high = sorted((label[other], label[row]))
                    label[label == high] = low
    return label


def _links(table: pa.Table, connected: Callable[[np.ndarray, np.ndarray, bool], np.ndarray]) -> pa.Table:
    """Links from the rows of each block pair to the first row that they are connected with."""
    pairs, ids = table["pair"].to_numpy(), table["id"].to_numpy()
    sides, alone = table["side"].to_numpy(), table["alone"].to_numpy(zero_copy_only=False)
    order = np.argsort(pairs, kind="stable")
    found = [np.zeros((0, 2), np.int64)]
    for rows in np.split(order, np.flatnonzero(np.diff(pairs[order])) + 1):
        label = connected(rows, sides[rows], alone[rows[0]])
        found.append(np.column_stack([ids[rows], ids[rows[label]]])[label != np.arange(len(rows))])
    links = np.unique(np.concatenate(found), axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _possible_links(table: pa.Table) -> pa.Table:
    """Links that sizes and bitmaps do not rule out."""
    sizes, bitmaps = table["n"].to_numpy(), table["parity"]
    return _links(table, lambda rows, sides, alone: _connected(
        [bitmaps[int(r)].as_py() for r in rows], sizes[rows], sides, alone, lambda a, b: True))


def _verified_links(table: pa.Table) -> pa.Table:
    """Links between sets that are similar."""
    def connected(rows: np.ndarray, sides: np.ndarray, alone: bool) -> np.ndarray:
        sets = [np.frombuffer(table["elements"][int(r)].as_buffer(), np.uint64) for r in rows]
        sizes = np.array([len(s) for s in sets])

        def similar(a: int, b: int) -> bool:
            small, large = sorted((sets[a], sets[b]), key=len)
            at = np.searchsorted(large, small).clip(max=len(large) - 1)
            shared = int((large[at] == small).sum())
            return OF * shared >= SHARED * (len(small) + len(large) - shared)

        bitmaps = parity_bitmaps(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]))
        return _connected(bitmaps, sizes, sides, alone, similar)

    return _links(table, connected)


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for texts in w.chunks(batch.column(1)):
            hashes, bounds = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(texts)),
                 pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], ["id", "elements"])
            row += len(texts)


def similar_documents(docs: DataFrame) -> DataFrame:
    """Connected groups of ``docs`` (doc_id, text) with shingle sets of Jaccard similarity 0.75 or more.

    Words are separated by ASCII white space, and A-Z count as a-z.  Returns one row per
    row of ``docs``: doc_id, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest doc_id reachable by links, itself included.
    A null text, or one without words, has an empty set and links with nothing.
    Equal sets are linked by their digest and compared with others once.
    A doc_id may be null or repeated, as rows are told apart by their place: ``docs`` is read several times and must
    give its rows in the same order, as stored tables do.  A group without any doc_id has a null component_id.

    Sets of more than ``SMALLEST_BAND`` elements share a signature unless their
    elements crowd into under a third of as many partitions, which
    has a chance of less than one in 10^20.
    """
    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    described = stored(docs.mapInArrow(
        _described, "doc_id long, row long, n_shingles long, digest long, parity binary"), "shingle-sets")
    sets = stored(described.where("n_shingles > 0").groupBy("digest").agg(
        F.min("row").alias("id"), F.min("doc_id").alias("first_doc_id"), F.first("n_shingles").alias("n"), F.first("parity").alias("parity")), "different-sets")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, total))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, owner, digests in _new_sets(batches):
            rare = ~_is_frequent(hashes, frequent.value)
            sizes = np.bincount(owner, minlength=len(digests))
            for signature, of in signatures(hashes, owner, sizes, rare):
                yield pa.RecordBatch.from_arrays([pa.array(signature), pa.array(digests[of]), pa.array(sizes[of], pa.int32())],
                                                 ["signature", "digest", "n"])

    rows = docs.select("text").mapInArrow(signed, "signature long, digest long, n int")
    # Where few texts share a signature, each pair is judged by its bitmaps.  Where many do, a chain
    # through neighbours in order of size holds similar sets together, as no step is too wide.
    holders = Window.partitionBy("signature")
    by_size = holders.orderBy("n", "digest")

    def earlier(steps: int) -> Column:
        n = F.lag("n", steps).over(by_size)
        near = n * OF >= F.col("n") * SHARED
        return F.when(near, F.lag("digest", steps).over(by_size))

    pairs = (rows.select(F.col("digest").alias("a"), (F.count("*").over(holders) > FEW).alias("many"),
                         earlier(1).alias("one"), earlier(2).alias("two"))
             .select("a", "many", F.explode(F.array("one", F.when(~F.col("many"), F.col("two")))).alias("b"))
             .where("b != a")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), "many")
             .distinct())
    pairs = stored(pairs, "signature-pairs")
    first, second = (sets.select(*[F.col(c).alias(f"{c}_{end}") for c in ("digest", "n", "parity")]) for end in "ab")
    judged = (pairs.where(~F.col("many"))
              .join(first, F.col("a") == F.col("digest_a")).join(second, F.col("b") == F.col("digest_b"))
              .where(_bitmaps_allow("parity_a", "parity_b", "n_a", "n_b")))
    sharing = connected_components(pairs.where("many").select("a", "b").union(judged.select("a", "b")))
    described_groups = stored(sharing.withColumnRenamed("id", "digest").join(sets, "digest")
                              .select("id", "n", "parity", F.col("component_id").alias("sharing")), "sharing-sets")
    possible = (in_block_pairs(described_groups, "sharing", "id", BITMAP_BLOCK)
                .select("batch", "pair", "side", "alone", "id", "n", "parity").groupBy("batch")
                .applyInArrow(_possible_links, "a long, b long"))
    candidates = stored(connected_components(possible).withColumnRenamed("component_id", "candidate_group"), "candidates")

    wanted = BloomLevel(candidates.select(F.col("id").alias("key")), candidates.count(), 0.01, 0)
    elements = docs.where(wanted.passes(F.col("row"))).select("row", "text").mapInArrow(
        _packed_sets, "id long, elements binary")
    compared = in_block_pairs(candidates, "candidate_group", "id", BLOCK).join(elements, "id")
    links = (compared.select("batch", "pair", "side", "alone", "id", "elements").groupBy("batch")
             .applyInArrow(_verified_links, "a long, b long"))
    linked = connected_components(links)
    groups = stored(sets.select("id", "digest", "first_doc_id").join(linked, "id", "left").select(
        "digest", "first_doc_id", F.coalesce("component_id", "id").alias("group")), "set-groups")
    first = groups.groupBy("group").agg(F.min("first_doc_id").alias("component_id"))
    return described.select("doc_id", "n_shingles", "digest").join(
        groups.join(first, "group").select("digest", "component_id"), "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
