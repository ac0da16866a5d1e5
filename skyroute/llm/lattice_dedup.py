"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors at random to a few groups of eight dimensions and
finds the nearest point of the E8 lattice in each.  A vector is filed under the cell that
these points name together and under its nearest neighbours.  The number of points and the
size of cells follow from the number of vectors: a vector shares a cell with about as many unrelated ones
in a large table as in a small one.  The number of tables follows from the cosine asked for:
two vectors exactly that close share a cell of some table in 99 of 100 cases, closer
ones more often.  Cosines then decide, in double precision.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.llm import words as w
from skyroute.llm.groups import connected_components, in_block_pairs
from skyroute.llm.shared import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOURS = 2
# Part of the pairs at exactly the threshold that may share no cell.
MISSED = 0.01
# Unrelated vectors have the same lattice point this often with cells of a good size; more points then tell them apart.
SAME_POINT = 0.014
# Mean squared distance to the nearest point of E8, per dimension.
SPREAD = 0.0717
# Vectors whose cells are found at once.
SLICE = 2048
# Vectors of small cells, which are compared together.
FEW = 32
# Vectors of a large cell or component that are compared at once.
BLOCK = 1024

# The 240 shortest vectors of E8: steps from a cell to its neighbours.
_PAIRS = [np.bincount([i, j], [a, b], 8) for i, j in itertools.combinations(range(8), 2)
          for a in (1, -1) for b in (1, -1)]
_HALVES = [np.array(s) / 2 for s in itertools.product((1, -1), repeat=8) if np.prod(s) > 0]
STEPS = np.array(_PAIRS + _HALVES)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum."""
    whole = np.rint(points)
    error = points - whole
    odd = np.flatnonzero(whole.sum(axis=1) % 2)
    worst = np.abs(error[odd]).argmax(axis=1)
    whole[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return whole


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The point of E8 nearest to each row: whole numbers or halves, with an even sum."""
    whole, halves = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - halves) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, halves)


def _unit_vectors(column: pa.ListArray) -> np.ndarray:
    vectors = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_cells(projected: np.ndarray) -> Iterator[np.ndarray]:
    """Twice the lattice points of each row's own cell, then those of its nearest neighbours.

    A row holds a point in eight dimensions for each lattice point; a neighbour differs in one of them.
    """
    count = len(projected)
    points = projected.reshape(-1, 8)
    own = nearest_lattice_points(points)
    away = ((own - points) @ STEPS.T).reshape(count, -1)
    own = own.reshape(count, -1, 8)
    yield 2 * own.reshape(count, -1)
    for near in np.argpartition(away, NEIGHBOURS, axis=1)[:, :NEIGHBOURS].T:
        cell = own.copy()
        cell[np.arange(count), near // len(STEPS)] += STEPS[near % len(STEPS)]
        yield 2 * cell.reshape(count, -1)


def cell_plan(vectors: int, threshold: float) -> tuple[int, float, int]:
    """Lattice points per key, size of cells and number of tables for so many vectors.

    Of unrelated vectors about one has the same own cell.  How often vectors at the threshold share a
    cell is found by trying made-up pairs: their projections are normal numbers that correlate by the cosine.
    """
    share = 1 / max(vectors, 20)
    points = max(1, round(math.log(share) / math.log(SAME_POINT)))
    # The chance of the same point is (size^2 / (4 pi (1 + SPREAD size^2)))^4, solved for the size.
    side = 4 * math.pi * share ** (1 / (4 * points))
    size = math.sqrt(side / (1 - SPREAD * side))
    random = np.random.default_rng(0)
    one, noise = random.normal(size=(2, 2 * SLICE, 8 * points))
    shift = random.random(8 * points)
    other = threshold * one + math.sqrt(max(0, 1 - threshold ** 2)) * noise
    ones, others = (list(nearest_cells(x / size + shift)) for x in (one, other))
    shared = np.any([(a == b).all(axis=1) for a in ones for b in others], axis=0).mean()
    return points, size, math.ceil(math.log(MISSED) / math.log1p(-np.clip(shared, 1 / SLICE, 1 - MISSED)))


def _cells(points: int, size: float, tables: int):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths = batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()
            for length in np.unique(lengths):
                same_length = np.flatnonzero(lengths == length)
                for rows in np.split(same_length, range(SLICE, len(same_length), SLICE)):
                    vectors = _unit_vectors(batch.column(1).take(pa.array(rows)))
                    random = np.random.default_rng(int(length))
                    for table in range(tables):
                        shift = random.random(8 * points)
                        projected = vectors @ random.normal(size=(length, 8 * points)) / size + shift
                        for cell in nearest_cells(projected):
                            keys = np.full(len(rows), table << 32 | int(length), np.uint64)
                            for code in cell.astype(np.int64).view(np.uint64).T:
                                keys = w.mixed(keys * w.STEP + code)
                            yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(keys.view(np.int64))], ["id", "cell"])
    return cells


def _by_length(table: pa.Table) -> Iterator[dict[str, np.ndarray]]:
    """Rows whose vectors have one length, in order of their block pair; ``size`` is the number of rows of that pair."""
    column = table["vector"].combine_chunks()
    lengths = column.value_lengths().to_numpy()
    pairs = table["pair"].to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        rows = rows[np.argsort(pairs[rows], kind="stable")]
        _, group, sizes = np.unique(pairs[rows], return_inverse=True, return_counts=True)
        yield {name: table[name].to_numpy()[rows] for name in ("id", "copies", "pair", "side", "alone")} | {
            "size": sizes[group], "vectors": _unit_vectors(column.take(pa.array(rows)))}


def _few_linked(rows: dict[str, np.ndarray], threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within all block pairs of up to ``FEW`` rows: rows one apart at once, then two apart, and so on."""
    for apart in range(1, FEW):
        one = np.flatnonzero((rows["size"][apart:] <= FEW) & (rows["pair"][apart:] == rows["pair"][:-apart]))
        for part in np.split(one, range(SLICE, len(one), SLICE)):
            cosines = np.einsum("ij,ij->i", rows["vectors"][part], rows["vectors"][part + apart])
            yield part[cosines >= threshold], part[cosines >= threshold] + apart


def _many(rows: dict[str, np.ndarray]) -> Iterator[dict[str, np.ndarray]]:
    """The rows of each block pair of more than ``FEW`` rows."""
    many = np.flatnonzero(rows["size"] > FEW)
    for group in np.split(many, np.flatnonzero(np.diff(rows["pair"][many])) + 1):
        if len(group):
            yield {name: column[group] for name, column in rows.items()}


def _spanning_links(threshold: float):
    def links(table: pa.Table) -> pa.Table:
        found = [np.zeros((0, 2), np.int64)]
        for same_length in _by_length(table):
            ids = same_length["id"]
            found += [np.column_stack([ids[one], ids[other]]) for one, other in _few_linked(same_length, threshold)]
            for rows in _many(same_length):
                linked = rows["vectors"] @ rows["vectors"].T >= threshold
                np.fill_diagonal(linked, True)
                if linked.sum() == len(linked):
                    continue
                label, last = rows["id"], None
                while last is None or (label != last).any():
                    last, label = label, np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
                found.append(np.column_stack([rows["id"], label])[label != rows["id"]])
        distinct = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": distinct[:, 0], "b": distinct[:, 1]})
    return links


def _link_counts(threshold: float):
    def counts(table: pa.Table) -> pa.Table:
        ids, totals = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for same_length in _by_length(table):
            copies, side, alone = (same_length[name] for name in ("copies", "side", "alone"))
            for one, other in _few_linked(same_length, threshold):
                meant = alone[one] | (side[one] != side[other])
                one, other = one[meant], other[meant]
                ids += [same_length["id"][one], same_length["id"][other]]
                totals += [copies[other], copies[one]]
            for rows in _many(same_length):
                linked = rows["vectors"] @ rows["vectors"].T >= threshold
                np.fill_diagonal(linked, False)
                linked &= rows["alone"][0] | (rows["side"][:, None] != rows["side"])
                ids.append(rows["id"])
                totals.append(linked @ rows["copies"])
        return pa.table({"id": np.concatenate(ids), "n": np.concatenate(totals)})
    return counts


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links between the rows of ``vectors`` (id, vector) with a cosine of at least ``threshold``.

    Returns one row per row: id, ``n_links`` (other rows linked directly) and
    ``component_id`` (smallest id reachable by links).  A vector that is null,
    empty or zero, or holds null or non-finite numbers, links with nothing; so
    do vectors of different lengths.  A null id is left out of the smallest, and rows
    with the same id are separate rows.  Equal vectors are compared once and
    counted as often as they occur.  All links of a component are counted, found through a
    cell or not; only a component that no cell holds together can be split.
    """
    usable = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False))
    keyed = vectors.select("id", "vector", F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2"))
    # Distinct vectors have numbers of their own, as an id may be null or repeated.
    distinct = stored(keyed.where(usable).groupBy("k1", "k2").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("id", F.monotonically_increasing_id()), "vectors")

    plan = cell_plan(distinct.count(), threshold)
    cells = stored(distinct.select("id", "vector").mapInArrow(_cells(*plan), "id long, cell long"), "vector-cells")
    compared = in_block_pairs(cells, "cell", "id", BLOCK).join(distinct, "id")
    columns = ["batch", "pair", "side", "alone", "id", "copies", "vector"]
    links = compared.select(columns).groupBy("batch").applyInArrow(_spanning_links(threshold), "a long, b long")
    components = stored(connected_components(links), "vector-components")

    within = in_block_pairs(components, "component_id", "id", BLOCK).join(distinct, "id")
    counts = (within.select(columns).groupBy("batch").applyInArrow(_link_counts(threshold), "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")))
    found = distinct.select("k1", "k2", "id", "first_id", "copies").join(components, "id", "left").join(
        counts, "id", "left").withColumn("group", F.coalesce("component_id", "id"))
    first = found.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = found.drop("component_id").join(first, "group").select(
        "k1", "k2", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (keyed.select("id", usable.alias("usable"), F.when(usable, F.col("k1")).alias("k1"), "k2").join(found, ["k1", "k2"], "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
