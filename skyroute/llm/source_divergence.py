"""How far the sources of each language differ in their use of terms.

Terms of a language by its sources form a matrix of counts, most of them zero.  The
matrix is cut into blocks of terms; each is held as a K-squared tree: every node says
whether its quadrant has a count at all, and only quadrants that have one are divided, K
ways along sources and K ways along terms.  Two sources are compared by walking their
quadrants together.  Where both are empty, all terms have the same two shares, so one
price times the number of terms is exact; only where one isn't empty does the walk go on.

All figures are whole numbers, so results don't depend on the order of work.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroute.llm import words as w
from skyroute.llm.shared import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LETTERS = (w.BYTE >= 128) | np.isin(w.FOLDED, np.arange(97, 123))
# Ways in which a tree node is divided along each side.
K = 4
# Sources compared with each other in one task.
TILE = 256
# Comparisons of one term between two sources that a task makes at most, were nothing empty.
TASK_CELLS = 1 << 21
# Text whose terms are counted together.
GROUP_BYTES = 16 << 20
SCALE = 1_000_000_000


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each language and source of a group of texts, and the texts with it."""
    for batch in batches:
        row = 0
        for texts in w.chunks(batch.column("text"), GROUP_BYTES):
            keys = pa.table([batch.column(c).slice(row, len(texts)) for c in ("lang", "source")], ["lang", "source"])
            row += len(texts)
            terms, text = w.word_strings(*w.text_bytes(texts), LETTERS)
            terms = terms.dictionary_encode()
            if not len(terms):
                continue
            places = keys.append_column("place", pa.array(np.arange(len(keys))))
            first = places.group_by(["lang", "source"]).aggregate([("place", "min")])
            group = places.join(first, ["lang", "source"]).sort_by("place")["place_min"].to_numpy()
            width = len(terms.dictionary)
            code = terms.indices.to_numpy().astype(np.int64)
            cells, n = np.unique(group[text] * width + code, return_counts=True)
            in_texts = np.unique(text * width + code)
            _, docs = np.unique(group[in_texts // width] * width + in_texts % width, return_counts=True)
            at = pa.array(cells // width)
            yield pa.RecordBatch.from_arrays(
                [pc.take(keys["lang"].combine_chunks(), at), pc.take(keys["source"].combine_chunks(), at),
                 pc.take(terms.dictionary, pa.array(cells % width)).cast(pa.string()), pa.array(n), pa.array(docs)],
                ["lang", "source", "term", "n", "docs"])


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def quadrants(filled: np.ndarray) -> list[np.ndarray]:
    """Levels of a K-squared tree over a matrix with sides of a power of K: which quadrants hold anything.

    The first level is a single quadrant, the last one the matrix itself.  A side that is down
    to one quadrant isn't divided further.
    """
    levels = [filled]
    while levels[0].size > 1:
        rows, columns = levels[0].shape
        r, c = min(K, rows), min(K, columns)
        levels.insert(0, levels[0].reshape(rows // r, r, columns // c, c).any(axis=(1, 3)))
    return levels


def compared(left: np.ndarray, right: np.ndarray, left_empty: np.ndarray, right_empty: np.ndarray) -> np.ndarray:
    """Sum of distances over all terms, for each source of ``left`` with each of ``right``.

    Rows are sources, columns terms, values shares; 0 stands for a count of zero,
    whose share is the source's value in ``left_empty`` or ``right_empty``.
    """
    shape = (len(left), len(right))
    side = K ** max(0, int(np.ceil(np.log(max(shape)) / np.log(K) - 1e-9)))
    width = K ** max(0, int(np.ceil(np.log(max(1, left.shape[1])) / np.log(K) - 1e-9)))

    def tree(shares: np.ndarray) -> list[np.ndarray]:
        padded = np.zeros((side, width), bool)
        padded[:shares.shape[0], :shares.shape[1]] = shares > 0
        return quadrants(padded)

    a, b = tree(left), tree(right)
    both_empty = np.zeros(shape, np.int64)  # terms that neither source has
    total = np.zeros(shape, np.int64)
    i = j = k = np.zeros(1, np.int64)
    for level, (x, y) in enumerate(zip(a, b)):
        rows, columns = side // x.shape[0], width // x.shape[1]  # size of a quadrant here
        empty = ~(x[i, k] | y[j, k])
        terms = np.clip(left.shape[1] - k[empty] * columns, 0, columns)
        quads = np.zeros((x.shape[0], x.shape[0]), np.int64)
        np.add.at(quads, (i[empty], j[empty]), terms)
        both_empty += np.repeat(np.repeat(quads, rows, 0), rows, 1)[:shape[0], :shape[1]]
        i, j, k = i[~empty], j[~empty], k[~empty]
        if level + 1 < len(a):
            r, c = a[level + 1].shape[0] // x.shape[0], a[level + 1].shape[1] // x.shape[1]
            di, dj, dk = (d.reshape(-1) for d in np.meshgrid(np.arange(r), np.arange(r), np.arange(c), indexing="ij"))
            i, j, k = ((old[:, None] * by + d).reshape(-1) for old, by, d in ((i, r, di), (j, r, dj), (k, c, dk)))
            inside = (i * (rows // r) < shape[0]) & (j * (rows // r) < shape[1])
            i, j, k = i[inside], j[inside], k[inside]
    p, q = left[i, k], right[j, k]
    np.add.at(total, (i, j), _distance(np.where(p > 0, p, left_empty[i]), np.where(q > 0, q, right_empty[j])))
    return total + both_empty * _distance(left_empty[:, None], right_empty[None, :])


def _block_distances(block: pa.Table) -> pa.Table:
    """Distances between the sources of two tiles over one block of terms, and how many of its terms were seen.

    Terms that no source of either tile has aren't.  Rows without a term name a source and its share for a count of zero.
    """
    is_source = pc.is_null(block["term"])
    sources, cells = block.filter(is_source), block.filter(pc.invert(is_source))
    terms = cells["term"].combine_chunks().dictionary_encode()
    sides = []
    for side in (0, 1):
        named = sources.filter(pc.equal(sources["side"], side))
        of_side = pc.equal(cells["side"], side)
        own = cells.filter(of_side)
        shares = np.zeros((len(named), len(terms.dictionary)), np.int64)
        rows = pc.index_in(own["source"], named["source"].combine_chunks()).to_numpy()
        shares[rows, terms.indices.filter(of_side.combine_chunks()).to_numpy()] = own["p"].to_numpy()
        sides.append((named["source"].combine_chunks(), shares, named["p"].to_numpy()))
    (names, left, left_empty), (others, right, right_empty) = sides
    value = compared(left, right, left_empty, right_empty)
    i, j = (x.reshape(-1) for x in np.indices(value.shape))
    return pa.table({"lang": pa.repeat(block["lang"][0], len(i)), "source": names.take(pa.array(i)),
                     "item": others.take(pa.array(j)), "value": value.reshape(-1),
                     "seen": pa.repeat(pa.scalar(len(terms.dictionary), pa.int64()), len(i))})


def _share(n: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * terms)), exact for any counts."""
    return F.expr(f"1 + cast({n} + 2 as decimal(20,0)) * {SCALE} div cast({total} + 2 * {terms} as decimal(20,0))")


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    ``docs`` has lang, source and text; null counts as ''.  Terms are runs of letters A-Z,
    lower-cased, and non-ASCII characters; those in at least ``min_docs`` texts of the language
    count.  A term's share p in a source, or q in the source or language it is compared with,
    is smoothed by two occurrences, in parts of a billion.  The distance is (p-q)^2 / (p+q), rounded down.

    Rows of part ``pair`` hold the sum of all terms' distances to each other source of the
    language; those of part ``term`` the ``top_terms`` terms that the source has and uses more than its language.
    ``rank`` orders each source's rows of a part by value, descending, then item.  A language
    without terms that count has pairs of value 0.  No rows give no rows.
    """
    named = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(
        named.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "source-terms")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= min_docs).drop("docs"), "language-terms")
    cells = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-source-terms")

    # One row for each source of a language, with its tile, and the number of term blocks of the language.
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = named.select("lang", "source").distinct().join(languages, "lang", "left").join(
        sizes, ["lang", "source"], "left").na.fill(0, ["terms", "lang_total", "total"])
    width = F.least(F.count("*").over(Window.partitionBy("lang")), F.lit(TILE))
    sources = stored(sources.select(
        "*", F.floor(place / TILE).alias("tile"), F.ceil((F.col("terms") + 1) * width * width / TASK_CELLS).alias("blocks"),
        F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(1).alias("p_empty")), "sources")
    shares = cells.join(sources, ["lang", "source"]).withColumns({
        "p": _share("n", "total", "terms"), "q": _share("lang_n", "lang_total", "terms")})

    # Each source meets the tiles up to its own as the right side, and those from its own on as the left one.
    tiles = sources.groupBy("lang").agg((F.max("tile") + 1).alias("tiles"))
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    spread = shares.select("lang", "source", "term", "p", "tile", block.alias("block")).unionByName(
        sources.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("p_empty").alias("p"), "tile",
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")))
    own = F.col("tile")
    sides = F.explode(F.concat(
        F.transform(F.sequence(own, F.col("tiles") - 1),
                    lambda t: F.struct(own.alias("a"), t.alias("b"), F.lit(0).alias("side"))),
        F.transform(F.sequence(F.lit(0).cast("long"), own),
                    lambda t: F.struct(t.alias("a"), own.alias("b"), F.lit(1).alias("side")))))
    sums = (spread.join(tiles, "lang").withColumn("at", sides)
            .select("lang", "source", "term", "p", "block", "at.*")
            .groupBy("lang", "a", "b", "block")
            .applyInArrow(_block_distances, "lang string, source string, item string, value long, seen long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
            .where("source != item"))
    # Sources of two tiles have met once, sources of one tile both ways round.
    ends = sources.select("lang", "source", "tile", "p_empty", "terms")
    apart = sums.join(ends, ["lang", "source"]).join(ends.select(
        "lang", F.col("source").alias("item"), F.col("tile").alias("item_tile"), F.col("p_empty").alias("q_empty")),
        ["lang", "item"]).withColumn("value", F.expr(
            "value + (terms - seen) * ((p_empty - q_empty) * (p_empty - q_empty) div (p_empty + q_empty))"))
    turned = F.when(F.col("tile") != F.col("item_tile"), F.array(F.struct("source", "item"), F.struct(
        F.col("item").alias("source"), F.col("source").alias("item")))).otherwise(F.array(F.struct("source", "item")))
    pairs = apart.select("lang", "value", F.explode(turned).alias("both")).select("lang", "both.*", "value")

    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    terms = shares.where("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    ranked = [part.withColumn("rank", F.row_number().over(by_value)).select(
        "lang", "source", F.lit(name).alias("part"), "item", "value", "rank") for name, part in (("pair", pairs), ("term", terms))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))
