"""Words that occur together more often than apart, counted by tries of candidate phrases.

A phrase can only be frequent if all its parts are.  So words that occur often enough get numbers,
pairs of numbered words are counted, then triples of which both pairs are frequent.  These counts
say which phrases rank first in their language.  Only those become candidates: they and their
parts go into double-array tries, in which a state ``s`` moves by the byte ``b`` to ``base[s] + b`` if that
slot names ``s`` as its parent.  A task starts at all words of its texts at once and moves
every position on by one byte at a time, until none is left; whenever a word ends, the states
reached say which candidates occur there.  The counts of all tasks add up to exact ones.

A trie has a bounded size, and each trie reads the texts once.  Their number depends on the number
of languages and of phrases wanted, not on the size of the corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyroute.llm import words as w
from skyroute.llm.shared import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BREAKS = np.isin(w.BYTE, np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
WORD = ~(BREAKS | (w.BYTE == 32) | (w.BYTE == 9))
SPACE, END = 32, 10  # after a word: another one follows in the piece, or none
LINE_END = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
# Bits of the set of frequent pairs that tasks hold: 16 MB.
SET_BITS = 1 << 27
# Phrases that a task counts together, and bytes of words.
GROUP_PHRASES = 1 << 23
GROUP_BYTES = 1 << 26
# Bytes of candidates in one trie; its arrays take up to about 10 times as much.
TRIE_BYTES = 6 << 20


def _joined_texts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """Words of a few texts, each followed by SPACE or END, with their first bytes, their texts and all languages."""
    row = 0
    for texts in w.chunks(batch.column("text")):
        # A line end after every text parts its last word from the next text.
        data, offsets = w.text_bytes(pc.binary_join_element_wise(texts.cast(pa.large_string()), *LINE_END))
        langs = batch.column("lang").slice(row, len(texts))
        row += len(texts)
        inside = WORD[data]
        after = np.zeros(len(data), bool)
        after[1:] = inside[:-1] & ~inside[1:]
        kept = np.flatnonzero(inside | after)
        line = w.FOLDED[data[kept]]
        gaps = np.flatnonzero(after[kept])  # the byte after each word
        if not len(gaps):
            continue
        starts = np.append(0, gaps[:-1] + 1)
        breaks = np.cumsum(BREAKS[data])
        places = kept[starts]
        parted = np.append(breaks[places[1:]] != breaks[places[:-1]], True)
        line[gaps] = np.where(parted, END, SPACE)
        yield line, starts, np.searchsorted(offsets, places, side="right") - 1, langs


def _word_hashes(line: np.ndarray, text: np.ndarray, langs: pa.Array) -> np.ndarray:
    """The hash of each word with its language."""
    words, _ = w.word_hashes(line, np.array([0, len(line)]), WORD)
    names = langs.dictionary_encode()
    seeds, _ = w.word_hashes(*w.text_bytes(pc.binary_join_element_wise(names.dictionary, "x", "")), np.ones(256, bool))
    return w.mixed(words ^ seeds[names.indices.to_numpy()][text])


def _slices(line: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.Array:
    lengths = end - first
    bounds = np.append(0, np.cumsum(lengths)).astype(np.int64)
    taken = np.repeat(first - bounds[:-1], lengths) + np.arange(bounds[-1])
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(line[taken])).cast(pa.string())


def _frequent_words(docs: DataFrame, min_count: int) -> DataFrame:
    """Words that occur at least ``min_count`` times in their language: hash, lang, word, n."""
    def counted(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        _, at, place = np.unique(table["hash"].to_numpy(), return_index=True, return_inverse=True)
        n = np.bincount(place, table["n"].to_numpy()).astype(np.int64)
        return table.take(pa.array(at)).set_column(3, "n", pa.array(n)).combine_chunks().to_batches()[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for line, starts, text, langs in _joined_texts(batch):
                hashes, at, n = np.unique(_word_hashes(line, text, langs), return_index=True, return_counts=True)
                ends = np.append(starts[1:], len(line)) - 1
                held.append(pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), langs.take(pa.array(text[at])), _slices(line, starts[at], ends[at]), pa.array(n)],
                    ["hash", "lang", "word", "n"]))
                size += held[-1].nbytes
                if size > GROUP_BYTES:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return (docs.mapInArrow(count, "hash long, lang string, word string, n long").groupBy("hash", "lang", "word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _numbers(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each hash among the ``known`` ones, which are sorted and end with the largest number; else -1."""
    place = np.searchsorted(known, hashes)
    return np.where(known[place] == hashes, place, -1)


def _numbered(words: DataFrame, known: Broadcast) -> DataFrame:
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(batch.column("hash").to_numpy().view(np.uint64), known.value)
            yield batch.set_column(0, "number", pa.array(numbers))

    return words.mapInArrow(number, "number long, lang string, word string, n long")


def _pairs(numbers: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The numbers of each word and the next one in its piece, as one number; -1 if one of them has none."""
    pairs = np.full(len(numbers), -1)
    pairs[:-1] = np.where(follows[:-1] & (numbers[:-1] >= 0) & (numbers[1:] >= 0), numbers[:-1] << 32 | numbers[1:], -1)
    return pairs


def _places(pairs: np.ndarray) -> np.ndarray:
    return w.mixed(pairs.view(np.uint64)) % np.uint64(SET_BITS)


def _pair_set(pairs: DataFrame) -> np.ndarray:
    """The set of pairs as bits; some others may share their places."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_places(batch.column("pair").to_numpy()).view(np.int64))], ["place"])

    held = (pairs.select("pair").mapInArrow(places, "place long").groupBy(F.floor(F.col("place") / 8).cast("int").alias("byte"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("place") % 8).cast("int"))).cast("short").alias("value"))).toArrow()
    bits = np.zeros(SET_BITS // 8, np.uint8)
    bits[held["byte"].to_numpy()] = held["value"].to_numpy()
    return bits


def _frequent_phrases(docs: DataFrame, known: Broadcast, min_count: int, pair_set: Broadcast | None = None) -> DataFrame:
    """Pairs of numbered words that occur at least ``min_count`` times, or with a ``pair_set`` triples of which both
    pairs are in it: the number of the first word or pair, that of the last word, and n."""
    def found(numbers: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = _pairs(numbers, follows)
        if pair_set is None:
            at = np.flatnonzero(pairs >= 0)
            return numbers[at], numbers[at + 1]
        place = _places(pairs)
        frequent = (pairs >= 0) & (pair_set.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        at = np.flatnonzero(frequent[:-1] & frequent[1:])
        return pairs[at], numbers[at + 2]

    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        first, last = (np.concatenate(x) for x in zip(*held))
        firsts, place = np.unique(first, return_inverse=True)
        phrases, n = np.unique(place << 32 | last, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(firsts[phrases >> 32]), pa.array(phrases & 0xFFFFFFFF), pa.array(n)], ["first", "last", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for line, starts, text, langs in _joined_texts(batch):
                ends = np.append(starts[1:], len(line)) - 1
                held.append(found(_numbers(_word_hashes(line, text, langs), known.value), line[ends] == SPACE))
                size += len(held[-1][0])
                if size > GROUP_PHRASES:
                    yield counted(held)
                    held, size = [], 0
        if size:
            yield counted(held)

    return (docs.mapInArrow(count, "first long, last long, n long").groupBy("first", "last")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def double_array(keys: pa.Array) -> dict[str, np.ndarray]:
    """A trie of ``keys`` (in byte order, distinct): base and parent of each slot, and the key that ends there or -1.

    The root has slot 0.  States with many followers are placed first, at random bases,
    until all their slots are free.
    """
    rng = np.random.default_rng(0)
    data, offsets = w.text_bytes(keys)
    lengths = np.diff(offsets)
    state = np.zeros(len(keys), np.int32)
    key = np.arange(len(keys), dtype=np.int32)
    parents, symbols, ending, count, depth = [], [], [(state[lengths == 0], key[lengths == 0])], 1, 0
    while len(key := key[lengths[key] > depth]):
        symbol, parent = data[offsets[key] + depth], state[key]
        new = np.append(True, (symbol[1:] != symbol[:-1]) | (parent[1:] != parent[:-1]))
        state[key] = count + np.cumsum(new) - 1
        parents.append(parent[new])
        symbols.append(symbol[new])
        count += int(new.sum())
        depth += 1
        done = key[lengths[key] == depth]
        ending.append((state[done], done))
    parent, symbol = (np.concatenate([np.zeros(1, np.int32), *x]).astype(np.int32) for x in (parents, symbols))

    size = count * 4 // 3 + 1024
    base, slot = np.zeros(count, np.int32), np.zeros(count, np.int32)
    free = np.ones(size, bool)
    free[0] = False
    children = np.arange(1, count, dtype=np.int32)
    fan_out = np.bincount(parent[1:], minlength=count)
    for least in (64, 16, 4, 2, 1):
        left = children[(fan_out[parent[1:]] >= least) & (slot[1:] == 0)]
        while len(left):
            states = np.unique(parent[left])
            base[states] = rng.integers(1, size - 256, len(states), np.int32)
            wanted = base[parent[left]] + symbol[left]
            owner = np.full(size, -1, np.int32)
            owner[wanted] = parent[left]  # the last one to ask
            refused = np.zeros(count, bool)
            refused[parent[left][~free[wanted] | (owner[wanted] != parent[left])]] = True
            placed = ~refused[parent[left]]
            slot[left[placed]] = wanted[placed]
            free[wanted[placed]] = False
            left = left[~placed]
    trie = {"base": np.zeros(size, np.int32)} | {name: np.full(size, -1, np.int32) for name in ("parent", "key")}
    trie["base"][slot] = base
    trie["parent"][slot[1:]] = slot[parent[1:]]
    states, ended = (np.concatenate(x) for x in zip(*ending))
    trie["key"][slot[states]] = ended
    return trie


def _moved(trie: dict[str, np.ndarray], state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    following = trie["base"][state] + symbol
    return following, trie["parent"][following] == state


def _trie_counts(docs: DataFrame, keys: pa.Array) -> DataFrame:
    """How often each key of one trie occurs, by its place among them, summed over all tasks."""
    shared, size = docs.sparkSession.sparkContext.broadcast(double_array(keys)), len(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, totals = shared.value, np.zeros(size, np.int64)
        for batch in batches:
            for line, place, text, langs in _joined_texts(batch):
                names = langs.dictionary_encode()
                roots = np.zeros(len(names.dictionary), np.int32)
                for k, name in enumerate(names.dictionary.to_pylist()):
                    for symbol in f"{name}\n".encode():
                        following, known = _moved(trie, roots[k:k + 1], np.int32(symbol))
                        roots[k] = following[0] if known[0] else -1
                        if roots[k] < 0:
                            break
                state = roots[names.indices.to_numpy()][text]
                place, state = place[state >= 0], state[state >= 0]
                while len(place):
                    symbol = line[place]
                    found = trie["key"][state[(symbol == SPACE) | (symbol == END)]]
                    totals += np.bincount(found[found >= 0], minlength=size)
                    following, known = _moved(trie, state, symbol.astype(np.int32))
                    known &= symbol != END
                    place, state = place[known] + 1, following[known]
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["place", "n"])

    counts = stored(docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")), "trie-counts")
    shared.destroy()
    return counts


def phrase_counts(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each of the distinct ``phrases`` (lang, phrase) occurs in ``docs`` (lang, text): lang, phrase, n."""
    found = phrases.withColumn("key", F.concat_ws("\n", "lang", "phrase"))
    tries = (found.agg(F.sum(F.octet_length("key"))).first()[0] or 0) // TRIE_BYTES + 1
    in_trie = Window.partitionBy("trie").orderBy("key")  # as many as fit into a trie
    candidates = stored(found.withColumn("trie", F.pmod(F.xxhash64("key"), F.lit(tries)))
                        .withColumn("place", F.row_number().over(in_trie).cast("long") - 1), "phrase-candidates")
    counts = []
    for trie in range(tries):
        keys = candidates.where(F.col("trie") == trie).select("key", "place").sort("place").select("key").toArrow()
        counts.append(_trie_counts(docs, keys["key"].combine_chunks()).withColumn("trie", F.lit(trie).cast("long")))
    return candidates.join(reduce(DataFrame.union, counts), ["trie", "place"]).select("lang", "phrase", "n")


def _score(a: str, left: str, right: str) -> Column:
    return F.expr(f"cast({a} as decimal(16,0)) * {a} * 1000000 div (cast({left} as decimal(19,0)) * {right})")


def _best_first(*more: str) -> WindowSpec:
    return Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), *more)


def leading_phrases(docs: DataFrame, min_count: int, covered_percent: int, top: int) -> DataFrame:
    """The ``top`` phrases of each language, each with the two parts of its lowest-scoring cut: lang, phrase, left, right."""
    context = docs.sparkSession.sparkContext
    frequent = stored(_frequent_words(docs, min_count), "frequent-words")
    hashes = frequent.select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    known = context.broadcast(np.append(np.sort(hashes), np.uint64(0xFFFFFFFFFFFFFFFF)))
    words = stored(_numbered(frequent, known), "numbered-words")

    def pair(first: str, second: str) -> Column:
        return F.shiftleft(first, 32).bitwiseOR(F.col(second))

    pairs = stored(_frequent_phrases(docs, known, min_count).select(
        "first", F.col("last").alias("second"), pair("first", "last").alias("pair"), F.col("n").alias("a")), "frequent-pairs")
    pair_set = context.broadcast(_pair_set(pairs))
    triples = stored(_frequent_phrases(docs, known, min_count, pair_set).select(
        F.shiftright("first", 32).alias("first"), F.col("first").bitwiseAND(F.lit(0xFFFFFFFF)).alias("second"),
        F.col("last").alias("third"), F.col("first").alias("earlier"), F.col("n").alias("a"))
        .withColumn("later", pair("second", "third")), "frequent-triples")
    known.destroy()
    pair_set.destroy()

    def word(name: str, count: str, *more: str) -> DataFrame:
        return words.select(F.col("number").alias(name), F.col("n").alias(count), *more)

    def part(name: str, count: str) -> DataFrame:
        return pairs.select(F.col("pair").alias(name), F.col("a").alias(count))

    longer = (triples.select("a", F.explode(F.array("earlier", "later")).alias("pair"))
              .groupBy("pair").agg(F.max("a").alias("longer")))
    scored = (pairs.join(longer, "pair", "left")
              .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
              .join(word("first", "l", "lang"), "first").join(word("second", "r"), "second")
              .select("lang", "first", "second", F.lit(None).cast("long").alias("third"), "a", _score("a", "l", "r").alias("score"),
                      F.lit(1).alias("k")))
    cuts = F.array_min(F.array(*(F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k")) for k in (1, 2))))
    scored = scored.union(
        triples.join(word("first", "l1", "lang"), "first").join(part("later", "r1"), "later")
        .join(part("earlier", "l2"), "earlier").join(word("third", "r2"), "third")
        .withColumn("cut", cuts).select("lang", "first", "second", "third", "a", "cut.score", "cut.k"))
    leading = scored.withColumn("rank", F.rank().over(_best_first())).where(F.col("rank") <= top)
    for name in ("first", "second", "third"):
        leading = leading.join(words.select(F.col("number").alias(name), F.col("word").alias(f"{name}_word")), name, "left")
    one, two, three = "first_word", "second_word", "third_word"
    return (leading.withColumn("phrase", F.concat_ws(" ", one, two, three))
            .withColumn("place", F.row_number().over(_best_first("phrase"))).where(F.col("place") <= top)
            .select("lang", "phrase", F.when(F.col("k") == 1, F.col(one)).otherwise(F.concat_ws(" ", one, two)).alias("left"),
                    F.when(F.col("k") == 1, F.concat_ws(" ", two, three)).otherwise(F.col(three)).alias("right")))


def collocations(docs: DataFrame, min_count: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 or 3 words in each language whose parts occur together most exclusively.

    ``docs`` has lang (null: ``und``) and text (null: none).  Texts are lower-cased (A-Z) and cut into pieces at
    punctuation and line ends, and those into words at blanks.  A phrase counts if it occurs ``min_count`` times.  Cut after one
    of its words, its score is a^2 / (l r) in millionths, rounded down, with a, l and r the occurrences of
    the phrase and of both parts; the cut with the lowest score counts, then the first one.  A phrase inside a longer
    one that has ``covered_percent`` of its occurrences or more is left out.  ``rank`` orders by score and a, descending,
    then phrase; n is the number of words in the language.  No texts give no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    leading = stored(leading_phrases(docs, min_count, covered_percent, top), "leading-phrases")
    counts = phrase_counts(docs, leading.select("lang", F.explode(F.array("phrase", "left", "right")).alias("phrase")).distinct())
    sizes = docs.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D.,;:!?]+"))).cast("long").alias("n"))
    for name, count in (("phrase", "a"), ("left", "l"), ("right", "r")):
        leading = leading.join(counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)), ["lang", name])
    return (leading.withColumn("score", _score("a", "l", "r"))
            .withColumn("rank", F.row_number().over(_best_first("phrase")).cast("long"))
            .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
