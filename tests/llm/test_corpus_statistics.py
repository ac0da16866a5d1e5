"""Exact copies, source divergence and collocations against plain Python, and odd rows in all operators.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from skyroute.llm import collocations, jobs, source_divergence, url_rules
from skyroute.llm.exact_copies import exact_copies
from skyroute.llm.jaccard_groups import similar_documents
from skyroute.llm.language_id import fit_languages, predicted_language
from skyroute.llm.lattice_dedup import near_vectors
from skyroute.llm.url_rules import judged_urls

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, lang string, source string, text string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    words = ["der", "Über", "straße", "THE", "cat", "sat", "on", "mat", "x1y", "née", "a\x01b", " ", "end"]
    texts = []
    for _ in range(150):
        parts = [rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(rng.randint(1, 60))]
        texts.append("".join(parts))
    texts += [None, "", " . ", "the cat", "THE CAT", "ÜBER", "über", "the cat sat " * 30_000, "zz " * 12, "y" * 200_000]
    texts += texts[:20]
    return [(n, rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "s3", None]), t) for n, t in enumerate(texts)]


def test_exact_copies_keep_the_largest_id(spark, rows, tmp_path):
    spark.createDataFrame(rows, DOCS).withColumns({"kept": F.lit(7), "salt": F.lit("own")}).repartition(6).write.parquet(
        str(tmp_path / "documents.parquet"))
    groups = collections.defaultdict(list)
    for doc_id, _, _, text in rows:
        groups[(text or "").translate(FOLD)].append(doc_id)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    got = jobs.exact_duplicates(spark, str(tmp_path))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected


def test_exact_copies_of_rows_without_or_with_equal_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "A"), (5, "b"), (5, "b"), (None, "b"), (5, "c")], "doc_id long, text string")
    got = exact_copies(docs).groupBy("text_sha256").agg(F.count_if("kept"), F.max("keep_id"), F.max("group_size"))
    assert {tuple(r)[1:] for r in got.collect()} == {(1, None, 2), (1, 5, 3), (1, 5, 1)}
    assert exact_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile, cells", [(256, 1 << 21), (2, 64)])
def test_source_divergence_is_exact(spark, rows, monkeypatch, tile, cells):
    monkeypatch.setattr(source_divergence, "TILE", tile)
    monkeypatch.setattr(source_divergence, "TASK_CELLS", cells)
    used, texts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        used[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))
    expected = set()
    for lang, found in texts.items():
        kept = [t for t, n in found.items() if n >= 10]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        sources = {s: shares(used[lang, s]) for la, s in used if la == lang}
        whole = shares(sum((used[lang, s] for s in sources), collections.Counter()))
        for s, p in sources.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o) for o, q in sources.items() if o != s]
            own = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t) for t in kept if used[lang, s][t] and p[t] > whole[t]]
            expected |= {(lang, s, "pair", o, -v, n) for n, (v, o) in enumerate(sorted(pairs), 1)}
            expected |= {(lang, s, "term", t, -v, n) for n, (v, t) in enumerate(sorted(own)[:10], 1)}
    docs = spark.createDataFrame(rows, DOCS).withColumns({"term": F.lit("clash"), "n": F.lit(1)})
    assert {tuple(r) for r in source_divergence.source_divergence(docs).collect()} == expected
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0
    rare = source_divergence.source_divergence(docs, min_docs=10_000).collect()
    assert {(r.part, r.value) for r in rare} == {("pair", 0)}


@pytest.mark.parametrize("trie_bytes", [8 << 20, 300])
def test_collocations_are_exact(spark, rows, monkeypatch, trie_bytes):
    monkeypatch.setattr(collocations, "TRIE_BYTES", trie_bytes)
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for _, lang, _, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[n:n + k]) for n in range(len(words) - k + 1))
    expected = set()
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= 10}
        longer = collections.Counter()
        for p, a in phrases.items():
            if len(p) == 3:
                longer |= collections.Counter({p[:2]: a}) | collections.Counter({p[1:]: a})
        best = []
        for p, a in phrases.items():
            if 100 * longer[p] < 50 * a:
                score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p), found[p[:k]], found[p[k:]]))
        expected |= {(lang, n, p, -a, left, right, sizes[lang], -s)
                     for n, (s, a, p, left, right) in enumerate(sorted(best)[:20], 1)}
    docs = spark.createDataFrame(rows, DOCS)
    assert {tuple(r) for r in collocations.collocations(docs, top=20).collect()} == expected
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_tries_hold_leading_phrases_only(spark, monkeypatch):
    built, double_array = [], collocations.double_array
    monkeypatch.setattr(collocations, "TRIE_BYTES", 1000)
    monkeypatch.setattr(collocations, "double_array", lambda keys: built.append(len(keys)) or double_array(keys))
    docs = spark.createDataFrame([("en", f"a{n} b{n} c{n}. " * (10 + n)) for n in range(200)], "lang string, text string")
    got = [tuple(r)[1:6] for r in collocations.collocations(docs, top=3).orderBy("rank").collect()]
    assert got == [(k, f"a{n} b{n} c{n}", 10 + n, 10 + n, 10 + n) for k, n in ((1, 199), (2, 198), (3, 197))]
    assert len(built) == 1


def test_documents_without_languages_are_undetermined(spark):
    docs = spark.createDataFrame([(1, None, None, "some words"), (None, None, None, None)], DOCS)
    for labelled in (docs, docs.limit(0)):
        found = docs.select(predicted_language(F.col("text"), fit_languages(labelled)).alias("p")).select("p.lang", "p.score")
        assert [tuple(r) for r in found.collect()] == [("und", 0.0)] * 2


def test_null_and_repeated_ids_keep_their_links(spark):
    one, other = " ".join(f"w{n}" for n in range(60)), " ".join(f"v{n}" for n in range(60))
    docs = spark.createDataFrame([(None, one), (4, one + " more"), (4, other), (2, other + " more"), (None, "alone")],
                                 "doc_id long, text string")
    found = collections.Counter((r.doc_id, r.component_id) for r in similar_documents(docs).collect())
    assert found == collections.Counter([(None, 4), (4, 4), (4, 2), (2, 2), (None, None)])
    vectors = spark.createDataFrame([(None, [1.0, 0.0]), (7, [1.0, 0.01]), (7, [0.0, 1.0]), (3, [0.01, 1.0]), (None, None)],
                                    "id long, vector array<double>")
    found = collections.Counter(tuple(r) for r in near_vectors(vectors).collect())
    assert found == collections.Counter([(None, 1, 7), (7, 1, 7), (7, 1, 3), (3, 1, 3), (None, 0, None)])


def test_long_rule_lists_are_applied_in_parts(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "MAX_FILTER_BYTES", 60)
    rules = [(f"h{n}.org", "/", "block" if n % 2 else "allow") for n in range(30)] + [("org", "/", "block"), ("h2.org", "/x/", "block")]
    pages = spark.createDataFrame([(f"https://a.h{n}.org/{p}",) for n in range(40) for p in ("", "x/y")], "url string")
    got = {r.url: (r.rule, r.verdict) for r in judged_urls(pages, spark.createDataFrame(
        rules, "host string, path string, action string")).collect()}
    for n in range(40):
        for p in ("", "x/y"):
            rule = "h2.org/x/" if (n, p) == (2, "x/y") else f"h{n}.org/" if n < 30 else "org/"
            verdict = "allow" if n < 30 and n % 2 == 0 and rule != "h2.org/x/" else "block"
            assert got[f"https://a.h{n}.org/{p}"] == (rule, verdict)
