"""The training-data operators against plain Python on small, made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyroute.llm import decontamination, jaccard_groups, words
from skyroute.llm.byte_shards import byte_shards
from skyroute.llm.decontamination import benchmark_matches
from skyroute.llm.groups import connected_components
from skyroute.llm.language_id import codewords, fit_languages, predicted_language
from skyroute.llm.lattice_dedup import cell_plan, near_vectors, nearest_cells
from skyroute.llm.license_scan import license_notices
from skyroute.llm.passage_dedup import repeated_passages
from skyroute.llm.source_mix import document_copies, source_targets
from skyroute.llm.token_counts import token_count
from skyroute.llm.url_rules import judged_urls

DOCS = "doc_id long, text string"
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sentence(rng: random.Random, words_: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(words_))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random texts with near copies, exact copies, shared passages, short, empty, null and very long ones."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randint(1, 300)) for _ in range(60)]
    passage = sentence(rng, 60)
    near = []
    for text in base[:25]:
        parts = text.split(" ")
        for _ in range(rng.randint(0, len(parts) // 25 + 1)):
            parts[rng.randrange(len(parts))] = "changed"
        near.append(" ".join(parts).upper() if rng.random() < 0.3 else " ".join(parts))
    quoting = [f"{sentence(rng, 100)} {passage} {sentence(rng, 100)}" for _ in range(12)]
    odd = [None, "", " \n\t ", "a", "A", "a b", "!!!", "x" * 300_000, sentence(rng, 40_000), base[0], base[0], "the " * 500]
    return base + near + quoting + odd


def test_words_match_a_pattern(texts):
    data, offsets = words.text_bytes(pa.array(texts))
    for table, pattern in ((words.NOT_BLANK, r"[^\x20\x09-\x0D]+"),
                           (words.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        hashes, bounds = words.word_hashes(data, offsets, table)
        expected = [re.findall(pattern, (t or "").translate(FOLD)) for t in texts]
        assert np.diff(bounds).tolist() == [len(e) for e in expected]
        meaning = dict(zip(hashes.tolist(), sum(expected, [])))
        assert [meaning[h] for h in hashes.tolist()] == sum(expected, [])
        assert len(set(meaning.values())) == len(meaning)


def test_similar_documents_equal_all_pairs(spark, texts):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumns({"n": F.lit(1), "digest": F.lit("clash")})
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups.similar_documents(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}


@pytest.mark.parametrize("size", [3, 64, 65, 90, 700, 1024, 1100])
def test_sets_at_the_threshold_share_a_signature(size):
    rng = np.random.default_rng(size)
    for _ in range(20):
        larger = np.sort(rng.integers(0, 1 << 64, size, np.uint64))
        smaller = larger[np.sort(rng.permutation(size)[:-(-3 * size // 4)])]
        found = []
        for elements in (larger, smaller):
            owner = np.zeros(len(elements), np.int64)
            rare = elements % np.uint64(3) == 0
            found.append({s for part, _ in jaccard_groups.signatures(elements, owner, np.array([len(elements)]), rare)
                          for s in part.tolist()})
        assert found[0] & found[1]


@pytest.mark.parametrize("size", [1, 500, 512, 600, 1024, 1200, 5000])
def test_bitmaps_keep_similar_sets_and_split_others(size):
    rng = np.random.default_rng(size)
    larger = rng.integers(0, 1 << 64, size, np.uint64)
    sets = [np.sort(s) for s in (larger, larger[size // 4:], rng.integers(0, 1 << 64, size, np.uint64))]
    sizes = np.array([len(s) for s in sets])
    bitmaps = jaccard_groups.parity_bitmaps(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]))
    label = jaccard_groups._connected(bitmaps, sizes, np.zeros(3), True, lambda a, b: True)
    assert label.tolist() == [0, 0, 2]


def test_connected_components(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, 3), (3, 7), (9, 7), (5, 5)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {3: 3, 7: 3, 9: 3}


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    rows = [c + rng.normal(size=16) * s for c in centres for s in (0.02, 0.1, 0.1, 0.3)]
    rows += [rows[0], rows[0], rows[1] * 3]
    vectors = [(k, [float(x) for x in v]) for k, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame(vectors + list(enumerate(odd, len(vectors))), "id long, vector array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(linked, group, len(rows)).min(axis=1)
    found = {r.id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert found == {k: (int(linked[k].sum()) - 1, group[k]) for k in range(len(rows))} | {
        k: (0, k) for k in range(len(rows), len(rows) + len(odd))}


def test_cells_hold_close_vectors_and_few_others():
    rng = np.random.default_rng(4)
    one, noise = rng.normal(size=(2, 64, 1000))
    one, noise = np.linalg.qr(np.stack([one.T, noise.T], 2))[0].transpose(2, 0, 1)  # unit vectors at right angles
    compared = []
    for count in (5_000, 40_000):
        others = rng.normal(size=(count - 2000, 64))
        vectors = np.concatenate([one, 0.9 * one + 0.19 ** 0.5 * noise, others / np.linalg.norm(others, axis=1)[:, None]])
        points, size, tables = cell_plan(count, 0.9)
        pairs, met = 0, np.zeros(1000, bool)
        for _ in range(tables):
            projected = vectors @ rng.normal(size=(64, 8 * points)) / size + rng.random(8 * points)
            code = rng.normal(size=8 * points)  # names each cell by one number
            keys = np.stack([cell @ code for cell in nearest_cells(projected)]).round(6)
            met |= (keys[:, None, :1000] == keys[None, :, 1000:2000]).any(axis=(0, 1))
            rows = np.unique(keys, return_counts=True)[1]
            pairs += (rows * (rows - 1) // 2).sum()
        assert met.mean() > 0.97
        compared.append(pairs / count)
    assert compared[1] < 2.5 * compared[0] < 150


@pytest.mark.parametrize("part_windows", [decontamination.PART_WINDOWS, 40])
def test_benchmark_matches_equal_a_search(spark, texts, monkeypatch, part_windows):
    monkeypatch.setattr(decontamination, "PART_WINDOWS", part_windows)
    rng = random.Random(2)
    items = [(k, " ".join(t.split()[3:3 + rng.randint(4, 40)])) for k, t in enumerate(texts[:8])]
    items += [(50, None), (51, ""), (None, texts[9]), (52, "A"), (0, texts[10])]
    windows: dict[tuple, set] = {}
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for item, text in items:
        found = re.findall(pattern, (text or "").translate(FOLD))
        size = min(10, len(found))
        for k in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[k:k + size]), set()).add(item)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in docs.select("doc_id", benchmark_matches(docs, benchmark).alias("m")).collect():
        found = re.findall(pattern, (texts[row.doc_id] or "").translate(FOLD))
        hit, ids = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if (items_ := windows.get(tuple(found[k:k + size]))):
                    hit |= set(range(k, k + size))
                    ids |= items_ - {None}
        assert (row.m.n_words, row.m.n_hit, row.m.item_ids) == (len(found), len(hit), sorted(ids))
        assert {k for s in row.m.spans for k in range(s["first"], s["last"] + 1)} == hit


def test_token_counts_equal_the_library(spark, texts):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    cases = texts + ["It's  <|endoftext|> 12³ \n\n x", "a\u0378b \U0003ffff", "日本語 😀  \u2003 tab\t", "don't DON'T 'll"]
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(cases)), DOCS)
    found = dict(docs.select("doc_id", token_count(spark, F.col("text"), path)).collect())
    assert found == {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(cases)}


def test_shards_are_contiguous_and_balanced(spark, texts):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts) if not t or len(t) < 5000], DOCS)
    rows = byte_shards(docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 16, 7).collect()
    assert len(rows) == docs.count()
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    for shard in range(7):
        mine = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r.size for r in mine) - total / 7) <= largest
    assert byte_shards(docs.limit(0), F.octet_length("text"), 7).count() == 0


def test_mixture_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(k, source, rng.choice([0, 1, 30, 400])) for k, source in enumerate(["a"] * 900 + ["b"] * 90 + [None] * 40 + ["c"])]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = {"a": 1, "b": 5, "c": 5, None: 2}
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in weights}
    budget = 1.2 * sum(sizes.values())
    targets = source_targets(spark.createDataFrame([(s, sizes[s], weights[s]) for s in weights],
                                                   "source string, source_size long, weight int"), budget)
    wanted = {r.source: r.target for r in targets.collect()}
    assert sum(wanted.values()) == pytest.approx(budget)
    assert all(wanted[s] <= 2 * sizes[s] for s in sizes)
    open_ = {s for s in sizes if wanted[s] < 2 * sizes[s]}
    assert len({round(wanted[s] / weights[s], 6) for s in open_}) <= 1
    copies = document_copies(sized, targets)
    found = {r.doc_id: r.copies for r in copies.collect()}
    assert found == {r.doc_id: r.copies for r in copies.repartition(3).collect()} and len(found) == len(rows)
    for source in sizes:
        taken = sum(found[k] * size for k, s, size in rows if s == source)
        assert abs(taken - wanted[source]) <= 200


def test_urls_follow_the_longest_rule(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es", "block")]
    urls = {"http://example.com/en/1": ("example.com/en/", "block"), "https://a.WWW.example.com/en/x?y": ("www.example.com/en/", "allow"),
            "http://badexample.com/en/": ("com/", "allow"), "http://example.com": (None, "allow"), "x://b.net/es#": ("net/es", "block"),
            "http://net/est": ("net/es", "block"), "http://x.org/?u=http://b.net/es": (None, "allow"), "none": (None, "allow"),
            "": (None, "allow"), None: (None, "allow"), "http:///en/": (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, action string")
    assert {r.url: (r.rule, r.verdict) for r in judged_urls(pages, table).collect()} == urls
    assert {r.verdict for r in judged_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_license_notices(spark):
    rng = random.Random(4)
    before, after = sentence(rng, 30), sentence(rng, 3000)
    cases = {1: (f"{before}. Licensed under the apache license, version 2.0. {after}", ["Apache-2.0"]), 2: (after, []),
             3: ("Released under the MIT License.", ["MIT"]), 4: (None, []), 5: ("", []), 6: ("Released under the", []),
             7: (f"{after} This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"])}
    docs = spark.createDataFrame([(k, t) for k, (t, _) in cases.items()], DOCS)
    found = {k: [m.license for m in matches] for k, matches in docs.select("doc_id", license_notices(F.col("text"))).collect()}
    assert found == {k: names for k, (_, names) in cases.items()}


def test_license_wordings_and_variants(spark):
    gnu = ("you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the "
           "Free Software Foundation, either version {} of the License, or any later version.")
    cases = [(gnu.format(kind, version), [name]) for kind, version, name in (
        ("General", 2, "GPL-2.0"), ("General", 3, "GPL-3.0"), ("Lesser General", 2.1, "LGPL-2.1"),
        ("Lesser General", 3, "LGPL-3.0"), ("Affero General", 3, "AGPL-3.0"))]
    cases += [(f"It is licensed under {name}.", [license_]) for name, license_ in (
        ("the MIT License", "MIT"), ("CC BY 4.0", "CC-BY-4.0"), ("CC BY-SA 3.0", "CC-BY-SA-3.0"), ("the ISC license", "ISC"),
        ("the BSD 3-Clause License", "BSD-3-Clause"), ("the Mozilla Public License 2.0", "MPL-2.0"), ("CC0", "CC0-1.0"),
        ("the Unlicense", "Unlicense"), ("the GNU Lesser General Public License, version 2.1", "LGPL-2.1"))]
    cases += [("Released under the MIT License. " * 3, ["MIT"] * 3), ("They study under MIT professors.", [])]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], DOCS)
    found = {k: [m.license for m in matches] for k, matches in docs.select("doc_id", license_notices(F.col("text"))).collect()}
    assert found == {k: names for k, (_, names) in enumerate(cases)}


def test_licenses_with_shared_text_are_told_apart(spark):
    rights = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
              "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
              "permit persons to whom the Software is furnished to do so")
    terms = (", subject to the following conditions: The above copyright notice and this permission notice shall be included in "
             "all copies or substantial portions of the Software.")
    warranty = " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."
    combined = ("Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a "
                "work licensed under version 3 of the GNU {} Public License into a single combined work, and to convey the result.")
    verbatim = ("1. You may copy and distribute verbatim copies of the {} as you receive it, in any medium, provided that you "
                "conspicuously and appropriately publish on each copy an appropriate copyright notice and disclaimer of warranty; "
                "keep intact all the notices that refer to this License and to the absence of any warranty;")
    cases = [(rights + terms + warranty, ["MIT"]), (f"{rights}.{warranty}", ["MIT-0"]),
             (f"{rights}{terms} The Software shall be used for Good, not Evil.{warranty}", ["JSON"]),
             (combined.format("Affero General"), ["GPL-3.0"]), (combined.format("General"), ["AGPL-3.0"]),
             (verbatim.format("Program's source code"), ["GPL-2.0"]), (verbatim.format("Library's complete source code"), []),
             ("License: MIT", ["MIT"]), ("This tool is MIT licensed.", ["MIT"]), ("License: MIT-0", ["MIT-0"]),
             ("A driver's license: Mitchell lost it.", [])]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], DOCS)
    found = {k: [m.license for m in matches] for k, matches in docs.select("doc_id", license_notices(F.col("text"))).collect()}
    assert found == {k: names for k, (_, names) in enumerate(cases)}


def test_repeated_passages(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = repeated_passages(docs).collect()
    quoting = set(range(85, 97))
    assert quoting <= {r.doc_id for r in rows}
    whole = {k: (t or "").encode() for k, t in enumerate(texts)}
    for row in rows:
        middle = whole[row.doc_id][row.start:row.start + 64]
        assert any(middle in other for k, other in whole.items() if k != row.doc_id)
    assert repeated_passages(docs.where("doc_id < 85 and doc_id > 25 and doc_id < 60")).count() == 0


def test_removing_repeated_passages_keeps_one_copy(spark):
    rng = random.Random(8)
    a, b, c = (sentence(rng, 120) for _ in range(3))
    whole = {1: f"{a} {b}", 5: f"{a} {b} {c}", 9: f"{b} {c}"}
    left = {k: bytearray(t.encode()) for k, t in whole.items()}
    for row in repeated_passages(spark.createDataFrame(list(whole.items()), DOCS)).collect():
        if row.first_doc_id != row.doc_id:
            left[row.doc_id][row.start:row.end] = bytes(row.end - row.start)
    for passage in (a, b, c):
        assert sum(passage.encode()[80:-80] in text for text in left.values()) == 1


def test_passages_of_fifty_words_are_found(spark):
    rng = random.Random(9)
    passages = [sentence(rng, 50) for _ in range(400)]
    texts_ = [f"{sentence(rng, 40)} {p} {sentence(rng, 40)}" for p in passages for _ in range(2)]
    found = {r.doc_id for r in repeated_passages(spark.createDataFrame(list(enumerate(texts_)), DOCS)).collect()}
    assert len(found) == len(texts_)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    letters = {"xa": "abcde", "xb": "bcdef", "xc": "cdefg", "xd": "éèdea", "xe": "mnopa", "xf": "mnope"}
    rows = [(" ".join("".join(rng.choices(s, k=5)) for _ in range(40)), name) for name, s in letters.items() for _ in range(40)]
    rng.shuffle(rows)
    model = fit_languages(spark.createDataFrame(rows[:160] + [(None, "xa"), ("", "xb"), ("abc", None)], "text string, lang string"))
    tested = spark.createDataFrame(rows[160:], "text string, lang string").withColumn("p", predicted_language(F.col("text"), model))
    assert tested.where("p.lang = lang").count() >= 0.95 * tested.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("a",)], "text string")
    found = [r[0] for r in odd.select(predicted_language(F.col("text"), model)).collect()]
    assert [r.lang for r in found[:3]] == ["und"] * 3 and found[3].lang in letters
    assert all(0 <= r.score <= 1 for r in found)


def test_codewords_are_far_apart():
    for languages in (2, 3, 4, 5, 6, 40):
        code = codewords(languages)
        agreement = code @ code.T - code.shape[1] * np.eye(languages, dtype=int)
        assert (agreement.max() if languages > 2 else -1) < code.shape[1] / 2
