"""License notices in documents, retrieved by MinHash over text windows.

Every window of a text, in word shingles, has a MinHash value per permutation:
the smallest hash of its shingles.  A window that shares the value of a notice
is a candidate.  With eight permutations, each a band of its own, a
window of similarity 0.75 is found with a chance of 1 - 0.25^8, over 99.99 %.  The share of the
notice's shingles that occur there then decides, with the words that tell it from
its variants.  Short phrases are looked up whole.  Of overlapping matches the longest counts.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyroute.llm import words as w
from skyroute.llm.license_texts import NOTICES, PHRASES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
PERMUTATIONS = w.mixed(np.arange(101, 109, dtype=np.uint64))

def _window_minima(values: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """The smallest of each ``length`` consecutive values, for ascending powers of two."""
    length = 1
    for wanted in lengths:
        while length < wanted:
            values = np.minimum(values[:-length], values[length:])
            length *= 2
        yield wanted, values


def _words(text: str) -> np.ndarray:
    return w.word_hashes(*w.text_bytes(pa.array([text])), w.ALPHANUMERIC)[0]


def _notice_index(notices: list[tuple[str, str]], phrases: list[tuple[str, str]]) -> dict:
    """Shingles and required words of each notice, the notices with each MinHash value, and phrases by length."""
    ordered = [w.shingle_hashes(_words(text), SHINGLE) for _, text in notices]
    if any(not len(s) for s in ordered):
        raise ValueError(f"a notice needs at least {SHINGLE} words")
    filed: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for number, shingles in enumerate(ordered):
        length = 1 << (len(shingles).bit_length() - 1)
        for part in (shingles[:length], shingles[-length:]):
            for k, seed in enumerate(PERMUTATIONS):
                filed.setdefault((k, length), []).append((int(w.mixed(part ^ seed).min()), number))
    by_length: dict[int, dict[int, str]] = {}
    first = set()
    for name, text in phrases:
        found = _words(text)
        first.add(int(found[0]))
        by_length.setdefault(len(found), {})[int(w.shingle_hashes(found, len(found))[0])] = name
    return {"names": [name for name, _ in notices], "sets": [np.unique(s, return_index=True) for s in ordered],
            "required": [[_words(part) for part in re.findall(r"\{(.*?)\}", text)] for _, text in notices],
            "filed": filed, "lengths": sorted({length for _, length in filed}),
            "phrases": by_length, "first": np.array(sorted(first), np.uint64)}


def _phrases(found: np.ndarray, bounds: np.ndarray, index: dict) -> Iterator[tuple[int, int, int, str]]:
    """Text, first word, length and license of every phrase."""
    starts = np.flatnonzero(np.isin(found, index["first"]))
    doc = np.searchsorted(bounds, starts, side="right") - 1
    for length, names in index["phrases"].items():
        whole = starts + length <= bounds[doc + 1]
        for of, at in zip(doc[whole].tolist(), starts[whole].tolist()):
            name = names.get(int(w.shingle_hashes(found[at:at + length], length)[0]))
            if name:
                yield of, at - int(bounds[of]), length, name


def _occurs(part: np.ndarray, found: np.ndarray) -> bool:
    return bool((w.shingle_hashes(found, len(part)) == w.shingle_hashes(part, len(part))).any())


MATCHES_ARROW = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()),
                                    ("first_word", pa.int32()), ("last_word", pa.int32())]))


def _matches(texts: pa.Array, index: dict) -> pa.Array:
    words, bounds = w.word_hashes(*w.text_bytes(texts), w.ALPHANUMERIC)
    shingles = w.shingle_hashes(words, SHINGLE)
    candidates = set()
    for k, seed in enumerate(PERMUTATIONS):
        for length, minima in _window_minima(w.mixed(shingles ^ seed), index["lengths"]):
            filed = index["filed"].get((k, length), [])
            values = np.unique(np.array([v for v, _ in filed], np.uint64))
            known = np.zeros(1 << 16, bool)
            known[(values & np.uint64(0xFFFF)).astype(np.int64)] = True
            places = np.flatnonzero(known[(minima & np.uint64(0xFFFF)).astype(np.int64)])
            places = places[np.isin(minima[places], values)]
            for value, number in filed:
                # One look covers candidates that lie close together.
                near = places[minima[places] == value] // len(index["sets"][number][0])
                candidates |= {(number, int(p)) for p in np.unique(near)}
    # Matched words, first and last word, license and share, by text.
    found: dict[int, set[tuple[int, int, int, str, float]]] = {}
    for doc, first, length, name in _phrases(words, bounds, index):
        found.setdefault(doc, set()).add((length, first, first + length - 1, name, 1.0))
    for number, step in sorted(candidates):
        (notice, position), name = index["sets"][number], index["names"][number]
        size = len(notice)
        low, high = max(0, (step - 1) * size), (step + 2) * size + 1
        docs = np.searchsorted(bounds, [low, high], side="right").clip(max=len(texts))
        for doc in range(docs[0] - 1, docs[1]):
            begin, end = max(low, int(bounds[doc])), min(high, int(bounds[doc + 1]) - SHINGLE + 1)
            near = begin + np.flatnonzero(np.isin(shingles[begin:max(begin, end)], notice))
            # Where the notice begins anew, so does another match.
            shift = near - position[np.searchsorted(notice, shingles[near])]
            for places in np.split(near, np.flatnonzero(np.abs(np.diff(shift)) > size // 2) + 1):
                matched = len(np.unique(shingles[places]))
                if matched < 0.75 * size:
                    continue
                first, last = int(places[0]), int(places[-1]) + SHINGLE - 1
                if all(_occurs(part, words[first:last + 1]) for part in index["required"][number]):
                    start = int(bounds[doc])
                    found.setdefault(doc, set()).add(
                        (matched + SHINGLE - 1, first - start, last - start, name, matched / size))
    rows: list[list[dict]] = [[] for _ in range(len(texts))]
    for doc, matches in found.items():
        kept: list[tuple[int, int, int, str, float]] = []
        for match in sorted(matches, key=lambda m: (-m[0], -m[4], m[1:])):
            if all(match[2] < other[1] or match[1] > other[2] for other in kept):
                kept.append(match)
        rows[doc] = [{"license": name, "containment": share, "first_word": first, "last_word": last}
                     for _, first, last, name, share in sorted(kept, key=lambda m: m[1])]
    return pa.array(rows, MATCHES_ARROW)


def license_notices(text: Column, notices: list[tuple[str, str]] = NOTICES,
                    phrases: list[tuple[str, str]] = PHRASES) -> Column:
    """License notices in each whole text: an array of license, containment, first_word and last_word.

    A notice counts where at least three quarters of its five-word shingles occur close
    together, with all words that it has in braces; ``containment`` is their share.  A phrase counts
    where it occurs word for word.  Of matches that overlap, the one with most words stays.  A license
    named without the version that it needs is not reported.  Words are runs of letters and digits, numbered
    from 0.  Null and empty texts have no notices.
    """
    @F.arrow_udf("array<struct<license:string, containment:double, first_word:int, last_word:int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _notice_index(notices, phrases)
        for batch in batches:
            yield pa.concat_arrays([_matches(texts, index) for texts in w.chunks(batch)] or [pa.array([], MATCHES_ARROW)])

    return scan(text)
