"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1 bits.  One linear classifier per
bit weighs the byte trigrams of a text for the languages with +1 against those
with -1; the language whose codeword fits all bits best, by logistic loss, is
the prediction, so a few wrong bits do no harm.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.llm import words as w

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = 1 << 14
# Letters keep their (folded) byte; everything else counts as a blank.
LETTERS = np.where(w.ALPHANUMERIC & ((w.BYTE < 48) | (w.BYTE > 57)), w.FOLDED, 32).astype(np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # bits x (FEATURES + 1); the last feature weighs nothing


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature of the trigram at every byte, and the texts' offsets; ``FEATURES`` where there is none."""
    data, offsets = w.text_bytes(texts)
    letters = np.concatenate([LETTERS[data], np.zeros(2, np.uint32)])
    packed = letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]
    features = (packed * np.uint32(0x9E3779B1) >> np.uint32(18)).astype(np.int32)
    features[packed == 0x202020] = FEATURES
    for back in (1, 2):  # a trigram ends within its text
        last = offsets[1:] - back
        features[last[last >= offsets[:-1]]] = FEATURES
    return features, offsets


def _trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(1).to_pylist()
        row = 0
        for texts in w.chunks(batch.column(0)):
            features, offsets = _trigrams(texts)
            names = languages[row:row + len(texts)]
            row += len(texts)
            known = sorted(set(names))
            owner = np.repeat([known.index(x) for x in names], np.diff(offsets))
            counts = np.bincount(owner * (FEATURES + 1) + features, minlength=len(known) * (FEATURES + 1))
            for name, part in zip(known, counts.reshape(len(known), -1)):
                totals[name] = totals.get(name, 0) + part
    for name, counts in totals.items():
        seen = np.flatnonzero(counts[:FEATURES])
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen),
                                          pa.array(counts[seen])], ["lang", "feature", "n"])


def codewords(languages: int) -> np.ndarray:
    """A code with far-apart rows: all splits for up to five languages, else the best of many random ones."""
    if languages <= 5:
        splits = range(1, 1 << max(0, languages - 1))
        return np.array([[1 if k and s >> (k - 1) & 1 else -1 for s in splits] for k in range(languages)]
                        ).reshape(languages, -1)
    random = np.random.default_rng(languages)
    bits = int(np.ceil(10 * np.log2(languages)))
    half = np.resize([1, -1], languages)
    tries = [np.column_stack([random.permutation(half) for _ in range(bits)]) for _ in range(100)]
    return max(tries, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(languages)))


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang) with a language.

    Trigrams are counted in the tasks and summed by Spark; only the table of
    languages by features reaches the driver.
    """
    counted = (labelled.where(F.col("lang").isNotNull()).select("text", "lang")
               .mapInArrow(_trigram_counts, "lang string, feature long, n long")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    names = counted["lang"].to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, FEATURES + 1), np.float32))
    counts = np.full((len(languages), FEATURES), 0.5)
    np.add.at(counts, ([languages.index(x) for x in names], counted["feature"].to_numpy()), counted["n"].to_numpy())
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((codes.shape[1], FEATURES + 1), np.float32)
    for bit, code in enumerate(codes.T):
        weights[bit, :FEATURES] = np.log(shares[code > 0].mean(axis=0)) - np.log(shares[code < 0].mean(axis=0))
    return LanguageModel(languages, codes, weights)


def _predicted(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Number of the best language and each language's probability, per text."""
    features, offsets = _trigrams(texts)
    used = np.diff(np.concatenate([[0], np.cumsum(features < FEATURES)])[offsets])
    loss = np.zeros((len(texts), len(model.languages)))
    for bit, weights in enumerate(model.weights):
        total = np.diff(np.concatenate([[0.0], np.cumsum(weights[features], dtype=np.float64)])[offsets])
        evidence = total / np.sqrt(np.maximum(used, 1))
        loss += np.logaddexp(0, -evidence[:, None] * model.codes[:, bit])
    odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return loss.argmin(axis=1), odds / odds.sum(axis=1, keepdims=True)


PREDICTION_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])


def predicted_language(text: Column, model: LanguageModel, margin: float = 0.2) -> Column:
    """The language of each whole text: a struct of ``lang``, ``score`` and ``ambiguous``.

    ``score`` is the probability of the chosen language, from 0 to 1;
    ``ambiguous`` is true when the runner-up comes within ``margin`` of it.  A
    text that is null or has no letter is ``und`` with score 0, and
    ambiguous; so is every text when nothing was learned.
    """
    @F.arrow_udf("struct<lang:string, score:double, ambiguous:boolean>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(model.languages, pa.string())
        for batch in batches:
            parts = []
            for texts in w.chunks(batch):
                best, odds = _predicted(texts, model)
                top = np.sort(np.column_stack([odds, np.zeros(len(odds))]), axis=1)[:, -2:]
                parts.append(pa.StructArray.from_arrays(
                    [names.take(pa.array(best)), pa.array(top[:, 1]), pa.array(top[:, 1] - top[:, 0] < margin)],
                    fields=list(PREDICTION_ARROW)))
            yield pa.concat_arrays(parts or [pa.array([], PREDICTION_ARROW)])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown) if model.languages else unknown
