"""Token counts of whole texts without encoding every word.

A byte-level BPE vocabulary first splits a text into pieces.  Most pieces are
vocabulary entries that encode to exactly one token; which ones do is proved
once, before the texts are read, by encoding every entry on its own.  Those
pieces are only counted; the others are merged, each distinct one once per task.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How byte-level BPE splits a text into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Distinct merged pieces that a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def _plain(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def single_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary's strings that are one piece and encode to one token."""
    decoder = decoders.ByteLevel()
    strings = [s for s in map(decoder.decode, ([t] for t in tokenizer.get_vocab(with_added_tokens=False)))
               if "�" not in s]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded) if len(e.ids) == 1 and regex.fullmatch(PIECES, s))


class _Unassigned:
    """Finds characters that this Python's version of Unicode does not assign yet.

    Two libraries may disagree on whether such a character is a letter, so texts
    with one are encoded whole."""

    def __init__(self) -> None:
        low = "".join(re.escape(chr(c)) for c in range(0x10000) if unicodedata.category(chr(c)) == "Cn")
        self.low, self.high = re.compile(f"[{low}]").search, re.compile("[\U00010000-\U0010ffff]").findall

    def __call__(self, text: str) -> bool:
        return bool(self.low(text)) or any(unicodedata.category(c) == "Cn" for c in set(self.high(text)))


class _Lengths(dict):
    """Tokens of each piece; a piece not yet known is encoded."""

    def __init__(self, tokenizer: Tokenizer, single: frozenset[str]):
        super().__init__(dict.fromkeys(single, 1))
        self.tokenizer, self.single = tokenizer, single

    def __missing__(self, piece: str) -> int:
        if len(self) > len(self.single) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.single, 1))
        self[piece] = count = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return count


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Tokens of each whole text, exactly as the tokenizer's own library encodes it.

    ``tokenizer_file`` is a byte-level BPE ``.json`` file that the driver can
    read.  Null and empty texts have 0 tokens.  Special strings in a text count
    as the library counts them by default, as one token.
    """
    definition = Path(tokenizer_file).read_text()
    layout = json.loads(definition)
    if layout["normalizer"] or layout["pre_tokenizer"] != layout["pre_tokenizer"] | {
            "type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
        raise ValueError(f"{tokenizer_file} does not hold a plain byte-level BPE tokenizer")
    special = [t["content"] for t in layout["added_tokens"]]
    shared = spark.sparkContext.broadcast((definition, single_tokens(_plain(definition))))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        definition, single = shared.value
        tokenizer = _plain(definition)
        length = _Lengths(tokenizer, single).__getitem__
        pieces, unassigned = regex.compile(PIECES).findall, _Unassigned()
        for batch in batches:
            counts = []
            for item in batch:
                value = item.as_py() or ""
                if any(t in value for t in special) or not value.isascii() and unassigned(value):
                    counts.append(len(tokenizer.encode(value, add_special_tokens=False).ids))
                else:
                    counts.append(sum(map(length, pieces(value))))
            yield pa.array(counts, pa.int64())

    return count(text)
