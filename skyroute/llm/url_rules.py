"""Allow and block rules for URLs, looked up in Bloom filter cascades without joins.

A rule is a host and a path prefix, written together: ``example.com/en/``.  It
fits its host, all subdomains and every path that begins with its path.  All
strings by which the corpus's URLs could match a rule form the key universe.
The first Bloom filter of a cascade encodes the listed keys.  Keys of the
universe that it lets through wrongly go into the second filter, listed keys
that the second lets through go into the third, and so on until nothing is
wrong: for every key of the universe the cascade's answer is exact.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.llm.shared import stored

LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Filters are part of the query plan and so held by every task.
MAX_FILTER_BYTES = 16 << 20
# Bytes of a filter that a task puts together.
BLOCK_BYTES = 1 << 16
# A rule takes about 5 bytes of the first filter in a corpus of many million times as many keys.
RULE_BYTES = 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is null or has no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, LETTERS.upper(), LETTERS), F.lit("")), F.coalesce(path, F.lit(""))


def _bits(key: Column, level: int, size: int, hashes: int) -> list[Column]:
    first, second = (F.pmod(F.xxhash64(F.lit(2 * level + k), key), F.lit(size)) for k in range(2))
    return [(first + k * second) % size for k in range(hashes)]


class BloomLevel:
    """One Bloom filter; seven bits per byte, so that each byte is an ASCII character.

    More keys than fit into ``MAX_FILTER_BYTES`` at the wanted rate only raise the rate of false positives.
    """

    def __init__(self, keys: DataFrame, count: int, false_positives: float, level: int):
        self.level = level
        wanted = max(1, round(-math.log2(false_positives)))
        self.size = max(64, min(math.ceil(count * wanted / math.log(2)), 7 * MAX_FILTER_BYTES))
        self.hashes = max(1, min(wanted, round(self.size / max(1, count) * math.log(2))))
        places = F.explode(F.array(*_bits(F.col("key"), level, self.size, self.hashes)))
        every = keys.sparkSession.range(self.size // 7 + 1).select(F.col("id").alias("byte"), F.lit(0).alias("value"))
        filled = (keys.select(places.alias("bit")).select(
            F.floor(F.col("bit") / 7).alias("byte"),
            F.call_function("shiftleft", F.lit(1), (F.col("bit") % 7).cast("int")).alias("value"))
            .union(every).groupBy("byte").agg(F.bit_or("value").alias("value"))
            .groupBy(F.floor(F.col("byte") / BLOCK_BYTES).alias("block"))
            .agg(F.expr("listagg(chr(value)) within group (order by byte)").alias("text")))
        self.data = "".join(row.text for row in filled.sort("block").collect()).encode("ascii")

    def passes(self, key: Column) -> Column:
        def is_set(bit: Column) -> Column:
            byte = F.ascii(F.substring(F.lit(self.data), (F.floor(bit / 7) + 1).cast("int"), F.lit(1)).cast("string"))
            return F.getbit(byte, (bit % 7).cast("int")) == 1

        return reduce(Column.__and__, map(is_set, _bits(key, self.level, self.size, self.hashes)))


def cascade(listed: DataFrame, others: DataFrame, others_count: int) -> list[BloomLevel]:
    """Filters that tell the keys of ``listed`` from those of ``others`` without error.

    Both tables have the column ``key``, are disjoint and may repeat keys.  ``others`` is
    read once; from then on only the few keys that some level lets through wrongly are left.
    """
    inside, outside = listed.distinct(), others
    levels: list[BloomLevel] = []
    count = inside.count()
    while count:
        # The first level lets through about as many keys as are listed, the next ones half.
        rate = 0.5 if levels else min(0.5, count / max(1, others_count))
        levels.append(BloomLevel(inside, count, rate, len(levels)))
        wrong = stored(outside.where(levels[-1].passes(F.col("key"))).distinct(), "cascade-level")
        inside, outside, count = wrong, inside, wrong.count()
    return levels


def in_cascade(key: Column, levels: list[BloomLevel]) -> Column:
    """True for listed keys, false for the other keys of the universe."""
    answer = F.lit(len(levels) % 2 == 1)
    for number in reversed(range(len(levels))):
        answer = F.when(levels[number].passes(key), answer).otherwise(F.lit(number % 2 == 1))
    return answer


def judged_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (url).

    ``rules`` has host, path (beginning with ``/``) and action (``allow`` or
    ``block``).  The longest fitting rule, in characters, decides; if none fits,
    rule is null and the verdict is ``default``.  A null URL, or one without
    ``://``, has an empty host and fits no rule.  Columns of ``pages`` named
    host, path, rule or verdict are replaced.  A long list of rules is applied in
    parts, each with its own filters and its own pass over the pages.
    """
    rules = rules.select(F.concat("host", "path").alias("key"), "action", F.size(F.split("host", r"\.")).alias("labels"),
                         F.length("path").alias("length")).distinct()
    # A rule can only equal a URL's last n labels and first m path characters; few (n, m) occur.
    shapes = [(r.labels, r.length) for r in rules.select("labels", "length").distinct().sort("labels", "length").collect()]
    host, path = url_parts(F.col("url"))
    split = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    if not shapes:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = F.array(*[F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m)) for n, m in shapes])

    universe = split.select(F.explode(keys).alias("key")).distinct()
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    nothing = F.lit(None).cast("struct<length:int, key:string, verdict:string>")
    split = split.withColumn("longest_fit", nothing)
    parts = rules.count() * RULE_BYTES // MAX_FILTER_BYTES + 1
    for part in range(parts):
        some = rules.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part)
        listed = cascade(some.select("key"), universe.join(some, "key", "left_anti"), size)
        blocked = some.where(F.col("action") == "block").select("key")
        blocking = cascade(blocked, some.select("key").join(blocked, "key", "left_anti"), some.count())
        fitting = F.filter(keys, lambda key: in_cascade(key, listed))
        longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("length"), key.alias("key"))))
        verdict = F.when(in_cascade(longest["key"], blocking), F.lit("block")).otherwise(F.lit("allow"))
        found = F.when(longest.isNotNull(), F.struct(longest["length"].alias("length"), longest["key"].alias("key"),
                                                     verdict.alias("verdict")))
        split = split.withColumn("longest_fit", F.greatest("longest_fit", found))
        if parts > 1:
            split = stored(split, "judged-urls")
    return split.withColumns({"rule": F.col("longest_fit.key"), "verdict": F.coalesce("longest_fit.verdict", F.lit(default))}).drop("longest_fit")
