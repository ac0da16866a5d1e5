"""Groups of linked rows: work on all pairs of large groups in blocks, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.llm.shared import stored

# Rows that a task takes at a time, from many small groups, in blocks.
BATCH = 8


def in_block_pairs(members: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """Deal each group into blocks of about ``block`` rows and repeat its rows so that any two meet once.

    Adds ``pair`` (64-bit key of group and block pair), ``side`` (0 or 1: first or
    second block), ``alone`` (both blocks are the same) and ``batch``, which puts many small
    pairs together.  Groups of one row are left out.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("rows")).where("rows > 1")
    total = sizes.agg(F.sum(F.col("rows") * F.ceil(F.col("rows") / block))).first()[0] or 0
    blocks = F.ceil(F.col("rows") / block)
    own = F.pmod(F.xxhash64(F.lit("block"), member), blocks)
    return (members.join(sizes, group)
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumns({"pair": F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")),
                          "side": (F.col("own") > F.col("other")).cast("int"),
                          "alone": F.col("own") == F.col("other")})
            .withColumn("batch", F.pmod("pair", F.lit(total // (BATCH * block) + 1)))
            .drop("rows", "own", "other"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id in ``links`` (a, b): columns id and component_id.

    Each round points all neighbours of an id, then the id itself, at the smallest
    of them, until every id points at the smallest of its component.  Rounds grow with the logarithm
    of the longest path; each is written once.
    """
    def state(table: DataFrame) -> tuple[int, int]:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while before != (now := state(links)):
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        links = stored(smaller.union(lowest).distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
