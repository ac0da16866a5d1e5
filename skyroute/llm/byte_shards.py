"""Contiguous shards of nearly equal size, cut from global prefix sums.

Rows are put in one global order, spread over range partitions.  Each
partition's total gives the offset at which it begins, so every row knows how
many bytes precede it without any task seeing more than its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroute.llm.shared import stored


def byte_shards(docs: DataFrame, size: Column, shards: int) -> DataFrame:
    """Deal the rows of ``docs`` (doc_id, text) into ``shards`` runs of nearly equal total ``size``.

    Returns one row per row of ``docs`` with doc_id, size, text_crc32 (null for
    a null text), shard (from 0) and slot (position in the shard, from 0, without gaps).  Rows
    are ordered by text digest and doc_id: this mixes the sources evenly and
    puts equal texts side by side.  A row belongs to the shard in which its
    middle byte falls, so a shard misses its equal part by at most half a row
    at either end.  ``size`` must not be negative; if all sizes are 0, all rows
    are in shard 0.
    """
    spark = docs.sparkSession
    rows = stored(docs.select("doc_id", size.cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
                              F.xxhash64("text").alias("digest")), "shard-sizes")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(rows.repartitionByRange(parts, "digest", "doc_id").withColumn("part", F.spark_partition_id()),
                    "shard-ranges")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    offsets = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.greatest(F.sum("bytes").over(Window.partitionBy()), F.lit(1)).alias("total"))
    within = Window.partitionBy("part").orderBy("digest", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.col("running") - F.col("size") / 2
    placed = stored(
        ranged.withColumns({"running": F.sum("size").over(within), "number": F.count("*").over(within)})
        .join(F.broadcast(offsets), "part")
        .select("doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("number")).alias("number"),
                F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard")),
        "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot"))
