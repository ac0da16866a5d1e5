"""Exact copies of texts, found without sending a common text to one task.

Equal texts meet in three steps.  Each task drops its own repeats, so that it passes on
a text once however often it holds it.  Those rows are grouped by digest and salt;
a salt stands for some of the tasks.  The winners of all salts are then grouped by digest
alone, at most one row for each salt.  Every step groups by the full text beside its
digest.  The way back to the documents goes through the same salts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.llm.shared import stored

LOWEST_ID = -(1 << 63)


def folded(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with the row that stays of those with the same text.

    Texts are the same when equal after lower-casing A-Z; null counts as empty.  Adds keep_id
    (largest doc_id of the group), group_size, kept (true for one row of each group) and
    text_sha256 (of the lower-cased text); columns of these names are replaced.  A null
    doc_id is below all others; of rows with the same doc_id and text, any one stays.
    ``docs`` is read twice and must give its rows in the same order, as stored tables do.
    """
    salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    content = folded(F.col("text"))
    numbered = docs.withColumns({"row": F.monotonically_increasing_id(), "text_sha256": F.sha2(content, 256)})
    # The upper bits of the row's number are those of its task.
    salt = F.pmod(F.shiftright("row", 33), F.lit(salts))
    rows = stored(numbered.drop("text", "keep_id", "group_size", "kept").withColumn("salt", salt), "text-digests")

    by_id = F.coalesce("doc_id", F.lit(LOWEST_ID))
    salted = numbered.select("text_sha256", salt.alias("salt"), content.alias("content"), "doc_id", "row").groupBy(
        "text_sha256", "salt", "content").agg(
        F.max("doc_id").alias("keep_id"), F.max_by("row", by_id).alias("keep_row"), F.count("*").alias("group_size"))
    groups = salted.groupBy("text_sha256", "content").agg(
        F.max("keep_id").alias("keep_id"),
        F.max_by("keep_row", F.coalesce("keep_id", F.lit(LOWEST_ID))).alias("keep_row"),
        F.sum("group_size").alias("group_size")).drop("content")
    for_salts = rows.select("text_sha256", "salt").distinct().join(groups, "text_sha256")
    return (rows.join(for_salts, ["text_sha256", "salt"])
            .withColumn("kept", F.col("row") == F.col("keep_row")).drop("row", "keep_row", "salt"))
