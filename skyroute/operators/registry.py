"""One agreed record per airport, city, carrier and aircraft code, by majority of all sightings.

The store below a folder has two append-only tables.  ``votes`` counts how many sightings gave
an attribute a value; ``taken`` lists the responses counted and is written last, so votes
of a stopped run are never seen.  Votes add up in any order, so newly landed responses extend
the store without reading old ones again.  ``registry`` holds the agreed records, a version for each update.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.operators.responses import dimension_elements

ATTRIBUTES = ["name", "short_name", "city", "country", "latitude", "longitude", "width"]
# Latitude and longitude only make sense together.
TOGETHER = {"name": ["name"], "short_name": ["short_name"], "city": ["city"], "country": ["country"],
            "position": ["latitude", "longitude"], "width": ["width"]}
TAKEN = "response_id long, attempt string"


def _not_blank(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\S"), F.lit(False))


def _votes(sightings: DataFrame) -> DataFrame:
    """Sightings (kind, code and attributes) counted by attribute and value; an empty attribute counts them all."""
    values = [F.struct(F.lit(name).alias("attribute"), F.array(*columns).alias("value")) for name, columns in TOGETHER.items()]
    given = F.filter(F.array(*values), lambda v: F.forall(v["value"], _not_blank))
    every = F.array(F.struct(F.lit("").alias("attribute"), F.array().cast("array<string>").alias("value")))
    return (sightings.filter(_not_blank(F.col("code")))
            .select("kind", "code", F.explode(F.concat(every, given)).alias("vote"))
            .groupBy("kind", "code", "vote.attribute", "vote.value").agg(F.count("*").alias("sightings")))


def record_sightings(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of record tables, by kind, as sightings; attributes that a table lacks are null."""
    def rows(kind: str, table: DataFrame) -> DataFrame:
        return table.select(F.lit(kind).alias("kind"), "code", *[
            F.col(c) if c in table.columns else F.lit(None).cast("string").alias(c) for c in ATTRIBUTES])

    every = None
    for kind, table in tables.items():
        every = rows(kind, table) if every is None else every.union(rows(kind, table))
    return every


def start_registry(sightings: DataFrame, store: str) -> None:
    """Begin a registry at ``store`` with sightings that come from no response."""
    attempt = uuid.uuid4().hex
    _votes(sightings).withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{store}/votes")
    sightings.sparkSession.createDataFrame([(None, attempt)], TAKEN).write.mode("append").parquet(f"{store}/taken")


def _current_votes(spark: SparkSession, store: str) -> DataFrame:
    finished = spark.read.schema(TAKEN).parquet(f"{store}/taken").select("attempt").distinct()
    return (spark.read.parquet(f"{store}/votes").join(finished, "attempt", "left_semi")
            .groupBy("kind", "code", "attribute", "value").agg(F.sum("sightings").alias("sightings")))


def disputed_values(spark: SparkSession, store: str) -> DataFrame:
    """Each attribute with several values: the rivals, and how many sightings give each."""
    votes = _current_votes(spark, store).filter("attribute != ''")
    return votes.groupBy("kind", "code", "attribute").agg(
        F.array_sort(F.collect_list(F.struct("value", "sightings"))).alias("rivals")).filter(F.size("rivals") > 1).select(
        "kind", "code", "attribute", F.inline("rivals"))
