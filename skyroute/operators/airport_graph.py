"""Airports as a directed graph of the flights between them: importance, and groups with a way there and back.

Both are found in rounds over a table of links.  Several rounds make one job, whose
small result is written below ``folder``, so plans stay short and a lost executor repeats one job only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.operators.segments import valid_segments
from skyroute.sinks.files import materialised

# Share of an airport's importance that follows its flights; the rest is spread over all airports.
FOLLOWED = 0.85
IMPORTANCE_ROUNDS = 8
GROUP_ROUNDS = 2


def airport_importance(segments: DataFrame, folder: str, accuracy: float = 0.0005) -> DataFrame:
    """Importance of each airport; all sum to 1, each within ``accuracy`` of its exact share.

    An airport passes ``FOLLOWED`` of its importance on along its links, in proportion to their distinct
    departures; without links out it passes it to all airports alike.  Giving every
    airport 1 instead of these equal parts changes all values by the same factor, so they
    are scaled only at the end.
    """
    weights = (valid_segments(segments).filter("origin != destination")
               .select("origin", "destination", "flight_id", "departure_time").distinct()
               .groupBy("origin", "destination").agg(F.count("*").alias("weight")))
    weights = materialised(weights, f"{folder}/weights")
    totals = weights.groupBy("origin").agg(F.sum("weight").alias("total"))
    links = materialised(weights.join(totals, "origin").select(
        "origin", "destination", (FOLLOWED * F.col("weight") / F.col("total")).alias("share")), f"{folder}/links")
    ones = links.select("origin").union(links.select("destination")).distinct().toDF("airport").withColumn("value", F.lit(1.0))
    ones = materialised(ones, f"{folder}/airports")
    values = ones.withColumn("value", F.lit(1 / (1 - FOLLOWED)))  # the mean of the solution, so rounds only shift it
    total, change, done = float(ones.count()), float("inf"), 0
    # Each round leaves at most 0.85 of the last one's changes, and no value ends below 1.
    while total and change * FOLLOWED / (1 - FOLLOWED) > accuracy / 2:
        for _ in range(IMPORTANCE_ROUNDS):
            before = values
            passed = links.join(values.withColumnRenamed("airport", "origin"), "origin").select(
                F.col("destination").alias("airport"), (F.col("share") * F.col("value")).alias("value"))
            values = ones.union(passed).groupBy("airport").agg(F.sum("value").alias("value"))
        both = values.join(before.withColumnRenamed("value", "previous"), "airport")
        done += IMPORTANCE_ROUNDS
        stored = materialised(both, f"{folder}/round-{done}")
        total, change = stored.agg(F.sum("value"), F.sum(F.abs(F.col("value") - F.col("previous")))).first()
        values = stored.drop("previous")
    return values.select("airport", (F.col("value") / (total or 1.0)).alias("importance"))


def return_groups(segments: DataFrame, folder: str) -> DataFrame:
    """For each service type, groups of airports that can all reach each other over any number of links.

    Each airport learns the smallest code that reaches it and the smallest that it reaches.  Where both are
    the same, that code names its group.  Other airports can only share a group if they agree in both
    codes, so links between unlike airports are dropped, and the rest starts again.
    """
    graph = valid_segments(segments).select("flight_type", "origin", "destination").distinct()
    graph = materialised(graph, f"{folder}/graph")
    airports = graph.select("flight_type", F.explode(F.array("origin", "destination")).alias("airport")).distinct()
    step, groups = 0, []
    while True:
        # Every link serves both ways: codes that reach an airport go forward, those that it reaches go back.
        ways = graph.filter("origin != destination").select("flight_type", F.explode(F.array(
            F.struct(F.col("origin").alias("airport"), F.col("destination").alias("to"), F.lit(True).alias("forward")),
            F.struct(F.col("destination").alias("airport"), F.col("origin").alias("to"), F.lit(False).alias("forward")),
        )).alias("way")).select("flight_type", "way.*")
        labels, before = airports.select("*", F.col("airport").alias("from"), F.col("airport").alias("reaches")), None
        while True:
            for _ in range(GROUP_ROUNDS):
                sent = labels.join(ways, ["flight_type", "airport"]).select(
                    "flight_type", F.col("to").alias("airport"), F.when(F.col("forward"), F.col("from")).alias("from"),
                    F.when(~F.col("forward"), F.col("reaches")).alias("reaches"))
                labels = labels.union(sent).groupBy("flight_type", "airport").agg(
                    F.min("from").alias("from"), F.min("reaches").alias("reaches"))
            step += 1
            labels = materialised(labels, f"{folder}/labels-{step}")
            state = labels.agg(F.count("*"), F.sum(F.xxhash64(*labels.columns).cast("decimal(38,0)"))).first()
            if state == before:
                break
            before = state
        found = F.col("from") == F.col("reaches")
        groups.append(labels.filter(found).select("flight_type", "airport", F.col("from").alias("group_id")))
        airports = labels.filter(~found).select("flight_type", "airport")
        if airports.isEmpty():
            break
        left = labels.filter(~found)
        ends = [left.select("flight_type", F.col("airport").alias(end), F.struct("from", "reaches").alias(f"{end}_codes"))
                for end in ("origin", "destination")]
        graph = materialised(
            graph.join(ends[0], ["flight_type", "origin"]).join(ends[1], ["flight_type", "destination"])
            .filter("origin_codes = destination_codes").select("flight_type", "origin", "destination"), f"{folder}/graph-{step}")
    every = groups[0]
    for more in groups[1:]:
        every = every.union(more)
    sizes = every.groupBy("flight_type", "group_id").agg(F.count("*").alias("airports"))
    return every.join(sizes, ["flight_type", "group_id"]).select("flight_type", "airport", "group_id", "airports")
