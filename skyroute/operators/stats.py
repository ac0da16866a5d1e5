"""Refresh statistics over staged segments, itineraries and cleaning.

Counts are exact.  Distinct counts run as Spark's two-phase distinct
aggregation (values are de-duplicated map-side before the shuffle), and
top-k reports rank inside small aggregated tables, where Spark applies the
rank limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroute.schemas import BATCH_KEY, ITINERARY_KEY, VALID_SERVICE_CODES


def _itinerary() -> Column:
    return F.struct(*ITINERARY_KEY)


def known_service_type(c: str = "flight_type") -> Column:
    return F.col(c).isin(VALID_SERVICE_CODES)


def _ratio(numerator: str, denominator: str) -> Column:
    return F.when(F.col(denominator) > 0, F.col(numerator) / F.col(denominator)).cast("double")


def _batches(segments: DataFrame) -> DataFrame:
    """Segments and itineraries of each batch.

    Batches consist of whole itineraries, and coarser grains of whole batches, so
    distinct counts become sums and no row is repeated for them.
    """
    itineraries = segments.groupBy(*ITINERARY_KEY).agg(F.count(F.lit(1)).alias("segments"))
    return itineraries.groupBy(*BATCH_KEY).agg(
        F.sum("segments").alias("segments"), F.count(F.lit(1)).alias("itineraries"))


def _totals() -> list[Column]:
    """Segments, itineraries and batches over rows of ``_batches``."""
    return [F.coalesce(F.sum("segments"), F.lit(0)).alias("segments"),
            F.coalesce(F.sum("itineraries"), F.lit(0)).alias("itineraries"),
            F.count("itineraries").alias("batches")]


def stats_overall(segments: DataFrame) -> DataFrame:
    """Segments, distinct itineraries, distinct batches and segments per itinerary."""
    return _batches(segments).agg(*_totals()).withColumn(
        "segments_per_itinerary", _ratio("segments", "itineraries"))


def stats_by_service_type(segments: DataFrame) -> DataFrame:
    return (
        _batches(segments).groupBy("flight_type").agg(*_totals())
        .withColumn("segments_per_itinerary", _ratio("segments", "itineraries"))
        .withColumn("known", known_service_type())
    )


def stats_by_query_type(segments: DataFrame) -> DataFrame:
    """Counts per service and query type, with distinct origins and destinations.

    Airports are reduced to distinct codes in every task before they are counted.
    """
    airports = segments.select("flight_type", "query_type", F.explode(F.array(
        F.struct(F.lit("origin").alias("end"), F.col("origin").alias("code")),
        F.struct(F.lit("destination").alias("end"), F.col("destination").alias("code")),
    )).alias("airport")).select("flight_type", "query_type", "airport.*").distinct()
    return (
        _batches(segments).unionByName(airports, allowMissingColumns=True)
        .groupBy("flight_type", "query_type").agg(
            *_totals(),
            F.count(F.when(F.col("end") == "origin", F.col("code"))).alias("origins"),
            F.count(F.when(F.col("end") == "destination", F.col("code"))).alias("destinations"),
        )
    )


def stats_rollup(segments: DataFrame) -> DataFrame:
    """Counts per service and query type, per service type and overall;
    ``level`` (2, 1, 0) tells the grains apart.

    Itinerary and batch keys contain the service and query type, so their
    distinct counts at a coarser grain are sums over the finer one.  Only the
    finest grain reads the segments; a rollup over its few rows adds them up.
    """
    finest = _batches(segments).groupBy("flight_type", "query_type").agg(*_totals())
    rolled = finest.rollup("flight_type", "query_type").agg(
        F.grouping_id().alias("gid"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("segments", "itineraries", "batches")],
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "flight_type", "query_type",
                         "segments", "itineraries", "batches")


def batch_distribution(segments: DataFrame) -> DataFrame:
    return segments.groupBy(*BATCH_KEY).agg(F.count(F.lit(1)).alias("segments"))


def top_routes(segments: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest (origin, destination) pairs per service and query type."""
    pairs = segments.groupBy("flight_type", "query_type", "origin", "destination").agg(
        F.count(F.lit(1)).alias("segments")
    )
    order = Window.partitionBy("flight_type", "query_type").orderBy(
        F.col("segments").desc(), F.col("origin").asc_nulls_first(),
        F.col("destination").asc_nulls_first(),
    )
    return (
        pairs.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("flight_type", "query_type", "rank", "origin", "destination", "segments")
    )


def top_batches(segments: DataFrame, k: int = 3) -> DataFrame:
    """The k largest batches of each service and query type with two or more batches."""
    group = Window.partitionBy("flight_type", "query_type")
    order = group.orderBy(F.col("segments").desc(), F.col("batch_num").asc_nulls_first())
    return (
        batch_distribution(segments)
        .withColumn("batches", F.count(F.lit(1)).over(group))
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .filter((F.col("batches") >= 2) & (F.col("rank") <= k))
        .select("flight_type", "query_type", "rank", "batch_num", "segments")
    )


def top_service_types(segments: DataFrame, k: int = 5) -> DataFrame:
    counted = segments.groupBy("flight_type").agg(F.count(F.lit(1)).alias("segments"))
    order = Window.orderBy(F.col("segments").desc(), F.col("flight_type").asc_nulls_first())
    return (
        counted.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("rank", "flight_type", "segments")
    )


def describe_service_type(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("flight_type")
        .agg(F.count(F.lit(1)).alias("segments"))
        .withColumn("known", known_service_type())
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count per column, listing only columns with nulls (one pass)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return (
        counts.unpivot([], df.columns, "column_name", "null_count")
        .filter(F.col("null_count") > 0)
    )


def cleaning_audit(segments: DataFrame) -> DataFrame:
    """What removing empty-origin rows took away, in one pass over the segments."""
    kept = ~F.col("origin").eqNullSafe("")
    audit = segments.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(kept).alias("rows_after"),
        F.count_if(F.col("origin").isNull() | (F.col("origin") == "")).alias("null_or_empty_origin"),
        F.count_distinct(F.when(kept, F.col("flight_type"))).alias("service_types"),
        F.count_distinct(F.when(kept, _itinerary())).alias("itineraries"),
    )
    removed = F.col("rows_before") - F.col("rows_after")
    return audit.select(
        "rows_before", "rows_after", removed.alias("rows_removed"),
        F.when(F.col("rows_before") > 0, removed / F.col("rows_before") * 100)
        .cast("double").alias("removed_pct"),
        "null_or_empty_origin", "service_types", "itineraries",
    )


def rollup_audit(enriched: DataFrame, itins: DataFrame) -> DataFrame:
    """Segments and itineraries before the roll-up against rows after it.

    Both inputs are stacked and counted in one global aggregate, so the
    check needs no join.
    """
    stacked = enriched.select(_itinerary().alias("key"), F.lit(True).alias("before")).unionByName(
        itins.select(_itinerary().alias("key"), F.lit(False).alias("before"))
    )
    counts = stacked.agg(
        F.count_if("before").alias("segments_before"),
        F.count_distinct(F.when(F.col("before"), F.col("key"))).alias("itineraries_before"),
        F.count_if(~F.col("before")).alias("rows_after"),
    )
    return counts.withColumn("segments_per_itinerary", _ratio("segments_before", "rows_after"))


def stops_histogram(itins: DataFrame) -> DataFrame:
    """Itineraries per number of legs, with their share of all itineraries."""
    counted = itins.groupBy("num_legs").agg(F.count(F.lit(1)).alias("itineraries"))
    total = F.sum("itineraries").over(Window.partitionBy())
    return counted.select("num_legs", "itineraries",
                          (F.col("itineraries") / total * 100).cast("double").alias("pct"))


def duration_summary(timed_itins: DataFrame) -> DataFrame:
    with_duration = F.col("duration_hours").isNotNull()
    return timed_itins.agg(
        F.count_if(with_duration).alias("with_duration"),
        F.avg("duration_hours").cast("double").alias("mean_hours"),
        F.min("duration_hours").cast("double").alias("min_hours"),
        F.max("duration_hours").cast("double").alias("max_hours"),
    )


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each named table, as one union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def carrier_share(valid: DataFrame) -> DataFrame:
    """Each carrier's legs and distinct routes within each service type, with
    its share of the service type's legs.

    Legs are counted per carrier first (map-side, so a dominant carrier is
    pre-counted in every task); the service-type total is a window over the
    small per-carrier table.
    """
    per_carrier = valid.groupBy("flight_type", "airline_code").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct(F.struct("origin", "destination")).alias("routes"),
    )
    total = F.sum("legs").over(Window.partitionBy("flight_type"))
    return per_carrier.withColumn("leg_share_pct", (F.col("legs") / total * 100).cast("double"))
