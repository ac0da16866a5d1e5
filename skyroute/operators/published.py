"""Queries over the published itinerary table, whose columns are all text.

Numbers are read from text only when the text is a finite decimal, and
published times carry their own UTC offset, so the results do not depend on
the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroute.functions.text import decimal_value, split_list
from skyroute.functions.times import published_instant, utc_date, utc_wall_clock_instant

SEARCH_COLUMNS = [
    "flight_type", "origin_iata", "origin_country", "destination_iata", "destination_country",
    "num_stops", "duration_hours", "departure_dt", "arrival_dt", "airlines",
]


def _between(published: DataFrame, origin_country: str, destination_country: str) -> DataFrame:
    return published.filter((F.col("origin_country") == F.lit(origin_country))
                            & (F.col("destination_country") == F.lit(destination_country)))


def busiest_country_pair(published: DataFrame) -> tuple[str, str] | None:
    """The (origin, destination) country pair with the most rows, ties by name."""
    row = (published.groupBy("origin_country", "destination_country").count()
           .orderBy(F.col("count").desc(), "origin_country", "destination_country").first())
    return (row["origin_country"], row["destination_country"]) if row else None


def route_count(published: DataFrame, origin_country: str, destination_country: str) -> DataFrame:
    """Published itineraries between two countries; no row when there is none."""
    return _between(published, origin_country, destination_country).groupBy(
        "origin_country", "destination_country").agg(F.count(F.lit(1)).alias("route_count"))


def route_details(published: DataFrame, origin_country: str, destination_country: str,
                  limit: int = 10) -> DataFrame:
    """Up to ``limit`` itineraries between two countries with nine typed columns."""
    return _between(published, origin_country, destination_country).select(
        "flight_type", "origin_iata", "origin_country", "destination_iata", "destination_country",
        F.col("num_stops").try_cast("int").alias("num_stops"),
        decimal_value("duration").alias("duration_hours"),
        published_instant("departure_dt").alias("departure_dt"),
        published_instant("arrival_dt").alias("arrival_dt"),
    ).limit(limit)


def numeric_duration_filter(published: DataFrame) -> DataFrame:
    """Rows whose duration is a usable number, with the number."""
    return published.select(
        "flights", "departure_dt", "origin_iata", decimal_value("duration").alias("duration_hours")
    ).filter(F.col("duration_hours").isNotNull())


def airline_duration_stats(published: DataFrame, min_legs: int = 5) -> DataFrame:
    """Per airline name: legs flown and the mean, minimum and maximum itinerary
    duration over them (each leg carries its whole itinerary's duration).

    The per-leg rows are aggregated map-side right after the unnest, so a
    dominant airline is pre-counted in every task before the shuffle.
    """
    legs = (published.select(decimal_value("duration").alias("hours"), "airline_names")
            .filter(F.col("hours").isNotNull())
            .select(F.explode(split_list("airline_names")).alias("airline"), "hours"))
    return (
        legs.groupBy("airline")
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            F.avg("hours").alias("avg_duration_hours"),
            F.min("hours").alias("min_duration_hours"),
            F.max("hours").alias("max_duration_hours"),
        )
        .filter(F.col("flight_count") > min_legs)
        .orderBy(F.col("avg_duration_hours").desc())
    )


def pipe_split(published: DataFrame) -> DataFrame:
    """One row per published row and leg position, from the pipe-joined lists."""
    lists = published.select(
        "flights", "departure_dt",
        split_list("flights").alias("f"), split_list("airline_codes").alias("c"),
        split_list("airline_names").alias("n"), split_list("aircrafts").alias("a"),
        split_list("widths").alias("w"),
    )
    exploded = lists.select("flights", "departure_dt", "c", "n", "a", "w",
                            F.posexplode("f").alias("i", "flight_id"))
    return exploded.select(
        "flights", "departure_dt", (F.col("i") + 1).cast("int").alias("position"), "flight_id",
        F.get("c", "i").alias("airline_code"), F.get("n", "i").alias("airline_name"),
        F.get("a", "i").alias("aircraft"), F.get("w", "i").alias("width"),
    )


def typed_casts(published: DataFrame) -> DataFrame:
    """The text columns read back as numbers and instants; bad text gives null."""
    return published.select(
        "flights",
        F.col("num_stops").try_cast("int").alias("num_stops"),
        *[decimal_value(c).alias(c) for c in (
            "origin_latitude", "origin_longitude", "via_latitude", "via_longitude",
            "destination_latitude", "destination_longitude")],
        decimal_value("duration_dt").alias("duration_seconds"),
        decimal_value("duration").alias("duration_hours"),
        published_instant("departure_dt").alias("departure_dt"),
        published_instant("arrival_dt").alias("arrival_dt"),
        utc_wall_clock_instant("updated").alias("updated"),
    )


def search_columns(published: DataFrame) -> DataFrame:
    """The ten columns a search returns."""
    return published.select(
        "flight_type", "origin_iata", "origin_country", "destination_iata", "destination_country",
        "num_stops", decimal_value("duration").alias("duration_hours"), "departure_dt",
        "arrival_dt", F.col("airline_names").alias("airlines"),
    )


def as_json_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def rows_to_json(rows: DataFrame) -> DataFrame:
    """Each row as one JSON object whose values are all text, null as empty text."""
    return rows.select(
        F.to_json(F.struct(*[as_json_text(c).alias(c) for c in rows.columns])).alias("json")
    )


def daily_route_trend(published: DataFrame) -> DataFrame:
    """Itineraries and direct itineraries per run day and country pair."""
    stamped = published.select(
        utc_date(utc_wall_clock_instant("updated")).alias("run_date"),
        "origin_country", "destination_country", "num_stops",
    ).filter(F.col("run_date").isNotNull())
    return stamped.groupBy("run_date", "origin_country", "destination_country").agg(
        F.count(F.lit(1)).alias("itineraries"),
        F.count_if(F.col("num_stops") == "1").alias("direct"),
    )


def duration_quantiles(published: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile duration per country pair.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches across tasks, so a dominant pair costs no more than any other.
    The rank error is at most n / ``accuracy``.
    """
    hours = published.select("origin_country", "destination_country",
                             decimal_value("duration").alias("hours")).filter(
        F.col("hours").isNotNull())
    return hours.groupBy("origin_country", "destination_country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("q"),
    ).select("origin_country", "destination_country", "n",
             F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))


def column_presence(table: DataFrame) -> DataFrame:
    """Rows where each column is not null, in one pass over the table."""
    counts = table.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in table.columns])
    return counts.unpivot([], table.columns, "column_name", "non_null_rows")


def page_of(rows: DataFrame, order: list[Column], page: int, size: int) -> DataFrame:
    """Rows ``(page-1)*size+1`` to ``page*size`` of ``rows`` in ``order``.

    Spark keeps only the top ``page*size`` rows of each task before merging,
    so a page never needs a global sort of the whole table.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    window = Window.orderBy(*order)
    return (rows.orderBy(*order).offset((page - 1) * size).limit(size)
            .withColumn("position", F.row_number().over(window) + (page - 1) * size))


def publish_diff(published: DataFrame) -> DataFrame:
    """Itineraries per country pair on the latest run day against the run day
    before it, with the change; pairs present on either day appear.

    Rows are counted per day and pair first (map-side), the two newest days
    are picked from the distinct days (one row per day), and both days'
    counts are laid side by side in one more aggregate.
    """
    counted = published.select(
        utc_date(utc_wall_clock_instant("updated")).alias("run_date"),
        "origin_country", "destination_country",
    ).filter(F.col("run_date").isNotNull()).groupBy(
        "run_date", "origin_country", "destination_country").agg(F.count(F.lit(1)).alias("n"))
    newest = Window.orderBy(F.col("run_date").desc())
    two_days = (counted.select("run_date").distinct()
                .withColumn("age", F.row_number().over(newest)).filter(F.col("age") <= 2))
    return (
        counted.join(two_days, "run_date", "inner")
        .groupBy("origin_country", "destination_country")
        .agg(F.sum(F.when(F.col("age") == 2, F.col("n")).otherwise(0)).alias("previous_count"),
             F.sum(F.when(F.col("age") == 1, F.col("n")).otherwise(0)).alias("latest_count"))
        .withColumn("change", F.col("latest_count") - F.col("previous_count"))
    )
