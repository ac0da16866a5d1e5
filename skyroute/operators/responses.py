"""Landed schedule responses: file keys, well-formedness, and flattening.

Flattening works on element rows (see :mod:`skyroute.functions.xml`).
Documents are parsed where they are read; element rows are shuffled
once, by response, which also drops repeated landings, and one window pass in
document order carries the state a sequential walk keeps in variables: the
current solution, the latest flight and the latest leg.  The window's grain
is one document, which a single task already holds whole as its body text,
so no group is larger than one response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroute.functions.text import non_empty
from skyroute.operators.dimensions import first_city_per_code
from skyroute.functions.xml import well_formed, xml_elements

FILE_NAME_QUERY_TYPE = r"^results([^-]+)-"
FILE_NAME_SERVICE = r"^results[^-]+-([^-]+)-"
FILE_NAME_BATCH = r"-batch([0-9]+)\.xml$"

# Attributes known for each dimension element; any other attribute is dropped.
DIMENSION_ATTRIBUTES = {
    "carrier": ["code", "name", "shortName"],
    "city": ["code", "country", "name"],
    "airport": ["code", "city", "latitude", "longitude", "name"],
    "aircraft": ["code", "name", "width"],
}

# Elements that drive the solution walk.
WALK_TAGS = ["itineraryFullDetail", "solution", "flight", "leg", "aircraft"]

# The whole file name of a response.
RESPONSE_FILE_NAME = r"^results(ORIGIN|DESTINATION)-([^-]+)-batch([0-9]+)\.xml$"


def _extracted(pattern: str) -> Column:
    value = F.regexp_extract("file_name", pattern, 1)
    return F.when(value != "", value)


def with_file_key(responses: DataFrame) -> DataFrame:
    """Add query_type, flight_type and batch_num parsed from the file name,
    each null when its part of ``results{QUERY}-{code}-batch{n}.xml`` is absent."""
    return responses.withColumns({
        "query_type": _extracted(FILE_NAME_QUERY_TYPE),
        "flight_type": _extracted(FILE_NAME_SERVICE),
        "batch_num": _extracted(FILE_NAME_BATCH).try_cast("int"),
    })


def scan_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct landing with its file key, well-formedness and size.

    The body is checked and measured where it is read; only the small
    metadata row is shuffled to drop repeated landings.
    """
    measured = with_file_key(responses).select(
        "response_id", "file_name", "query_type", "flight_type", "batch_num", "fetched_at",
        well_formed("body").alias("well_formed"),
        F.length("body").cast("int").alias("body_chars"),
    )
    return measured.dropDuplicates(["response_id"])


def malformed_responses(responses: DataFrame) -> DataFrame:
    return scan_responses(responses).filter(~F.col("well_formed")).select(
        "response_id", "file_name", "fetched_at")


def latest_landings(responses: DataFrame) -> DataFrame:
    """The landing that counts for each file name: greatest fetched_at, then
    greatest response_id.  Only metadata is aggregated (map-side first)."""
    return responses.groupBy("file_name").agg(
        F.max_by(F.struct("response_id", "fetched_at"),
                 F.struct("fetched_at", "response_id")).alias("latest"),
        F.count_distinct("response_id").alias("landings"),
    ).select("file_name", F.col("latest.response_id").alias("response_id"),
             F.col("latest.fetched_at").alias("fetched_at"), "landings")


def latest_responses(responses: DataFrame) -> DataFrame:
    """Responses restricted to the latest landing of each file name."""
    chosen = latest_landings(responses).select("response_id")
    return responses.join(chosen, "response_id", "left_semi")


def distinct_payloads(responses: DataFrame) -> DataFrame:
    """One row per distinct landing with its file key and body, for archiving."""
    return with_file_key(responses).dropDuplicates(["response_id"]).select(
        "response_id", "flight_type", "query_type", "batch_num", "fetched_at", "body")


def element_rows(responses: DataFrame) -> DataFrame:
    """Element rows of every distinct well-formed response."""
    return xml_elements(responses).select("response_id", "pos", "depth", "tag", "attrs").dropDuplicates(["response_id", "pos"])


def dimension_elements(responses: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Carrier, city, airport and aircraft elements at any depth, known
    attributes only, in document order."""
    if elements is None:
        elements = xml_elements(responses)
    elements = elements.filter(F.col("tag").isin(list(DIMENSION_ATTRIBUTES)))
    attr = F.col("attrs")

    def known(tag_names: list[str], key: str) -> Column:
        return F.when(F.col("tag").isin(tag_names), attr[key])

    return elements.select(
        "response_id", "pos", "tag",
        attr["code"].alias("code"),
        attr["name"].alias("name"),
        known(["carrier"], "shortName").alias("short_name"),
        known(["airport"], "city").alias("city"),
        known(["city"], "country").alias("country"),
        known(["airport"], "latitude").alias("latitude"),
        known(["airport"], "longitude").alias("longitude"),
        known(["aircraft"], "width").alias("width"),
    ).dropDuplicates(["response_id", "pos"])


def walk_state(responses: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Element rows of the walk with the state in force at each element.

    Only the walk's elements and the attributes it reads cross the shuffle.
    One window in document order per response computes, as running
    aggregates: whether the first itineraryFullDetail was passed, the
    solution number, and the latest solution, flight and leg (with their
    subtree ends, so "inside" is a range test).
    """
    attr = F.col("attrs")
    if elements is None:
        elements = xml_elements(responses)
    # The root row is kept too: a document has one exactly when it parsed.
    walk = elements.filter(F.col("tag").isin(WALK_TAGS) | (F.col("depth") == 0)).select(
        "response_id", "pos", "end_pos", "depth", "tag",
        attr["carrier"].alias("carrier"), attr["number"].alias("number"),
        attr["origin"].alias("origin"), attr["destination"].alias("destination"),
        attr["departure"].alias("departure"), attr["arrival"].alias("arrival"),
        attr["name"].alias("aircraft"), attr["width"].alias("width"),
    )
    # Copies of a response landed in different tasks; the sort for this also serves the windows.
    walk = walk.repartition("response_id").dropDuplicates(["response_id", "pos"])
    document = Window.partitionBy("response_id")
    w = document.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tag = F.col("tag")
    walk = walk.withColumn(
        "marker_pos", F.min(F.when(tag == "itineraryFullDetail", F.col("pos"))).over(document))
    passed_marker = F.coalesce(F.col("pos") >= F.col("marker_pos"), F.lit(False))
    starts = (tag == "solution") & passed_marker
    leg_complete = (F.col("origin").isNotNull() & F.col("destination").isNotNull()
                    & F.col("departure").isNotNull() & F.col("arrival").isNotNull())
    state = walk.select(
        "*",
        F.sum(starts.cast("int")).over(w).alias("solution_id"),
        F.max(F.when(starts, F.struct(F.col("pos").alias("pos"),
                                      F.col("end_pos").alias("end")))).over(w).alias("sol"),
        F.max(F.when(tag == "flight", F.struct(
            F.col("pos").alias("pos"), F.col("carrier").alias("carrier"),
            F.col("number").alias("number")))).over(w).alias("flt"),
        F.max(F.when(tag == "leg", F.struct(
            F.col("pos").alias("pos"), F.col("end_pos").alias("end"),
            F.col("origin").alias("origin"), F.col("destination").alias("destination"),
            F.col("departure").alias("departure"), F.col("arrival").alias("arrival"),
            leg_complete.alias("complete")))).over(w).alias("lg"),
    )
    in_solution = F.col("solution_id") >= 1
    flight_current = in_solution & (F.col("flt.pos") > F.col("sol.pos"))
    leg_current = in_solution & (F.col("lg.pos") > F.col("sol.pos"))
    return state.withColumns({
        "solution_id": F.when(in_solution, F.col("solution_id").cast("bigint")),
        "inside_solution": in_solution & (F.col("pos") <= F.col("sol.end")),
        "cur_carrier": F.when(flight_current, F.col("flt.carrier")),
        "cur_number": F.when(flight_current, F.col("flt.number")),
        "leg_current": F.coalesce(leg_current, F.lit(False)),
    })


def _state_leg(field: str, broken_value: Column) -> Column:
    """The carried leg's field; a leg missing any of its four attributes sets
    the airports to empty text and the times to null."""
    return F.when(F.col("leg_current"), F.when(F.col("lg.complete"), F.col(f"lg.{field}"))
                  .otherwise(broken_value))


def xml_segments(responses: DataFrame) -> DataFrame:
    """One row per aircraft element after the first solution, with the flight
    and leg in force, numbered within its solution, and a validity flag."""
    state = walk_state(responses)
    rows = state.filter((F.col("tag") == "aircraft") & F.col("solution_id").isNotNull()).select(
        "response_id", "solution_id", "pos",
        F.concat("cur_carrier", "cur_number").alias("flight_id"),
        F.col("cur_carrier").alias("airline_code"),
        F.col("cur_number").alias("number"),
        _state_leg("origin", F.lit("")).alias("origin"),
        _state_leg("destination", F.lit("")).alias("destination"),
        _state_leg("departure", F.lit(None).cast("string")).alias("departure_time"),
        _state_leg("arrival", F.lit(None).cast("string")).alias("arrival_time"),
        "aircraft", "width",
    )
    seq = Window.partitionBy("response_id", "solution_id").orderBy("pos")
    valid = (non_empty("airline_code") & non_empty("number") & non_empty("origin")
             & non_empty("destination"))
    return rows.select(
        "response_id", "solution_id", F.row_number().over(seq).cast("int").alias("seq"),
        "flight_id", "airline_code", "origin", "destination", "departure_time", "arrival_time",
        "aircraft", "width", F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def number_solutions(responses: DataFrame) -> DataFrame:
    """Each solution after the first itineraryFullDetail with the leg and
    aircraft elements inside it (at any depth)."""
    state = walk_state(responses).filter(F.col("solution_id").isNotNull())
    # Running counts at both ends of a solution differ by what is inside, whatever it is nested in.
    none = F.lit(None).cast("long")
    itself = F.struct(F.col("pos").alias("at"), (F.col("tag") == "leg").cast("int").alias("leg"),
                      (F.col("tag") == "aircraft").cast("int").alias("aircraft"), none.alias("solution"), F.lit(0).alias("sign"))
    ends = [F.struct(at.alias("at"), F.lit(0).alias("leg"), F.lit(0).alias("aircraft"), F.col("solution_id").alias("solution"),
                     F.lit(sign).alias("sign")) for at, sign in ((F.col("pos"), -1), (F.col("end_pos"), 1))]
    events = state.select("response_id", F.explode(
        F.when(F.col("tag") == "solution", F.array(*ends)).otherwise(F.array(itself))).alias("e")).select("response_id", "e.*")
    so_far = Window.partitionBy("response_id").orderBy("at")  # rows at one position count together
    counted = events.select("response_id", "solution", *[
        (F.col("sign") * F.sum(c).over(so_far)).alias(c) for c in ("leg", "aircraft")]).filter("solution is not null")
    return counted.groupBy("response_id", F.col("solution").alias("solution_id")).agg(
        F.sum("leg").cast("int").alias("leg_count"), F.sum("aircraft").cast("int").alias("aircraft_count"))


def carry_forward(responses: DataFrame) -> DataFrame:
    """Every leg inside a solution with the flight that most recently
    preceded it in that solution (none carries over from another solution)."""
    legs = walk_state(responses).filter((F.col("tag") == "leg") & F.col("inside_solution"))
    order = Window.partitionBy("response_id", "solution_id").orderBy("pos")
    return legs.select(
        "response_id", "solution_id", F.row_number().over(order).cast("int").alias("leg_pos"),
        F.col("cur_carrier").alias("carrier"), F.col("cur_number").alias("number"),
        "origin", "destination", "departure", "arrival",
    )


def response_yield(responses: DataFrame) -> DataFrame:
    """Per distinct response: well-formed or not, valid segments and solutions.

    One parse and one aggregate over the walk serve all three: a response
    whose document parsed has a root row, solutions are the running count,
    and a valid segment is an aircraft row whose carried flight and leg are
    complete.
    """
    state = walk_state(responses)
    carried = [F.col("cur_carrier"), F.col("cur_number"),
               _state_leg("origin", F.lit("")), _state_leg("destination", F.lit("")),
               _state_leg("departure", F.lit(None).cast("string")),
               _state_leg("arrival", F.lit(None).cast("string"))]
    complete = F.lit(True)
    for value in carried:
        complete = complete & F.coalesce(non_empty(value), F.lit(False))
    valid_segment = (F.col("tag") == "aircraft") & F.col("solution_id").isNotNull() & complete
    documents = state.groupBy("response_id").agg(
        F.max("solution_id").alias("solutions"),
        F.count_if(F.col("depth") == 0).alias("roots"),
        F.count_if(valid_segment).alias("valid_segments"))
    landed = responses.select("response_id", "file_name").dropDuplicates(["response_id"])
    return (
        landed.join(documents, "response_id", "left")
        .select("response_id", "file_name",
                (F.coalesce(F.col("roots"), F.lit(0)) > 0).alias("well_formed"),
                F.coalesce("valid_segments", F.lit(0)).cast("bigint").alias("valid_segments"),
                F.coalesce("solutions", F.lit(0)).cast("bigint").alias("solutions"))
    )


SEGMENT_OUTPUT = [
    "flight_type", "query_type", "batch_num", "solution_id", "leg_seq", "origin", "destination",
    "flight_id", "airline_code", "aircraft", "width", "departure_time", "arrival_time",
]


def ingest_candidates(responses: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Every aircraft element inside a leg of a solution, with its solution's
    latest flight and its leg, numbered within the solution, and the reason
    it is rejected (null when it is a valid segment)."""
    state = walk_state(responses, elements)
    inside_leg = (F.col("leg_current") & F.col("inside_solution")
                  & (F.col("pos") <= F.col("lg.end")))
    candidates = state.filter((F.col("tag") == "aircraft") & inside_leg).select(
        "response_id", "solution_id", "pos",
        F.col("cur_carrier").alias("airline_code"), F.col("cur_number").alias("number"),
        F.col("lg.origin").alias("origin"), F.col("lg.destination").alias("destination"),
        F.col("lg.departure").alias("departure_time"), F.col("lg.arrival").alias("arrival_time"),
        "aircraft", "width",
    )
    keys = with_file_key(responses.select("response_id", "file_name")).dropDuplicates(
        ["response_id"]).select("response_id", "flight_type", "query_type", "batch_num")
    order = Window.partitionBy("response_id", "solution_id").orderBy("pos")
    checks = [
        ("origin", "missing origin"),
        ("destination", "missing destination"), ("airline_code", "missing carrier"),
        ("number", "missing flight number"), ("departure_time", "missing departure"),
        ("arrival_time", "missing arrival"), ("flight_type", "missing service type"),
    ]
    reason = F.lit(None).cast("string")
    for column, text in reversed(checks):
        reason = F.when(~F.coalesce(non_empty(column), F.lit(False)), F.lit(text)).otherwise(reason)
    return (
        candidates.withColumn("leg_seq", F.row_number().over(order).cast("int"))
        .join(keys, "response_id", "left")
        .withColumn("flight_id", F.concat("airline_code", "number"))
        .withColumn("reason", reason)
    )


def ingest_segments(candidates: DataFrame) -> DataFrame:
    return candidates.filter(F.col("reason").isNull()).select(*SEGMENT_OUTPUT)


def dimension_tables(responses: DataFrame,
                     elements: DataFrame | None = None) -> dict[str, DataFrame]:
    """Airports, cities and carriers harvested from the responses.

    Cities keep their first element per code (response, then document
    order); airports and carriers are distinct whole rows, so a code with two
    spellings keeps both.
    """
    elements = dimension_elements(responses, elements)
    cities = first_city_per_code(elements.filter(F.col("tag") == "city").select(
        "response_id", "pos", "code", "country", "name"))
    airports = elements.filter(F.col("tag") == "airport").select(
        "code", "city", "latitude", "longitude", "name").distinct()
    carriers = elements.filter(F.col("tag") == "carrier").select(
        "code", "name", F.col("short_name")).distinct()
    return {"cities": cities, "airports": airports, "carriers": carriers}


def first_dimension_rows(responses: DataFrame, elements: DataFrame) -> dict[str, DataFrame]:
    """Airports, cities and carriers with one row per code: its first element.

    Files come in order of service type, ORIGIN before DESTINATION, batch number;
    elements of a file in document order.
    """
    keys = with_file_key(responses.select("response_id", "file_name")).dropDuplicates(["response_id"]).select(
        "response_id", F.struct("flight_type", F.col("query_type") != "ORIGIN", "batch_num").alias("file"))
    found = dimension_elements(responses, elements).join(keys, "response_id")

    def first(tag: str, *values: str) -> DataFrame:
        return found.filter(F.col("tag") == tag).groupBy("code").agg(
            F.min_by(F.struct(*values), F.struct("file", "pos")).alias("first")).select("code", "first.*")

    return {"cities": first("city", "country", "name"),
            "airports": first("airport", "city", "latitude", "longitude", "name"),
            "carriers": first("carrier", "name", "short_name")}


def request_coverage(grid: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned requests against landed responses, by service type, query type
    and batch: how many distinct landings each request got, and landings no
    request planned.

    Landings are counted per request key first, so both sides of the full
    outer join are one row per key.
    """
    planned = grid.select("flight_type", "query_type", "batch_num").distinct().withColumn(
        "planned", F.lit(True))
    landed = (with_file_key(responses.select("response_id", "file_name"))
              .groupBy("flight_type", "query_type", "batch_num")
              .agg(F.count_distinct("response_id").alias("landings")))
    joined = planned.join(landed, ["flight_type", "query_type", "batch_num"], "full_outer")
    landings = F.coalesce(F.col("landings"), F.lit(0)).cast("bigint")
    is_planned = F.coalesce(F.col("planned"), F.lit(False))
    status = (F.when(~is_planned, F.lit("unplanned"))
              .when(landings == 0, F.lit("missing"))
              .when(landings == 1, F.lit("landed"))
              .otherwise(F.lit("landed again")))
    return joined.select("flight_type", "query_type", "batch_num", is_planned.alias("planned"),
                         landings.alias("landings"), status.alias("status"))
