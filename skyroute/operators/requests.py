"""Planning schedule-search requests from the control sheets, as table operations.

The sheets are small and fixed in size, but every step is still a
DataFrame operation, so the plan is one lazy query whose result is the list
of request documents to send.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroute.functions.text import xml_escape
from skyroute.schemas import DEFAULT_SERVICE_CODES, QUERY_TYPES, VALID_SERVICE_CODES

# The scalar request settings; each must occur exactly once in the sheet.
REQUIRED_SCALARS = ["minConnectionTime", "maxStopCount", "daysAfter", "summarizer"]


def _flag_set(c: str) -> Column:
    return F.col(c) == "X"


def _flag_clear(c: str) -> Column:
    return F.col(c).isNull()


def airport_roles_split(roles: DataFrame) -> DataFrame:
    """Role of each sheet row: both, origin or destination.

    A flag counts only when it is exactly ``X``; null means unset.  Any other
    value, or a null code, puts the row in no role.
    """
    origin_ok = _flag_set("origin") | _flag_clear("origin")
    destination_ok = _flag_set("destination") | _flag_clear("destination")
    role = (
        F.when(_flag_set("origin") & _flag_set("destination"), F.lit("both"))
        .when(_flag_set("origin"), F.lit("origin"))
        .when(_flag_set("destination"), F.lit("destination"))
    )
    return (
        roles.filter(F.col("iata_code").isNotNull() & origin_ok & destination_ok)
        .select("row_pos", "iata_code", role.alias("role"))
        .filter(F.col("role").isNotNull())
    )


def request_sides(roles: DataFrame) -> DataFrame:
    """Ordered primary and secondary codes of each query type.

    ORIGIN requests batch the both-role codes then the origin-only codes and
    send the destination-only codes with every batch; DESTINATION mirrors it.
    """
    split = airport_roles_split(roles)

    def entry(query_type: str, side: str, role: str, rank: int) -> Column:
        return F.struct(F.lit(query_type).alias("query_type"), F.lit(side).alias("side"),
                        F.lit(role).alias("role"), F.lit(rank).alias("role_rank"))

    plan = F.array(
        entry("ORIGIN", "primary", "both", 0),
        entry("ORIGIN", "primary", "origin", 1),
        entry("ORIGIN", "secondary", "destination", 0),
        entry("DESTINATION", "primary", "both", 0),
        entry("DESTINATION", "primary", "destination", 1),
        entry("DESTINATION", "secondary", "origin", 0),
    )
    placed = split.select(
        "row_pos", "iata_code",
        F.inline(F.filter(plan, lambda p: p["role"] == F.col("role"))),
    ).drop("role")
    order = Window.partitionBy("query_type", "side").orderBy("role_rank", "row_pos")
    return placed.select(
        "query_type", "side", F.row_number().over(order).cast("int").alias("position"),
        "iata_code",
    )


def request_batches(roles: DataFrame, batch_size: int = 15, batching: bool = True) -> DataFrame:
    """Primary codes cut into numbered batches; all secondary codes go with each."""
    sides = request_sides(roles)
    batch = (F.floor((F.col("position") - 1) / batch_size) + 1) if batching else F.lit(1)
    primary = sides.filter(F.col("side") == "primary").withColumn("batch_num", batch.cast("int"))
    batches = primary.groupBy("query_type", "batch_num").agg(
        F.array_sort(F.collect_list(F.struct("position", "iata_code"))).alias("entries")
    )
    secondary = sides.filter(F.col("side") == "secondary").groupBy("query_type").agg(
        F.array_sort(F.collect_list(F.struct("position", "iata_code"))).alias("others")
    )
    return batches.join(secondary, "query_type", "left").select(
        "query_type", "batch_num",
        F.transform("entries", lambda e: e["iata_code"]).alias("codes"),
        F.coalesce(F.transform("others", lambda e: e["iata_code"]),
                   F.array().cast("array<string>")).alias("secondary_codes"),
    ).withColumn("secondary_count", F.size("secondary_codes").cast("int"))


def selected_service_types(service_types: DataFrame) -> DataFrame:
    """Codes flagged exactly ``X`` and known, once each in first-row order;
    the default four when none remains."""
    chosen = (
        service_types.filter((F.col("selected") == "X") & F.col("code").isin(VALID_SERVICE_CODES))
        .groupBy("code").agg(F.min("row_pos").alias("order_key"))
    )
    defaults = service_types.sparkSession.createDataFrame(
        [(code, -len(DEFAULT_SERVICE_CODES) + i) for i, code in enumerate(DEFAULT_SERVICE_CODES)],
        "code string, order_key int",
    )
    # The defaults survive only when nothing was chosen: an anti join on a
    # constant key against the (at most 22) chosen codes.
    fallback = (
        defaults.withColumn("any_chosen", F.lit(True))
        .join(chosen.select(F.lit(True).alias("any_chosen")).distinct(), "any_chosen", "left_anti")
        .drop("any_chosen")
    )
    result = chosen.unionByName(fallback)
    order = Window.orderBy("order_key")
    return result.select(F.row_number().over(order).cast("int").alias("position"), "code")


def parameter_map(parameters: DataFrame) -> DataFrame:
    """Attribute-to-value map of each element; the row with the greatest
    row_pos wins and a null value stays null."""
    latest = (
        parameters.filter(F.col("element").isNotNull() & F.col("attribute").isNotNull())
        .groupBy("element", "attribute")
        .agg(F.max_by("value", "row_pos").alias("value"))
    )
    return latest.groupBy("element").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("attribute", "value"))))
        .alias("params")
    )


def parameter_value(parameters: DataFrame, element: str) -> DataFrame:
    """The value of the single scalar row (null attribute) of ``element``.

    Fails when the element has no scalar row or more than one.
    """
    scalars = parameters.filter((F.col("element") == F.lit(element)) & F.col("attribute").isNull())
    counted = scalars.agg(F.count(F.lit(1)).alias("n"), F.max("value").alias("value"))
    message = F.concat(F.lit(f"scalar parameter {element} must occur once, found "),
                       F.col("n").cast("string"))
    return counted.select(
        F.lit(element).alias("element"),
        F.when(F.col("n") == 1, F.col("value")).otherwise(F.raise_error(message).cast("string"))
        .alias("value"),
    )


def scalar_parameter(parameters: DataFrame, element: str) -> str | None:
    """Driver-side value of one scalar setting (a single small row)."""
    return parameter_value(parameters, element).first()["value"]


def _element(name: str, text: Column) -> Column:
    return F.concat(F.lit(f"<{name}>"), xml_escape(text), F.lit(f"</{name}>"))


def _code_elements(name: Column, codes: Column) -> Column:
    return F.array_join(
        F.transform(codes, lambda c: F.concat(F.lit("<"), name, F.lit(">"), xml_escape(c),
                                              F.lit("</"), name, F.lit(">"))),
        "",
    )


def selected_service_codes(service_types: DataFrame) -> list[str]:
    """The selected codes in order.  At most the 22 valid codes, so they are
    brought to the driver and used as literals."""
    return [r["code"] for r in selected_service_types(service_types).orderBy("position").collect()]


def request_grid(batches: DataFrame, service_codes: list[str]) -> DataFrame:
    """Every request: each selected service type with each query type and batch."""
    services = F.array(*[
        F.struct(F.lit(i + 1).alias("service_position"), F.lit(c).alias("flight_type"))
        for i, c in enumerate(service_codes)
    ])
    grid = batches.select("*", F.inline(services))
    order = Window.orderBy("service_position",
                           F.when(F.col("query_type") == QUERY_TYPES[0], 0).otherwise(1),
                           "batch_num")
    return grid.withColumns({
        "primary_count": F.size("codes").cast("int"),
        "request_order": F.row_number().over(order).cast("int"),
    })


def request_settings(parameters: DataFrame) -> dict:
    """The search and searchControl attribute maps and the four scalars.

    One aggregate row, brought to the driver.  Raises ``ValueError`` when a
    scalar is missing or repeated.
    """
    latest = parameters.filter(F.col("element").isNotNull()).groupBy("element", "attribute").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("value", "row_pos").alias("value"))
    row = latest.agg(
        *[F.sum(F.when((F.col("element") == name) & F.col("attribute").isNull(), F.col("n"))
                ).alias(f"n_{name}") for name in REQUIRED_SCALARS],
        *[F.max(F.when((F.col("element") == name) & F.col("attribute").isNull(), F.col("value"))
                ).alias(name) for name in REQUIRED_SCALARS],
        *[F.map_from_entries(F.collect_list(F.when(
            (F.col("element") == name) & F.col("attribute").isNotNull(),
            F.struct("attribute", "value")))).alias(name) for name in ("search", "searchControl")],
    ).first()
    for name in REQUIRED_SCALARS:
        if row[f"n_{name}"] != 1:
            raise ValueError(f"scalar parameter {name} must occur once, found {row[f'n_{name}'] or 0}")
    settings = {name: row[name] for name in REQUIRED_SCALARS}
    settings["search"] = dict(row["search"] or {})
    settings["searchControl"] = dict(row["searchControl"] or {})
    return settings


def _escape(text: str) -> str:
    for raw, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        text = text.replace(raw, escaped)
    return text


def _attribute_text(params: dict) -> str:
    """`` name="value"`` for each attribute with a value; a null value leaves it out."""
    return "".join(f' {k}="{_escape(v)}"' for k, v in sorted(params.items()) if v is not None)


def _text_element(name: str, value: str | None) -> str:
    return f"<{name}>{_escape(value or '')}</{name}>"


def render_requests(grid: DataFrame, settings: dict, run_date: dt.date) -> DataFrame:
    """Render each planned request as its search document.

    The settings are the same for every request and become literal text;
    the service code and airport codes come from each grid row.
    """
    primary_name = F.when(F.col("query_type") == "ORIGIN", F.lit("origin")).otherwise(
        F.lit("destination"))
    secondary_name = F.when(F.col("query_type") == "ORIGIN", F.lit("destination")).otherwise(
        F.lit("origin"))
    head = (
        f"<search{_attribute_text(settings['search'])}><inputs>"
        f"<searchControl{_attribute_text(settings['searchControl'])}>"
    )
    slice_head = (
        "<slice>" + _text_element("date", run_date.isoformat())
        + _text_element("minConnectionTime", settings["minConnectionTime"])
        + _text_element("maxStopCount", settings["maxStopCount"])
        + _text_element("daysAfter", settings["daysAfter"])
    )
    tail = ("</slice></searchControl></inputs>"
            + _text_element("summarizer", settings["summarizer"]) + "</search>")
    xml = F.concat(
        F.lit(head),
        _element("permittedServiceType", F.col("flight_type")),
        F.lit(slice_head),
        _code_elements(primary_name, F.col("codes")),
        _code_elements(secondary_name, F.col("secondary_codes")),
        F.lit(tail),
    )
    return grid.withColumn("xml", xml)
