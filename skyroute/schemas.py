"""Explicit schemas of the input tables and the published layout."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


ROW_POS = StructField("row_pos", IntegerType())

TABLE_SCHEMAS: dict[str, StructType] = {
    # Control sheets: every cell is text, row_pos is the sheet row.
    "airport_roles": StructType([ROW_POS, *_strings("iata_code", "origin", "destination")]),
    "country_codes": StructType([ROW_POS, *_strings("code", "name")]),
    "search_parameters": StructType([ROW_POS, *_strings("element", "attribute", "value")]),
    "service_types": StructType([ROW_POS, *_strings("code", "selected")]),
    # Dimension records harvested from responses, all text.
    "airport_records": StructType(_strings("code", "city", "latitude", "longitude", "name")),
    "city_records": StructType(_strings("code", "country", "name")),
    "carrier_records": StructType(_strings("code", "name", "short_name")),
    "aircraft_records": StructType(_strings("code", "name", "width")),
    # Landed response files; fetched_at is stored as a UTC wall-clock value.
    "schedule_responses": StructType(
        [
            StructField("response_id", LongType()),
            StructField("file_name", StringType()),
            StructField("fetched_at", TimestampNTZType()),
            StructField("body", StringType()),
        ]
    ),
    # Flattened, not yet validated flight legs.
    "flight_segments": StructType(
        [
            *_strings("flight_type", "origin", "destination", "flight_id", "airline_code",
                      "aircraft", "width"),
            StructField("solution_id", LongType()),
            *_strings("departure_time", "arrival_time", "query_type"),
            StructField("batch_num", IntegerType()),
            StructField("leg_seq", IntegerType()),
        ]
    ),
}

SEGMENT_COLUMNS = [f.name for f in TABLE_SCHEMAS["flight_segments"].fields]

# The itinerary key: a solution number restarts in every response, so the
# request that produced it is part of the key.
ITINERARY_KEY = ["flight_type", "query_type", "batch_num", "solution_id"]
BATCH_KEY = ["flight_type", "query_type", "batch_num"]

# Valid one-letter service codes (A-H, J-M, O-X) and the four requested when
# the sheet selects none.
VALID_SERVICE_CODES = list("ABCDEFGHJKLMOPQRSTUVWX")
DEFAULT_SERVICE_CODES = ["F", "H", "J", "L"]

QUERY_TYPES = ["ORIGIN", "DESTINATION"]

# The fifty display names of the published itinerary table, in published order.
PUBLISHED_DISPLAY_NAMES = [
    "Flight Type", "Flights", "Num Stops",
    "Origin IATA", "Origin Airport Name", "Origin ISO Country Code",
    "Origin Latitude", "Origin Longitude",
    "Via IATA", "Destination IATA", "Via Airport Name", "Destination Airport Name",
    "Via ISO Country Code", "Destination ISO Country Code",
    "Via Latitude", "Destination Latitude", "Via Longitude", "Destination Longitude",
    "Airline Code(s)", "Airline Name(s)", "Aircraft(s)", "Width(s)",
    "Departure DT", "Arrival DT", "Origin Country", "Destination Country",
    "Duration DT", "duration",
    "Departure Time (local)", "Arrival Time (local)", "Flight Num", "Airline IATA",
    "Arrival Time Hour", "Origin Closed", "Destination Closed", "Country Alert Updated",
    "Alert Date", "Alert Time", "Message", "Mode", "Current Capacity Status",
    "Current Capacity Status Ind", "Passenger Flight Capacity % Change",
    "Passenger Flight Capacity % Change Num", "Freighter Capacity % Change",
    "Freighter Capacity % Change Num", "Dummy Column 4", "Dummy Column 5", "Dummy Column 6",
    "Updated",
]


def snake_case(display_name: str) -> str:
    """Stored column name of a display name.

    Lower case, ``(s)`` becomes ``s``, ``%`` becomes ``pct`` and any other run
    of symbols becomes one underscore (none at the ends).
    """
    name = display_name.lower().replace("(s)", "s").replace("%", "pct")
    return re.sub(r"[^a-z0-9]+", "_", name).strip("_")


PUBLISHED_COLUMNS = [snake_case(n) for n in PUBLISHED_DISPLAY_NAMES]

# Published columns that always hold null: placeholders kept for layout.
PLACEHOLDER_COLUMNS = PUBLISHED_COLUMNS[28:49]

# Published columns typed as numbers in a database.
PUBLISHED_INTEGER_COLUMNS = ["num_stops"]
PUBLISHED_FLOAT_COLUMNS = [
    "origin_latitude", "origin_longitude", "via_latitude", "destination_latitude",
    "via_longitude", "destination_longitude", "duration_dt", "duration",
]

PUBLISHED_SCHEMA = StructType(_strings(*PUBLISHED_COLUMNS))
TABLE_SCHEMAS["published_routes"] = PUBLISHED_SCHEMA
