"""Filtered search and paging over the published itineraries.

Filters become ``Column`` equality predicates on literals, never SQL text,
so a value such as ``Côte d'Ivoire`` or ``x' OR '1'='1`` matches literally,
and the predicates reach the Parquet scan.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.operators.published import (
    SEARCH_COLUMNS,
    page_of,
    rows_to_json,
    search_columns,
)
from skyroute.schemas import PUBLISHED_COLUMNS, PUBLISHED_DISPLAY_NAMES

# Filter keys that name a country rather than an airport.
COUNTRY_ALIASES = {"origin": "origin_country", "destination": "destination_country"}


def _underscored(name: str) -> str:
    return re.sub(r"[ ()\[\]]", "_", name.lower())


def _joined(name: str) -> str:
    """Lower case with blanks underscored and all else kept, as in ``airline_code(s)``."""
    return name.lower().replace(" ", "_")


def filter_columns() -> dict[str, str]:
    """Every accepted spelling of a filter key, mapped to its stored column."""
    accepted = dict(COUNTRY_ALIASES)
    for display, stored in zip(PUBLISHED_DISPLAY_NAMES, PUBLISHED_COLUMNS):
        for spelling in (display, stored, _underscored(display), _joined(display)):
            accepted.setdefault(spelling, stored)
    return accepted


def resolve_filters(filters: dict[str, str]) -> list[tuple[str, str]]:
    """Stored column and value of every filter; unknown keys are an error.

    Two spellings of one column stay two filters, and both must hold."""
    accepted = filter_columns()
    unknown = sorted(k for k in filters if k not in accepted)
    if unknown:
        raise ValueError(f"unknown filter keys: {', '.join(unknown)}")
    return [(accepted[k], v) for k, v in filters.items()]


def matching_rows(published: DataFrame, filters: dict[str, str]) -> DataFrame:
    """Published rows on which every filter holds, as exact text."""
    rows = published
    for column, value in resolve_filters(filters):
        rows = rows.filter(F.col(column) == F.lit(str(value)))
    return rows


def published_search(published: DataFrame, filters: dict[str, str], page: int = 1,
                     size: int = 100) -> DataFrame:
    """One ordered page of the ten search columns, with the page count.

    Rows order by the ten columns as text.  The page count needs the number
    of matches, a single aggregate brought to the driver.
    """
    matches = matching_rows(published, filters)
    total = matches.count()
    pages = math.ceil(total / size)
    ordered = search_columns(matches)
    order = [F.col(c).cast("string").asc_nulls_first() for c in SEARCH_COLUMNS]
    return (page_of(ordered, order, page, size)
            .select(*SEARCH_COLUMNS, F.lit(pages).cast("bigint").alias("total_pages")))


def search_after(published: DataFrame, filters: dict[str, str], last: dict[str, object],
                 given: int = 1, size: int = 100) -> DataFrame:
    """The next ``size`` rows of a search after the row ``last`` (its ten search columns).

    ``given`` says how many rows equal to ``last`` earlier pages held.  However
    deep the page, tasks keep only ``given + size`` rows each.
    """
    if given < 1 or size < 1:
        raise ValueError("given and size start at 1")
    rows = search_columns(matching_rows(published, filters))
    kinds = {f.name: f.dataType for f in rows.schema}
    key = F.struct(*[F.col(c).cast("string").alias(c) for c in SEARCH_COLUMNS])
    end = F.struct(*[F.lit(last[c]).cast(kinds[c]).cast("string").alias(c) for c in SEARCH_COLUMNS])
    order = [F.col(c).cast("string").asc_nulls_first() for c in SEARCH_COLUMNS]
    return (rows.filter(key >= end).orderBy(*order).offset(given).limit(size)
            .select(*SEARCH_COLUMNS))


def search_response(page_rows: DataFrame, page: int) -> str:
    """The JSON body a search endpoint answers with: the page's rows as
    objects of text values (null as empty text), the page and page count.
    A page holds at most one page size of rows, so it is built on the driver.
    """
    rows = [json.loads(r["json"]) for r in rows_to_json(page_rows.select(*SEARCH_COLUMNS))
            .collect()]
    pages = page_rows.select("total_pages").first()
    return json.dumps({"results": rows, "page": page,
                       "totalPages": pages["total_pages"] if pages else 0},
                      ensure_ascii=False)


def search_page(published: DataFrame, page: int = 1, size: int = 100) -> DataFrame:
    """A page of all published rows in a fixed order, with the page count.

    The order is departure_dt, flights, origin_iata, destination_iata, then
    every other column, so ties are only between identical rows.
    """
    lead = ["departure_dt", "flights", "origin_iata", "destination_iata"]
    order = [F.col(c).asc_nulls_first() for c in lead + [c for c in published.columns
                                                          if c not in lead]]
    pages = math.ceil(published.count() / size)
    return (page_of(published, order, page, size)
            .select(F.col("position").cast("bigint"), "flights", "departure_dt",
                    F.lit(pages).cast("bigint").alias("total_pages")))
