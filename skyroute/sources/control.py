"""The four control sheets: airport roles, countries, parameters, service types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.sources.tables import read_table

CONTROL_SHEETS = ["airport_roles", "country_codes", "search_parameters", "service_types"]


def read_control_sheets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Each sheet with every cell as text (``NA`` and ``None`` stay text)."""
    return {name: read_table(spark, data_dir, name) for name in CONTROL_SHEETS}


def sheets_long_form(sheets: dict[str, DataFrame]) -> DataFrame:
    """All sheets stacked as (sheet, row_pos, column_name, value), cells as stored."""
    parts = []
    for name, sheet in sheets.items():
        cells = [c for c in sheet.columns if c != "row_pos"]
        parts.append(
            sheet.unpivot("row_pos", cells, "column_name", "value")
            .select(F.lit(name).alias("sheet"), "row_pos", "column_name", "value")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
