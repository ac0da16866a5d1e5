"""XML documents as element rows.

The only Python in the ingest path: each task parses the documents of its
partition with the standard-library parser and emits one row per element in
document (pre-order) order.  Everything after that -- solution numbering,
carrying flights and legs forward, validation, dimensions -- is Spark
windows, joins and aggregates over these rows.
"""

from __future__ import annotations

import collections
import itertools
import sys
import xml.etree.ElementTree as ET
from xml.parsers import expat
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

# The functions below run in Python workers.  They are shipped by value with
# each task, so executors need only pandas and the standard library, not
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Element rows: position in pre-order from 1, position of the element's last
# descendant (so "inside" is a range test), depth (root is 0), name without
# namespace and every attribute as written after entity decoding.
ELEMENT_SCHEMA = (
    "response_id long, pos int, end_pos int, depth int, tag string, "
    "attrs map<string,string>"
)


def _local_name(tag: str) -> str:
    return tag.rsplit("}", 1)[-1] if tag.startswith("{") else tag


def _document_rows(body: str | None) -> dict[str, list] | None:
    """Column lists of one document's elements in pre-order, or None when the
    body is not one well-formed document.  One pass of start and end events."""
    if body is None:
        return None
    rows: dict[str, list] = {k: [] for k in ("pos", "end_pos", "depth", "tag", "keys", "values",
                                             "counts")}
    parser = ET.XMLPullParser(("start", "end"))
    open_rows: list[int] = []
    try:
        parser.feed(body)
        parser.close()
        for event, node in parser.read_events():
            if event == "start":
                open_rows.append(len(rows["pos"]))
                rows["pos"].append(len(rows["pos"]) + 1)
                rows["end_pos"].append(0)
                rows["depth"].append(len(open_rows) - 1)
                rows["tag"].append(_local_name(node.tag))
                rows["keys"].extend(node.attrib.keys())
                rows["values"].extend(node.attrib.values())
                rows["counts"].append(len(node.attrib))
            else:
                rows["end_pos"][open_rows.pop()] = len(rows["pos"])
    except (ET.ParseError, ValueError):
        return None
    return rows


_ELEMENT_ARROW = pa.schema([
    ("response_id", pa.int64()), ("pos", pa.int32()), ("end_pos", pa.int32()),
    ("depth", pa.int32()), ("tag", pa.string()), ("attrs", pa.map_(pa.string(), pa.string())),
])


# Element rows sent on at once; a single larger document is sent whole.
ROWS_AT_ONCE = 50_000


def _element_batch(out: dict[str, list]) -> pa.RecordBatch:
    offsets = pa.array([0, *itertools.accumulate(out["counts"])], pa.int32())
    attrs = pa.MapArray.from_arrays(offsets, pa.array(out["keys"], pa.string()),
                                    pa.array(out["values"], pa.string()))
    return pa.RecordBatch.from_arrays(
        [*[pa.array(out[f.name], f.type) for f in _ELEMENT_ARROW if f.name != "attrs"], attrs],
        schema=_ELEMENT_ARROW)


def _element_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: dict[str, list] = collections.defaultdict(list)
    parsed = set()
    for batch in batches:
        for response_id, body in zip(batch.column("response_id").to_pylist(), batch.column("body")):
            if response_id is not None and response_id in parsed:
                continue
            parsed.add(response_id)
            rows = _document_rows(body.as_py())
            if rows is None:
                continue
            out["response_id"].extend([response_id] * len(rows["pos"]))
            for key, values in rows.items():
                out[key].extend(values)
            if len(out["pos"]) >= ROWS_AT_ONCE:
                yield _element_batch(out)
                out.clear()
    if out["pos"]:
        yield _element_batch(out)


def xml_elements(responses: DataFrame) -> DataFrame:
    """One row per element of every well-formed ``body``; malformed bodies give none.

    ``responses`` needs ``response_id`` and ``body``.  Each document is parsed
    where it is read, so no body is shuffled.  Rows equal in ``response_id`` are copies: a task
    parses one of them, and copies in several tasks give equal rows, which users of the rows
    drop by response and position.  Rows are sent on in batches of bounded size.
    """
    return responses.select("response_id", "body").mapInArrow(_element_batches, ELEMENT_SCHEMA)


def is_well_formed(body: str | None) -> bool:
    """True when ``body`` is one well-formed document with declared name prefixes, so
    that it gives element rows; parsed without a tree."""
    if body is None:
        return False
    parser = expat.ParserCreate(namespace_separator="}")
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return False
    return True


@pandas_udf(BooleanType())
def _well_formed(bodies: pd.Series) -> pd.Series:
    return bodies.map(is_well_formed).astype(bool)


def well_formed(body: Column | str) -> Column:
    """True when the text parses as one well-formed XML document."""
    return _well_formed(F.col(body) if isinstance(body, str) else body)
