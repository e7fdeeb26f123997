"""Raw article JSON lines: validation against the fixed schema, parsing, drift and inference.

A line is *valid* when it is exactly one JSON object and every field the article schema
names holds JSON null or a value of that field's type at every depth (integer for
bigint, any number for double, string for string, object for struct, array for array).
Unknown fields are ignored and missing fields read as NULL.  Anything else is quarantined
with a reason: ``malformed`` (not exactly one complete JSON object) or ``type_mismatch``.

Strict validation needs a parser that rejects trailing text after the object, which the
JVM's lenient JSON readers accept, so the check runs in Arrow batches through
``mapInPandas``; the typed record is then parsed in the JVM with ``from_json``.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressline.schemas import ARTICLE_SCHEMA

# The validator runs in Python workers; shipping this module's functions by value means
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALID = "valid"
MALFORMED = "malformed"
TYPE_MISMATCH = "type_mismatch"
UNKNOWN = "unknown"
MISTYPED = "mistyped"

CLASSIFIED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField(
            "drift",
            T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("kind", T.StringType())])),
        ),
    ]
)

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _parse_object(line):
    """The line's JSON object, or None when it is not exactly one complete JSON object."""
    if line is None:
        return None
    try:
        value = json.loads(line, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _unknown(value, path: str, found: set) -> None:
    found.add((path, UNKNOWN))
    if isinstance(value, dict):
        for k, v in value.items():
            _unknown(v, f"{path}.{k}", found)
    elif isinstance(value, list):
        for e in value:
            if isinstance(e, (dict, list)):
                _unknown_children(e, path, found)


def _unknown_children(value, path: str, found: set) -> None:
    if isinstance(value, dict):
        for k, v in value.items():
            _unknown(v, f"{path}.{k}", found)
    elif isinstance(value, list):
        for e in value:
            _unknown_children(e, path, found)


def _matches(value, dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StringType):
        return isinstance(value, str)
    if isinstance(dtype, T.LongType):
        return isinstance(value, int) and not isinstance(value, bool) and _LONG_MIN <= value <= _LONG_MAX
    if isinstance(dtype, T.DoubleType):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if isinstance(dtype, T.StructType):
        return isinstance(value, dict)
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list)
    if isinstance(dtype, T.BooleanType):
        return isinstance(value, bool)
    return True


def _visit(value, dtype: T.DataType, path: str, found: set) -> None:
    """Record every drift (unknown or mistyped field) below ``value`` of type ``dtype``."""
    if value is None:
        return
    if not _matches(value, dtype):
        found.add((path, MISTYPED))
        _visit_below(value, dtype, path, found)
        return
    if isinstance(dtype, T.StructType):
        fields = {f.name: f.dataType for f in dtype.fields}
        for k, v in value.items():
            p = f"{path}.{k}" if path else k
            if k in fields:
                _visit(v, fields[k], p, found)
            else:
                _unknown(v, p, found)
    elif isinstance(dtype, T.ArrayType):
        for e in value:
            _visit(e, dtype.elementType, path, found)


def _visit_below(value, dtype: T.DataType, path: str, found: set) -> None:
    """Go on below a mistyped value: its fields may still be in the schema, or unknown to it."""
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    if isinstance(value, list):
        for e in value:
            _visit_below(e, dtype, path, found)
    elif isinstance(value, dict):
        if isinstance(dtype, T.StructType):
            _visit(value, dtype, path, found)
        else:
            _unknown_children(value, path, found)


def check_line(line, schema: T.StructType = ARTICLE_SCHEMA) -> tuple[str, list[tuple[str, str]]]:
    """``(status, drift)`` of one raw line; drift lists (path, kind) pairs, each once."""
    obj = _parse_object(line)
    if obj is None:
        return MALFORMED, []
    found: set = set()
    _visit(obj, schema, "", found)
    status = TYPE_MISMATCH if any(kind == MISTYPED for _, kind in found) else VALID
    return status, sorted(found)


def _classify_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        checked = [check_line(x) for x in pdf["line"]]
        yield pd.DataFrame(
            {
                "source_file": pdf["source_file"],
                "line_no": pdf["line_no"],
                "line": pdf["line"],
                "status": [s for s, _ in checked],
                "drift": [[{"path": p, "kind": k} for p, k in d] for _, d in checked],
            }
        )


def classify_lines(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, line, status, drift`` for every raw line."""
    return lines.select("source_file", "line_no", "line").mapInPandas(_classify_batches, CLASSIFIED_SCHEMA)


def parse_records(classified: DataFrame, schema: T.StructType = ARTICLE_SCHEMA) -> DataFrame:
    """Valid lines as ``source_file, line_no`` plus the typed nested article fields."""
    rec = F.from_json(F.col("line"), schema)
    return (
        classified.where(F.col("status") == VALID)
        .select("source_file", "line_no", rec.alias("rec"))
        .select("source_file", "line_no", *[F.col(f"rec.{f.name}").alias(f.name) for f in schema.fields])
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Invalid lines with their reason."""
    return classified.where(F.col("status") != VALID).select(
        "source_file", "line_no", "line", F.col("status").alias("reason")
    )


def drift_report(classified: DataFrame) -> DataFrame:
    """Lines per (path, kind) of drift, over lines that are JSON objects."""
    return (
        classified.where(F.col("status") != MALFORMED)
        .select(F.explode("drift").alias("d"))
        .groupBy(F.col("d.path").alias("path"), F.col("d.kind").alias("kind"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


# Steps of a field's place: a list holds field names, and ``None`` for the elements of an array.
def _kinds_below(value, place: tuple, found: set) -> None:
    if isinstance(value, dict):
        found.add((place, "struct"))
        for k, v in value.items():
            _kinds_below(v, (*place, k), found)
    elif isinstance(value, list):
        found.add((place, "array"))
        for e in value:
            _kinds_below(e, (*place, None), found)
    else:
        names = {bool: "boolean", int: "bigint", float: "double", str: "string", type(None): "void"}
        found.add((place, names[type(value)]))


def _kind_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: set = set()
    for pdf in batches:
        for line in pdf["line"]:
            obj = _parse_object(line)
            if obj is None:
                found.add(((), MALFORMED))
            else:
                _kinds_below(obj, (), found)
    yield pd.DataFrame([(json.dumps(place), kind) for place, kind in found], columns=["place", "kind"])


def field_kinds(lines: DataFrame) -> DataFrame:
    """Distinct (place, kind): the kinds of JSON value that the lines hold at each field.

    ``place`` is a JSON list of field names, with null for the elements of an array.  A line that is
    not an object gives the kind ``malformed`` at the empty place.
    """
    return lines.select("line").mapInPandas(_kind_batches, "place string, kind string").distinct()


def merged_type(kinds: set[tuple[tuple, str]]) -> T.DataType:
    """The type that fits all kinds of value seen at a place and below it, fields sorted by name.

    bigint with double is double; other conflicts, and places without a value, are string.
    """
    here = {kind for place, kind in kinds if not place} - {"void"}
    below: dict = {}
    for place, kind in kinds:
        if place:
            below.setdefault(place[0], set()).add((place[1:], kind))
    if here == {"struct"} or not here and below:
        names = sorted(name for name in below if name is not None)
        return T.StructType([T.StructField(name, merged_type(below[name])) for name in names])
    if here == {"array"}:
        return T.ArrayType(merged_type(below.get(None, set())))
    if here and here <= {"bigint", "double"}:
        return T.DoubleType() if "double" in here else T.LongType()
    return T.BooleanType() if here == {"boolean"} else T.StringType()


def schema_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """``(path, simple type)`` for every field at every depth; array elements keep the array's path."""
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        path = f"{prefix}.{f.name}" if prefix else f.name
        out.append((path, f.dataType.simpleString()))
        inner = f.dataType
        while isinstance(inner, T.ArrayType):
            inner = inner.elementType
        if isinstance(inner, T.StructType):
            out.extend(schema_paths(inner, path))
    return out
