"""Which keys and value types JSON feeds hold, whatever their schema is said to be."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.tables import read_table

#: Stand for numbers, whose notation tells their type and whose value doesn't matter.
_INTEGER, _NUMBER = object(), object()
_SPACE = " \t\r\n"


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


_decode = json.JSONDecoder(
    parse_int=lambda _: _INTEGER, parse_float=lambda _: _NUMBER, parse_constant=_refuse).decode


def _type_of(value) -> str:
    if value is _INTEGER:
        return "integer"
    if value is _NUMBER:
        return "number"
    if value is None:
        return "null"
    return {str: "string", bool: "boolean", list: "array", dict: "object"}[type(value)]


def field_types(text: str | None) -> set[tuple[str | None, str]]:
    """Path and type of every field of a JSON object, nested ones included; else a null path and what is wrong."""
    if text is None or not text.strip():
        return {(None, "empty")}
    try:
        whole = _decode(text.strip(_SPACE))
    except (ValueError, RecursionError):
        return {(None, "invalid")}
    if not isinstance(whole, dict):
        return {(None, "invalid")}
    found, open_objects = set(), [("", whole)]
    while open_objects:
        prefix, fields = open_objects.pop()
        for key, value in fields.items():
            kind = _type_of(value)
            found.add((prefix + key, kind))
            if kind == "object":
                open_objects.append((f"{prefix}{key}.", value))
    return found


def catalogue(feed: DataFrame) -> DataFrame:
    """``feed, path, type, cnt``: rows of ``feed (feed, value)`` with each path and type.

    Every task counts its own rows, so that only distinct fields are shuffled.
    """
    schema = "feed string, path string, type string, cnt long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for (feed, text), n in Counter(zip(*(c.to_pylist() for c in batch.columns))).items():
                for path, kind in field_types(text):
                    found[feed, path, kind] += n
            columns = [*zip(*found)] or [()] * 3
            # Half a surrogate pair, written as an escape, is no text of its own.
            paths = [p and p.encode("utf-8", "replace").decode() for p in columns[1]]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.string()) for c in (columns[0], paths, columns[2])), pa.array(found.values(), pa.int64())],
                ["feed", "path", "type", "cnt"])

    counts = feed.select("feed", "value").mapInArrow(count, schema)
    return counts.groupBy("feed", "path", "type").agg(F.sum("cnt").alias("cnt"))


def json_field_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and value types of the app records, of the messages that carry records, and of the events' properties."""
    named = lambda name, table, column: table.select(F.lit(name).alias("feed"), F.col(column).alias("value"))
    records = read_table(spark, data_dir, "messages").where("topic = 'records'")
    return catalogue(
        named("app_json", read_table(spark, data_dir, "app_json"), "value")
        .unionByName(named("records", records, "value"))
        .unionByName(named("events", read_table(spark, data_dir, "events"), "props")))
