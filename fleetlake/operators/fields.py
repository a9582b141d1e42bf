"""Fields and value types that ping messages really carry."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake import schemas

# A JSON string up to its closing quote, and a number on its own with its last digit as a group.
_STRING = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1F]*+)*+'
_NUMBER = r"(?<![\w.+])(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?<=(\d))(?![\w.+-])"

_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array"}
_SCHEMA_TYPES = {T.StringType(): "string", T.DoubleType(): "number"}


def message_shapes(bronze: DataFrame, body: str = "json_body") -> DataFrame:
    """``(shape, n, first_seen, last_seen)``: messages counted by their text without its values.

    Strings are emptied unless a colon makes them names, and numbers keep only their
    last digit. Millions of messages leave few shapes, each valid JSON if they are.
    """
    shape = F.regexp_replace(F.col(body), f'({_STRING}"\\s*+:)|{_STRING}(")|{_NUMBER}', "$1$2$2$3")
    return bronze.groupBy(shape.alias("shape")).agg(
        F.count(F.lit(1)).alias("n"), F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen")
    )


def _fields(shape: str | None) -> list[dict[str, str]]:
    """Names and value types of a shape that is a single JSON object, each pair once."""
    try:
        found = json.loads(shape or "", object_pairs_hook=tuple)
    except ValueError:
        return []
    pairs = {(name, _TYPES.get(type(value), "object")) for name, value in found} if isinstance(found, tuple) else ()
    return [{"field_name": name, "json_type": kind} for name, kind in pairs]


def payload_fields(bronze: DataFrame, body: str = "json_body") -> DataFrame:
    """Messages per top-level field name and value type, when they came, and whether the payload schema has the field so.

    Bodies that are not a single JSON object are left out. Only the different shapes
    of messages are parsed outside the JVM.
    """

    def parse(shapes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """Fields of each shape."""
        for batch in shapes:
            yield batch.map(_fields)

    fields = F.pandas_udf(parse, "array<struct<field_name string, json_type string>>")("shape")
    carried = message_shapes(bronze, body).select("n", "first_seen", "last_seen", F.inline(fields))
    known = [F.struct(F.lit(field.name), F.lit(_SCHEMA_TYPES[field.dataType])) for field in schemas.PAYLOAD.fields]
    return carried.groupBy("field_name", "json_type").agg(
        F.sum("n").alias("message_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ).withColumn("fits_schema", F.struct("field_name", "json_type").isin(known))
