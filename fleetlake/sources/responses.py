"""Landed responses of the vehicle-position HTTP feed.

A poller lands each answer of the feed as one row (``feed_polls``): its id,
time, status and raw body ``{"result": [ping, ...]}``. These functions read
the landed answers, in batch or as a stream, and split them into single ping
reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake import schemas
from fleetlake.functions.payload import parse_object
from fleetlake.sources.tables import DEFAULT_FORMAT, read_table, read_table_stream

# Only the top-level result array matters; its elements stay JSON text.
_ENVELOPE = T.StructType([T.StructField("result", T.ArrayType(T.StringType()))])


def read_responses(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    fmt: str = DEFAULT_FORMAT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed poll responses as a snapshot or as an incremental stream."""
    if streaming:
        return read_table_stream(spark, path, schemas.FEED_POLLS, fmt, max_files_per_trigger)
    return read_table(spark, path, fmt)


def successful(status: Column | str = "http_status") -> Column:
    """Predicate: the feed answered with a 2xx status."""
    s = F.col(status) if isinstance(status, str) else status
    return s.between(200, 299)


# Bare non-finite numbers (NaN, Infinity) are not standard JSON. The parser
# accepts them, but writing an element back to text would quote them and turn
# the number into a string. They are marked before the split and restored
# after it, so an element keeps them bare. The marker is a string starting
# with an escaped NUL character, which no payload text contains.
_BARE_NON_FINITE = r"([:\[,]\s*)(NaN|-?Infinity)(?=\s*[,}\]])"
_MARKED_NON_FINITE = r'"\\u0000(NaN|-?Infinity)"'


def _mark_non_finite(body: Column) -> Column:
    return F.when(
        body.rlike("NaN|Infinity"), F.regexp_replace(body, _BARE_NON_FINITE, '$1"\\\\u0000$2"')
    ).otherwise(body)


def _restore_non_finite(element: Column) -> Column:
    return F.when(
        element.contains("\\u0000"), F.regexp_replace(element, _MARKED_NON_FINITE, "$1")
    ).otherwise(element)


def result_elements(body: Column | str) -> Column:
    """The body's top-level ``result`` array with elements as JSON text.

    Null when the body is null or not one JSON object, or when ``result`` is missing or
    is not an array, so such answers explode to no rows. Elements are
    re-serialised by the JSON parser (number format and spacing may change),
    keeping bare NaN and Infinity values bare.
    """
    b = F.col(body) if isinstance(body, str) else body
    marked = parse_object(_mark_non_finite(b), _ENVELOPE).getField("result")
    # A marker matched inside a string value always breaks the body's syntax;
    # such (rare) bodies, and bodies without a result array, are parsed as sent.
    plain = parse_object(b, _ENVELOPE).getField("result")
    return F.coalesce(F.transform(marked, _restore_non_finite), plain)


def split_responses(
    responses: DataFrame,
    body: str = "body",
    keep: list[str] | None = None,
    index_col: str | None = "element_index",
    element_col: str = "element",
) -> DataFrame:
    """One row per element of each response's ``result`` array.

    A null element becomes the empty string, so a malformed element survives
    as text for later validation. ``keep`` lists response columns to carry;
    ``index_col`` names the 0-based position (omit it with ``None``).
    Elements are re-serialised by the JSON parser: compare parsed values.
    """
    keep = keep or []
    carried = [F.col(c) for c in keep]
    if index_col:
        exploded = responses.select(*carried, F.posexplode(result_elements(body)).alias(index_col, "_element"))
        return exploded.select(*keep, index_col, F.coalesce("_element", F.lit("")).alias(element_col))
    exploded = responses.select(*carried, F.explode(result_elements(body)).alias("_element"))
    return exploded.select(*keep, F.coalesce("_element", F.lit("")).alias(element_col))


def split_successful(responses: DataFrame, body: str = "body", status: str = "http_status") -> DataFrame:
    """Ping reports of the 2xx answers, as a ``value`` column ready to publish."""
    return split_responses(
        responses.filter(successful(status)), body=body, index_col=None, element_col="value"
    )
