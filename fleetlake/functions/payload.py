"""Column expressions that decode and parse ping payloads.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake import schemas
from fleetlake.functions.timebuckets import from_zone

# from_json keeps the fields it could convert when another field has the wrong
# type (partial results), which gives "null for that field only".
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Binary message value to text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_object(text: Column | str, schema: T.StructType) -> Column:
    """A text that is exactly one JSON object as a struct; null for any other text.

    The parser stops at the end of the first value it reads. So the text is
    parsed as the first element of an array that a null ends: both are found
    only if nothing else stands before, between or after them. A text with a ``]``
    could close that array itself; then it would do so without the null as well, so
    in an array of its own it must be the only element.
    """
    text = _col(text)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(", null]")), T.ArrayType(schema), _PARSE_OPTIONS)
    numbers = F.regexp_replace(text, "[+-]?(?:NaN|Infinity|INF)", "0")
    alone = F.json_array_length(F.concat(F.lit("["), numbers, F.lit("]"))) == 1
    whole = ~text.contains("]") | F.coalesce(alone, F.lit(False))
    # The lambda's variable holds the parsed array, so that the text is parsed once.
    return F.transform(F.array(elements), lambda found: F.when((F.size(found) == 2) & whole, found[0]))[0]


def parse_payload(body: Column | str) -> Column:
    """Parse a ping report with the fixed payload schema, never failing.

    Text fields take a bare number as its text; a number field given any other
    JSON type (a quoted number included) is null for that field only; ``NaN``,
    bare or quoted, is the number NaN; names are case-sensitive and unknown
    fields are ignored. A null body or one that is not a single JSON object
    gives null, and so null for all of its fields.
    """
    return parse_object(body, schemas.PAYLOAD)


def _finite(number: Column) -> Column:
    """``number``, or null where it is infinite: the parser reads the text "Infinity" as a number."""
    return F.when(F.abs(number) != float("inf"), number)


def signal_time(time_text: Column | str, feed_tz: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp, or null when it does not match.

    Parsing is strict: unpadded fields, a ``T`` separator, fractions, impossible
    dates and surrounding spaces all give null. The text is read as wall-clock
    time in ``feed_tz``; the result does not depend on the session time zone.
    """
    as_utc = F.try_to_timestamp(
        F.concat(_col(time_text), F.lit("Z")), F.lit(schemas.SIGNAL_TIME_FORMAT + "X")
    )
    return from_zone(as_utc, feed_tz)


def flatten_payload(parsed: Column | str, feed_tz: str = "UTC") -> list[Column]:
    """Silver's ping columns from a parsed payload struct, in silver order."""
    p = _col(parsed)
    return [
        p.getField("Lines").alias("line_number"),
        p.getField("VehicleNumber").alias("vehicle_id"),
        p.getField("Brigade").alias("brigade"),
        _finite(p.getField("Lat")).alias("latitude"),
        _finite(p.getField("Lon")).alias("longitude"),
        signal_time(p.getField("Time"), feed_tz).alias("signal_timestamp"),
    ]
