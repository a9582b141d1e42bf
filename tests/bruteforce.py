"""Row-by-row Python versions of the silver rules, to check the Spark jobs.

They follow the written rules directly (Python's json module, a regular
expression and datetime), with no Spark, and are only for small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
NAN_TEXT = {"NaN", "+NaN", "-NaN"}
UTC = dt.timezone.utc


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value) if isinstance(value, float) else str(value)
    return json.dumps(value, separators=(",", ":"))


def _number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and value in NAN_TEXT:
        return math.nan
    return None


def parse_object(body):
    """The body as a dict, or None when it is null or not one JSON object."""
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def signal_time(text):
    if not isinstance(text, str) or not TIME_RE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None


def parse(body):
    """(line, vehicle, brigade, lat, lon, signal time) of one body, or None if malformed."""
    obj = parse_object(body)
    if obj is None:
        return None
    return (
        _text(obj.get("Lines")),
        _text(obj.get("VehicleNumber")),
        _text(obj.get("Brigade")),
        _number(obj.get("Lat")),
        _number(obj.get("Lon")),
        signal_time(obj.get("Time")) if isinstance(obj.get("Time"), str) else None,
    )


def _sort_key(value):
    """Ascending, nulls last, NaN above every number."""
    if value is None:
        return (2, 0)
    if isinstance(value, float) and math.isnan(value):
        return (1, 0)
    if isinstance(value, str):
        return (0, value.encode("utf-8"))
    return (0, value)


def classify(rows, as_of: dt.datetime, max_age_days: int = 3):
    """Reason per bronze row (json_body, event_timestamp, ingestion_time), and silver.

    Returns (reasons, silver) where silver maps each key to its surviving row.
    """
    midnight = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=UTC)
    lower = midnight - dt.timedelta(days=max_age_days)
    reasons = [None] * len(rows)
    candidates = {}
    for i, (body, event_ts, ingested) in enumerate(rows):
        parsed = parse(body)
        if parsed is None:
            reasons[i] = "malformed"
            continue
        line, vehicle, brigade, lat, lon, ts = parsed
        if lat is None or lon is None:
            reasons[i] = "no_position"
        elif ts is None:
            reasons[i] = "bad_time"
        elif ts < lower:
            reasons[i] = "stale"
        elif ts > as_of:
            reasons[i] = "future"
        else:
            # Ties past the survivor order go to the earliest broker time, then the body text.
            order = tuple(_sort_key(v) for v in (ingested, lat, lon, line, brigade, event_ts, body))
            row = (line, vehicle, brigade, lat, lon, ts, ingested)
            best = candidates.get((vehicle, ts))
            if best is None or order < best[0]:
                candidates[(vehicle, ts)] = (order, i, row)
    kept = {entry[1] for entry in candidates.values()}
    for i in range(len(rows)):
        if reasons[i] is None:
            reasons[i] = "kept" if i in kept else "duplicate"
    silver = {key: entry[2] for key, entry in candidates.items()}
    return reasons, silver
