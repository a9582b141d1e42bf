"""Landed feed answers: splitting and the one-batch run to silver, checked
against row-by-row Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import bruteforce
from conftest import normalized_rows
from fleetlake.plans import ingest

AS_OF = dt.datetime(2025, 11, 21, 6, 0, 0, tzinfo=dt.timezone.utc)


def _elements(body):
    """The result array of a body, or [] when the body has none."""
    obj = bruteforce.parse_object(body)
    if obj is None or not isinstance(obj.get("result"), list):
        return []
    return obj["result"]


def _canonical(text):
    if text == "":
        return ("empty",)
    try:
        return ("json", json.dumps(json.loads(text), sort_keys=True))
    except ValueError:
        return ("text", text)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def polls_case(request, spark, data_dir):
    tables_dir = f"{data_dir}/{request.param}"
    polls = spark.read.parquet(f"{tables_dir}/feed_polls.parquet").collect()
    return tables_dir, polls


def test_split_matches_python(spark, polls_case):
    tables_dir, polls = polls_case
    expected = []
    for poll in polls:
        for i, element in enumerate(_elements(poll.body)):
            text = "" if element is None else json.dumps(element)
            expected.append((poll.poll_id, i, _canonical(text)))
    got = [(r.poll_id, r.element_index, _canonical(r.element)) for r in ingest.split_responses(spark, tables_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_polls_to_silver_matches_python(spark, polls_case):
    tables_dir, polls = polls_case
    got = ingest.polls_to_silver(spark, tables_dir).collect()
    stamp = got[0].ingestion_time.replace(tzinfo=dt.timezone.utc) if got else None
    bodies = []
    for poll in polls:
        if 200 <= poll.http_status <= 299:
            bodies.extend("" if e is None else json.dumps(e) for e in _elements(poll.body))
    _, silver = bruteforce.classify([(b, stamp, stamp) for b in bodies], AS_OF)
    got_rows = [
        (r.line_number, r.vehicle_id, r.brigade, r.latitude, r.longitude, r.signal_timestamp.replace(tzinfo=dt.timezone.utc), stamp)
        for r in got
    ]
    assert normalized_rows(got_rows) == normalized_rows(list(silver.values()))
    assert len({r.ingestion_time for r in got}) <= 1


def test_feed_health_matches_python(spark, polls_case):
    tables_dir, polls = polls_case
    expected = {}
    previous = {}
    for poll in sorted(polls, key=lambda p: (p.vehicle_type, p.polled_at)):
        ts = poll.polled_at.astimezone(dt.timezone.utc) if poll.polled_at.tzinfo else poll.polled_at
        key = (ts.date(), ts.hour, poll.vehicle_type)
        row = expected.setdefault(key, {"polls": 0, "rows": 0, "empty": 0, "unparseable": 0, "error": 0, "repeated": 0, "pings": 0})
        row["polls"] += 1
        ok = 200 <= poll.http_status <= 299
        obj = bruteforce.parse_object(poll.body) if ok else None
        result = obj.get("result") if obj is not None else None
        if not ok:
            row["error"] += 1
        elif not isinstance(result, list):
            row["unparseable"] += 1
        elif not result:
            row["empty"] += 1
        else:
            row["rows"] += 1
        if ok and isinstance(result, list):
            row["pings"] += len(result)
        body = poll.body if ok else None
        if body is not None and previous.get(poll.vehicle_type) == body:
            row["repeated"] += 1
        previous[poll.vehicle_type] = body
    got = {
        (r.date, r.hour_of_day, r.vehicle_type): {
            "polls": r.polls, "rows": r.rows_polls, "empty": r.empty_polls, "unparseable": r.unparseable_polls,
            "error": r.error_polls, "repeated": r.repeated_snapshots, "pings": r.pings,
        }
        for r in ingest.feed_health(spark, tables_dir).collect()
    }
    assert got == expected


def test_repeat_detection_crosses_days_without_polls(spark):
    from fleetlake.operators import feed

    # Made-up polls of one feed: the same body before and after a day without polls.
    body = '{"result": [{"Lines": "1"}]}'
    polls = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 11, 17, 23, 0, tzinfo=dt.timezone.utc), 1, 200, body),
            (2, dt.datetime(2025, 11, 19, 1, 0, tzinfo=dt.timezone.utc), 1, 200, body),
            (3, dt.datetime(2025, 11, 19, 1, 1, tzinfo=dt.timezone.utc), 1, 503, None),
            (4, dt.datetime(2025, 11, 19, 1, 2, tzinfo=dt.timezone.utc), 1, 200, body),
        ],
        "poll_id bigint, polled_at timestamp, vehicle_type int, http_status int, body string",
    )
    flagged = {r.polled_at.minute + 60 * r.polled_at.hour: r.repeated for r in feed.with_repeats(feed.poll_outcomes(polls)).collect()}
    assert flagged == {23 * 60: False, 60: True, 61: False, 62: False}


def test_published_messages_match_python(spark, polls_case):
    import collections
    import tempfile

    from fleetlake.plans import streams

    tables_dir, polls = polls_case
    expected = collections.Counter()
    for poll in polls:
        if 200 <= poll.http_status <= 299:
            for element in _elements(poll.body):
                expected[_canonical("" if element is None else json.dumps(element))] += 1
    published = streams.responses_to_topic(spark, tables_dir, out_dir=tempfile.mkdtemp(prefix="run-")).collect()
    assert collections.Counter(_canonical(r.value) for r in published) == expected
