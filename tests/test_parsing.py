"""Malformed feed frames and raw documents."""

import datetime as dt
import json

import pytest

from pagepulse.functions.json import is_json_text
from pagepulse.functions.time import parse_event_time
from pagepulse.operators.frames import keep_message_frames, land_feed_frames
from pagepulse.operators.normalize import normalize_events
from pagepulse.operators.validate import split_invalid, validate_events
from pagepulse.schemas import EVENT_SCHEMA

# A page-creation document made up for the test; the cases below corrupt it
# on purpose.
SAMPLE = {
    "meta": {"dt": "2024-01-01T06:00:00Z", "domain": "a", "request_id": "r1"},
    "performer": {"user_text": "ann", "user_id": 1, "user_is_bot": False},
    "page_id": 10,
    "page_title": "P1",
}


def variant(**changes):
    doc = json.loads(json.dumps(SAMPLE))
    for path, value in changes.items():
        parts = path.split("__")
        target = doc
        for p in parts[:-1]:
            target = target[p]
        if value is KeyError:
            del target[parts[-1]]
        else:
            target[parts[-1]] = value
    return json.dumps(doc)


def strict_json(text):
    """Python's own reading of RFC 8259, rejecting NaN and Infinity."""
    def reject(name):
        raise ValueError(name)

    try:
        json.loads(text, parse_constant=reject)
        return True
    except ValueError:
        return False


# Well-formed and deliberately malformed JSON texts, made up for the test.
JSON_CASES = [
    '{"a":1}', '{"a":1} xyz', "{'a':1}", "{a:1}", "NaN", "[NaN]", "01", "[1,]", '{"a":1,}',
    '"ok"', "true", "null", " 42 ", "", "   ", "1, 2", "1],[2", "{oops", '"\\x"', "-0", "1e5",
    "1.", ".5", "+1", "Infinity", '{"a":[1,2,{"b":null}]}', "[]", "{}", "// c\n1", '"é"',
    '{"a":1}\n', '\n{"a":1}', '"tab\there"', variant()[:-5],
]


def test_json_check_agrees_with_python(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(JSON_CASES)], "i int, s string")
    got = {r.i: r.ok for r in df.select("i", is_json_text("s").alias("ok")).collect()}
    for i, s in enumerate(JSON_CASES):
        assert got[i] == strict_json(s), s


TIME_CASES = [
    ("2025-02-01T00:22:09Z", dt.datetime(2025, 2, 1, 0, 22, 9)),
    ("2025-02-01T00:22:09.5Z", dt.datetime(2025, 2, 1, 0, 22, 9, 500000)),
    ("2025-02-01T00:22:09.123456789Z", dt.datetime(2025, 2, 1, 0, 22, 9, 123456)),
    ("2025-02-01T00:22:09+02:00", dt.datetime(2025, 1, 31, 22, 22, 9)),
    ("2025-02-01T00:22:09-05:30", dt.datetime(2025, 2, 1, 5, 52, 9)),
    ("2024-02-29T12:00:00Z", dt.datetime(2024, 2, 29, 12)),
    ("2025-02-30T00:00:00Z", None),
    ("2025-02-01T24:00:00Z", None),
    ("2025-2-1T00:22:09Z", None),
    ("2025-02-01 00:22:09Z", None),
    ("2025-02-01T00:22:09", None),
    ("2025-02-01T00:22:09+0200", None),
    ("2025-02-01t00:22:09z", None),
    ("nope", None),
    ("", None),
    ("01/02/2025 10:00", None),
    (" 2025-02-01T00:22:09Z", None),
]


def test_event_time_parsing(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TIME_CASES)], "i int, s string")
    got = {r.i: r.ts for r in df.select("i", parse_event_time("s").alias("ts")).collect()}
    for i, (text, expected) in enumerate(TIME_CASES):
        assert got[i] == expected, text


# (case, document text, expected: None when rejected, else (user_id, event_time hour))
DOCUMENT_CASES = [
    ("sample", variant(), (1, 6)),
    ("empty body", "", None),
    ("truncated", "{oops", None),
    ("empty object", "{}", None),
    ("number", "42", None),
    ("array", "[1]", None),
    ("missing user id", variant(performer__user_id=KeyError), (0, 6)),
    ("user id as text", variant(performer__user_id="7"), (0, 6)),
    ("missing domain", variant(meta__domain=KeyError), None),
    ("missing title", variant(page_title=KeyError), None),
    ("null title", variant(page_title=None), None),
    ("bot flag as text", variant(performer__user_is_bot="false"), None),
    ("domain as number", variant(meta__domain=42), None),
    ("title as list", variant(page_title=["P1"]), None),
    ("bad time", variant(meta__dt="nope"), None),
    ("offset time", variant(meta__dt="2024-01-01T09:00:00+02:00"), (1, 7)),
    ("large page id", variant(page_id=3000000000), (1, 6)),
    ("extra fields", variant(meta__request_id=KeyError, extra=1), (1, 6)),
    ("trailing text", variant() + " xyz", None),
    ("single quotes", variant().replace('"', "'"), None),
]


@pytest.mark.parametrize("case,text,expected", DOCUMENT_CASES, ids=[c[0] for c in DOCUMENT_CASES])
def test_normalize_and_validate(spark, case, text, expected):
    raw = spark.createDataFrame([(1, text)], "seq long, value string")
    events = normalize_events(raw)
    assert events.count() == 1
    valid, rejected = split_invalid(events)
    if expected is None:
        assert valid.count() == 0
        assert rejected.first().missing_fields
    else:
        row = valid.first()
        assert (row.user_id, row.event_time.hour) == expected
        if case == "large page id":
            assert row.page_id == 3000000000


def test_frames_filter(spark):
    frames = spark.createDataFrame(
        [
            (1, "message", variant()),
            (2, "error", variant()),
            (3, None, variant()),
            (4, "Message", variant()),
            (5, "message", "{oops"),
            (6, "message", ""),
            (7, "message", "[1]"),
            (8, "message", variant(meta__request_id=KeyError)),
            (9, "message", variant()),
        ],
        "seq long, event string, data string",
    )
    assert sorted(r.seq for r in keep_message_frames(frames).collect()) == [1, 5, 6, 7, 8, 9]
    landed = land_feed_frames(frames).collect()
    assert sorted(r.seq for r in landed) == [1, 7, 8, 9]
    assert {r.seq: r.value for r in landed}[1] == variant()


def test_missing_fields_in_declared_order(spark):
    rows = [(1, None, "a", None, 5, True, None, "t"), (2, None, None, None, 0, None, None, None)]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = {r.seq: (r.missing_fields, r.is_valid) for r in validate_events(df).collect()}
    assert got[1] == (["event_time", "user_name", "page_id"], False)
    assert got[2] == (["event_time", "domain", "user_name", "user_is_bot", "page_id", "page_title"], False)


def test_empty_strings_are_present(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "", " ", 0, False, 1, "")], EVENT_SCHEMA)
    assert validate_events(df).first().is_valid


def test_repeated_keys_with_the_recommended_setting(spark):
    # Objects made up for the test: repeated keys are well-formed JSON.
    texts = ['{"a":1,"a":2}', '{"a":{"b":1,"b":2}}', '{"a":1} x']
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    try:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        assert [r.ok for r in df.select(is_json_text("t").alias("ok")).collect()] == [True, True, False]
    finally:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", before)
