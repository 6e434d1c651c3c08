"""Event JSON encoding against Python's encoder, row by row."""

import datetime as dt
import json

from pagepulse.functions.json import encode_event_json
from pagepulse.operators.normalize import read_event_values
from pagepulse.plans import runs
from pagepulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA


def python_encoding(row) -> str:
    doc = {}
    for c in EVENT_COLUMNS:
        v = row[c]
        if v is None:
            continue
        if c == "event_time":
            v = v.strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}Z"
        doc[c] = v
    return json.dumps(doc, ensure_ascii=False, separators=(",", ":"))


def test_encoding_matches_python_on_landed_events(spark, odd):
    rows = runs.page_creations(spark, odd).distinct().select("seq", *EVENT_COLUMNS, encode_event_json().alias("value")).collect()
    assert rows
    for r in rows:
        assert r.value == python_encoding(r), r.seq


def test_encoding_escapes_and_round_trip(spark):
    # Made-up titles holding quotes, backslashes, control characters and
    # non-ASCII text, to exercise escaping.
    titles = ['say "hi"', "back\\slash", "tab\tnew\nline", "bell\x07", "日本語_Ελληνικά", "", "  padded  ", None]
    rows = [(i, dt.datetime(2025, 2, 1, 0, 0, i, 123000), "d", "u", i, i % 2 == 0, 3000000000 + i, t) for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    encoded = df.select("*", encode_event_json().alias("value"))
    for r in encoded.collect():
        assert r.value == python_encoding(r)
    back = read_event_values(encoded.select("seq", "value")).orderBy("seq").collect()
    assert [r.page_title for r in back] == titles
    assert [r.event_time for r in back] == [r[1] for r in rows]
