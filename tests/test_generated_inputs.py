"""Generated inputs against plain-Python statements of the same rules.

All inputs are made up by the generators, including deliberately truncated
and mutated JSON.
"""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagepulse.functions.json import is_json_text
from pagepulse.functions.time import parse_event_time

ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})", re.ASCII)


def python_event_time(text):
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    micros = int(frac.ljust(6, "0")[:6]) if frac else 0
    offset = 0
    if zone != "Z":
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if minutes > 59 or hours * 60 + minutes > 18 * 60:
            return None
        offset = (1 if zone[0] == "+" else -1) * (hours * 60 + minutes)
    return base + dt.timedelta(microseconds=micros) - dt.timedelta(minutes=offset)


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


iso_like = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
    st.integers(2, 9998),  # an offset may move a time into the next year, which Python must hold
    two(0, 13),
    two(0, 32),
    st.sampled_from(["T", "T", "T", " ", "t"]),
    two(0, 25),
    two(0, 61),
    two(0, 61),
    st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=10).map(lambda f: "." + f), st.just(".")),
    st.one_of(st.sampled_from(["Z", "z", "", "+0200"]), st.builds(lambda sg, h, m: f"{sg}{h}:{m}", st.sampled_from("+-"), two(0, 19), two(0, 60))),
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(iso_like, st.text(max_size=30)), min_size=100, max_size=300))
def test_event_time_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_event_time("t").alias("ts")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == python_event_time(text), text


def strict_json(text):
    def reject(name):
        raise ValueError(name)

    try:
        json.loads(text, parse_constant=reject)
        return True
    except (ValueError, RecursionError):
        return False


# JSON values without lone surrogates, whose handling RFC 8259 leaves open.
safe_text = st.text(st.characters(blacklist_categories=("Cs",)), max_size=8)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**12), 10**12) | st.floats(allow_nan=False, allow_infinity=False, width=32) | safe_text,
    lambda children: st.lists(children, max_size=4) | st.dictionaries(safe_text, children, max_size=4),
    max_leaves=12,
)


def mutate(text, kind, pos, extra):
    pos = pos % (len(text) + 1)
    if kind == "truncate":
        return text[:pos]
    if kind == "insert":
        return text[:pos] + extra + text[pos:]
    if kind == "trailing":
        return text + extra
    if kind == "pad":
        return " \n" + text + "\t "
    return text


documents = st.builds(
    lambda value, ascii_only, kind, pos, extra: mutate(json.dumps(value, ensure_ascii=ascii_only), kind, pos, extra),
    json_values,
    st.booleans(),
    st.sampled_from(["none", "none", "truncate", "insert", "trailing", "pad"]),
    st.integers(0, 200),
    st.sampled_from(["x", ",", "}", "]", "'", '"', " ", "\\", "1", "{}", "nul"]),
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(documents, min_size=100, max_size=300))
def test_json_check_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ok for r in df.select("i", is_json_text("t").alias("ok")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == strict_json(text), repr(text)


# (path, type) of the seven declared fields.
FIELDS = [
    (("meta", "dt"), str),
    (("meta", "domain"), str),
    (("performer", "user_text"), str),
    (("performer", "user_id"), int),
    (("performer", "user_is_bot"), bool),
    (("page_id",), int),
    (("page_title",), str),
]
INT64 = 2**63


def python_normalize(text):
    try:
        doc = json.loads(text)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        doc = None

    def get(path, kind):
        node = doc
        for key in path:
            if not isinstance(node, dict) or key not in node:
                return None
            node = node[key]
        if kind is int:
            ok = isinstance(node, int) and not isinstance(node, bool) and -INT64 <= node < INT64
        else:
            ok = isinstance(node, kind)
        return node if ok else None

    dt_text, domain, user_name, user_id, bot, page_id, title = (get(p, k) for p, k in FIELDS)
    event_time = python_event_time(dt_text) if dt_text is not None else None
    return (event_time, domain, user_name, 0 if user_id is None else user_id, bot, page_id, title)


odd_values = st.one_of(
    st.none(),
    st.integers(-(2**70), 2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.booleans(),
    safe_text,
    st.lists(st.integers(0, 3), max_size=2),
    st.dictionaries(safe_text, st.integers(0, 3), max_size=2),
)


@st.composite
def page_documents(draw):
    doc = {
        "meta": {"dt": draw(iso_like), "domain": draw(safe_text), "request_id": "r"},
        "performer": {"user_text": draw(safe_text), "user_id": draw(st.integers(0, 10**6)), "user_is_bot": draw(st.booleans())},
        "page_id": draw(st.integers(0, 10**10)),
        "page_title": draw(safe_text),
    }
    for path, _ in FIELDS:
        action = draw(st.sampled_from(["keep", "keep", "keep", "drop", "odd"]))
        parent = doc
        for key in path[:-1]:
            parent = parent[key] if isinstance(parent.get(key), dict) else {}
        if action == "drop":
            parent.pop(path[-1], None)
        elif action == "odd":
            parent[path[-1]] = draw(odd_values)
    for parent in ("meta", "performer"):
        if draw(st.integers(0, 9)) == 0:
            doc[parent] = draw(odd_values)
    text = json.dumps(doc, ensure_ascii=draw(st.booleans()))
    return draw(st.sampled_from([text, text, text, text[: len(text) // 2], "[" + text + "]", "42"]))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(page_documents(), min_size=40, max_size=60))
def test_normalize_matches_python(spark, texts):
    from pagepulse.operators.normalize import normalize_events

    raw = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, value string")
    got = {r.seq: tuple(r)[1:] for r in normalize_events(raw).collect()}
    for i, text in enumerate(texts):
        assert got[i] == python_normalize(text), text
