"""Generated event sequences against plain-Python passes in arrival order.

The events are made up by the generators.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagepulse.operators import keyed
from pagepulse.operators.lateness import late_events
from pagepulse.schemas import EVENT_SCHEMA
from tests.test_late_events import brute_force

BASE = dt.datetime(2025, 2, 1)

# Minutes on a coarse grid, so equal times and exact hour boundaries are common.
events = st.lists(
    st.tuples(
        st.integers(0, 10**6),
        st.integers(0, 48).map(lambda q: q * 5),
        st.sampled_from(["a", "b", "c"]),
        st.integers(0, 4),
        st.booleans(),
        st.integers(0, 6),
        st.sampled_from(["x", "y", "z", ""]),
    ),
    min_size=1,
    max_size=80,
    unique_by=lambda r: r[0],
)


def to_rows(items):
    return [(seq, BASE + dt.timedelta(minutes=m), d, f"u{u}", u, bot, p, t) for seq, m, d, u, bot, p, t in items]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(events, st.integers(1, 5))
def test_late_events_match_a_sequential_pass(spark, items, rows_per_range):
    rows = to_rows(items)
    df = spark.createDataFrame(rows + rows[:3], EVENT_SCHEMA)
    expected = brute_force([(r[0], r[1], r[2], r[5]) for r in rows])
    got = sorted(tuple(r) for r in late_events(df, rows_per_range=rows_per_range).collect())
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(events)
def test_keyed_tables_match_last_write_wins(spark, items):
    rows = to_rows(items)
    df = spark.createDataFrame(rows + rows[:3], EVENT_SCHEMA)
    users, pages, timeline = {}, {}, {}
    for seq, ts, domain, name, user, bot, page, title in sorted(rows):
        users[user] = (name, ts, page, title, seq)
        pages[(domain, page)] = (title, seq)
        timeline[(domain, ts)] = (page, bot, seq)
    assert {r.user_id: tuple(r)[1:] for r in keyed.latest_per_user(df).collect()} == users
    assert {(r.domain, r.page_id): (r.page_title, r.seq) for r in keyed.page_catalog(df).collect()} == pages
    assert {(r.domain, r.time): (r.page_id, r.user_is_bot, r.seq) for r in keyed.domain_timeline(df).collect()} == timeline
