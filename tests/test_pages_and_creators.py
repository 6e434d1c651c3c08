"""Sessions, titles, changes and distinct creators against plain Python over small made-up tables."""

import datetime as dt
import random
from collections import Counter

import pytest

from pagepulse.operators import changes, creators, sessions, titles
from pagepulse.plans import runs
from pagepulse.plans.params import AS_OF
from pagepulse.schemas import EVENT_SCHEMA

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def made_up_events(seed: int, rows: int = 400) -> list[tuple]:
    """Events over three days; user 0 has half of them, and times, titles and pages repeat."""
    pick = random.Random(seed)
    events = []
    for seq in pick.sample(range(10_000), rows):
        time = START + dt.timedelta(minutes=15 * pick.randrange(300), seconds=pick.choice([0, 0, 1]))
        user, page = pick.choice([0, 0, 0, pick.randrange(5)]), pick.randrange(30)
        events.append((seq, time, pick.choice("ab"), "u", user, False, page, pick.choice(["", "A", "a", "B", "C"])))
    return events + events[:20]  # replayed copies


def frame(spark, events):
    return spark.createDataFrame(events, EVENT_SCHEMA).repartition(5)


def test_sessions_end_at_long_pauses(spark):
    events, expected = made_up_events(1), set()
    for user in {e[4] for e in events}:
        mine, session = sorted({(e[1], e[0], e[2]) for e in events if e[4] == user}), []
        for event in [*mine, None]:
            if session and (event is None or event[0] - session[-1][0] > dt.timedelta(minutes=30)):
                expected.add((user, session[0][0], session[-1][0], len(session), len({d for _, _, d in session})))
                session = []
            session.append(event)
    found = sessions.creation_sessions(frame(spark, events)).collect()
    assert {tuple(r[:1]) + (r[1].astimezone(dt.timezone.utc), r[2].astimezone(dt.timezone.utc)) + tuple(r[3:]) for r in found} == expected
    assert len(found) == len(expected)
    assert sessions.creation_sessions(frame(spark, events).limit(0)).count() == 0


@pytest.mark.parametrize("block_hours", [1, 24])
def test_previous_titles_are_the_latest_earlier_ones(spark, block_hours):
    created, history = made_up_events(2, 150), made_up_events(3, 150)
    index = {("a", page): [None, "old"][page % 2] for page in range(0, 30, 3)}
    exported = spark.createDataFrame([(*page, title) for page, title in index.items()], "domain string, page_id long, page_title string")
    found = {r.seq: (r.previous_title, r.existed) for r in titles.page_titles_at(
        frame(spark, created), frame(spark, history), exported, block_hours).collect()}
    assert len(found) == 150
    for seq, time, domain, _, _, _, page, _ in created:
        earlier = [(h[1], h[0], h[7]) for h in history if (h[2], h[6]) == (domain, page) and h[1] < time]
        title = max(earlier)[2] if earlier else index.get((domain, page))
        assert found[seq] == (title, bool(earlier) or (domain, page) in index)


def test_no_frequent_title_is_missed(spark, monkeypatch):
    monkeypatch.setattr(titles, "COUNTERS_PER_SHARE", 2)  # so that counters run out
    pick = random.Random(4)
    pages = [None, None, "", "", ""] * 20 + [f"t{int(pick.paretovariate(0.7))}" for _ in range(3000)]
    pick.shuffle(pages)
    table = spark.createDataFrame([(t,) for t in pages], "page_title string").repartition(3)
    expected = {t: n for t, n in Counter(pages).items() if t is not None and n * 50 > len(pages)}
    assert {r.page_title: r.page_count for r in titles.frequent_titles(table, one_in=50).collect()} == expected
    assert titles.frequent_titles(table.limit(0), one_in=50).count() == 0


def test_changes_are_found_in_whichever_range(spark):
    old = {("a", k): f"t{k}" for k in range(100)} | {("b", -3): None, ("b", 5): "", ("b", 6): None}
    new = {("a", k): f"t{k}" for k in range(99)} | {("a", 7): "T7", ("b", -3): "", ("b", 5): None, ("b", 6): None, ("c", 1): None}
    tables = [spark.createDataFrame([(*k, v) for k, v in t.items()], "domain string, page_id long, page_title string") for t in (old, new)]
    expected = {("a", 7, "changed", "t7", "T7"), ("a", 99, "removed", "t99", None), ("c", 1, "added", None, None)}
    expected |= {("b", -3, "changed", None, ""), ("b", 5, "changed", "", None)}
    for pages_per_range in 1, 10, 1000:
        assert {tuple(r) for r in changes.table_changes(*tables, pages_per_range).collect()} == expected


def test_creator_estimates_are_close(spark, sf001):
    events = [(r.domain, r.event_time.astimezone(dt.timezone.utc), r.user_id) for r in runs.events(spark, sf001).collect()]
    end = AS_OF.replace(minute=0)
    found = {(r.domain, r.range_hours): r for r in runs.run_creators_in_any_range(spark, sf001).collect()}
    expected = 0
    for hours in 6, 24, 168:
        span = dt.timedelta(hours=hours)
        for domain in {d for d, t, _ in events if end - span <= t < end}:
            now = {u for d, t, u in events if d == domain and end - span <= t < end}
            before = {u for d, t, u in events if d == domain and end - 2 * span <= t < end - span}
            row = found[domain, hours]
            assert abs(row.creators - len(now)) <= 0.05 * len(now)
            assert abs(row.new_creators - len(now - before)) <= 0.05 * len(now | before)
            expected += 1
    assert len(found) == expected


def test_creator_estimates_of_many_users(spark):
    hour = AS_OF.replace(minute=0) - dt.timedelta(hours=1)
    users = spark.range(300_000).selectExpr("id as user_id", "'a' as domain", "if(id < 200000, 3, 8) as ago")
    events = users.selectExpr("user_id", "domain", f"timestamp'{hour:%Y-%m-%d %H:%M:%S}' - make_interval(0, 0, 0, 0, ago) as event_time")
    again = events.where("user_id < 50000").selectExpr("user_id", "domain", "event_time - interval 5 hours as event_time")
    row = creators.creators_in_range(creators.hourly_creator_sketches(events.union(again)), AS_OF, 6).first()
    assert row.creators == pytest.approx(200_000, rel=0.05) and abs(row.new_creators - 150_000) < 0.05 * 300_000
