"""Late events against a brute-force pass in arrival order."""

import datetime as dt

from pyspark.sql import functions as F

from pagepulse.operators.history import page_title_history
from pagepulse.operators.lateness import late_events, seq_block
from pagepulse.plans import runs
from pagepulse.schemas import EVENT_SCHEMA


def brute_force(rows, delay=dt.timedelta(minutes=10)):
    late, running = [], None
    for seq, ts, domain, bot in sorted(set(rows)):
        if running is not None:
            watermark = running - delay
            hour_end = ts.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
            if hour_end <= watermark:
                late.append((seq, ts, domain, bot, watermark))
        running = ts if running is None else max(running, ts)
    return sorted(late)


def test_late_events_match_brute_force(spark, odd):
    ev = runs.events(spark, odd).select("seq", "event_time", "domain", "user_is_bot")
    expected = brute_force([tuple(r) for r in ev.collect()])
    for rows_per_range in (1, 50, 10**9):
        got = sorted(tuple(r) for r in late_events(ev, rows_per_range=rows_per_range).collect())
        assert got == expected
    assert expected


def test_first_event_is_never_late_and_copies_are_one(spark):
    base = dt.datetime(2024, 1, 1, 12)
    # Events made up for the test: a late arrival and a replayed copy.
    rows = [
        (1, base, "a", "u", 1, False, 1, "x"),
        (2, base - dt.timedelta(hours=3), "a", "u", 1, False, 2, "y"),
        (2, base - dt.timedelta(hours=3), "a", "u", 1, False, 2, "y"),
        (3, base + dt.timedelta(minutes=55), "b", "u", 1, True, 3, "z"),
        (4, base + dt.timedelta(minutes=5), "b", "u", 1, True, 4, "w"),
    ]
    got = late_events(spark.createDataFrame(rows, EVENT_SCHEMA)).orderBy("seq").collect()
    assert [r.seq for r in got] == [2]
    assert got[0].watermark == base - dt.timedelta(minutes=10)
    assert late_events(spark.createDataFrame(rows[:1], EVENT_SCHEMA)).count() == 0
    assert late_events(spark.createDataFrame(rows, EVENT_SCHEMA).where(F.lit(False))).count() == 0


def test_an_outlying_number_does_not_fill_a_block(spark):
    rows = spark.range(10_000).union(spark.range(2**62, 2**62 + 1)).withColumnRenamed("id", "seq")
    sizes = rows.groupBy(seq_block("seq", 500)).count().collect()
    assert len(sizes) == 21 and max(r["count"] for r in sizes) == 500


def test_title_history_does_not_depend_on_the_blocks(spark, odd):
    page_index = spark.read.parquet(f"{odd}/page_index.parquet")
    # Titles made up for the test: one page that is created again and again, with pairs of equal titles.
    busy = spark.range(600).selectExpr(
        "10000000 + id * 7 AS seq", "timestamp_seconds(id) AS event_time", "'a' AS domain", "'u' AS user_name",
        "1L AS user_id", "false AS user_is_bot", "1L AS page_id", "CAST(id div 2 % 3 AS STRING) AS page_title",
    )
    events = runs.events(spark, odd).unionByName(busy)
    one_block, small_blocks = (
        sorted(map(str, page_title_history(page_index, events, width).collect())) for width in (10**9, 25)
    )
    assert one_block == small_blocks
    assert sum("domain='a'," in row for row in one_block) == 300
