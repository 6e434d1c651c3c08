"""Tables and topics that grow between runs: repeated records, quiet hours, overdue events.

All records are made up for the tests.
"""

import datetime as dt
import json
import random
import time

from pagepulse.plans.jobs import ingest_raw_batch, read_event_table
from pagepulse.plans.unique_events import add_unique_events, read_unique_events, stored_keys
from pagepulse.schemas import TOPIC_RECORD_SCHEMA
from pagepulse.sources.tables import raw_messages
from pagepulse.streaming import jobs, quiet_hours
from pagepulse.streaming.sinks import await_query
from pagepulse.streaming.sources import ParquetFolder

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)


def minute(n: float) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


def deliver(spark, folder, rows: list[tuple]) -> None:
    """Add ``seq, message_time, value`` records to a topic folder."""
    records = [(seq, 0, seq, when, None, value.encode()) for seq, when, value in rows]
    spark.createDataFrame(records, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_each_event_is_stored_once_in_whatever_order(spark, tmp_path):
    pick, schema = random.Random(6), "seq long, event_id string, event_time timestamp"
    rows = [(seq, pick.choice([None, *"abcdefghij"]), minute(seq)) for seq in pick.sample(range(5000), 60)]
    batches = [rows[:20], rows[10:40], rows[35:], rows]
    for ids_looked_up in 1000, 1:  # by Bloom filters, and by reading all ids
        root = str(tmp_path / str(ids_looked_up))
        for k, batch in enumerate(batches):
            add_unique_events(spark.createDataFrame(batch, schema), root, k, ids_looked_up)
            seen = {row for b in batches[: k + 1] for row in b}
            expected = {s for s, i, _ in seen if i is None} | {min(s for s, j, _ in seen if j == i) for _, i, _ in seen if i}
            assert sorted(r.seq for r in read_unique_events(spark, root).collect()) == sorted(expected)


def test_only_files_that_may_hold_an_id_are_read(spark, tmp_path):
    table = str(tmp_path / "table")
    for k in range(4):
        batch = spark.range(1000 * k, 1000 * k + 1000).selectExpr("id as seq", "sha2(string(id), 256) as event_id", "current_timestamp() as event_time")
        add_unique_events(batch, table, k)
    key = "id:" + spark.sql("select sha2('2500', 256) as k").first().k
    found = stored_keys(spark.read.parquet(f"{table}/events"), [key])
    assert [r.seq for r in found.collect()] == [2500]
    plan, read = found._jdf.queryExecution().executedPlan(), None
    while plan.children().size():
        plan = plan.children().head()
    read = plan.metrics().apply("numOutputRows").value()
    assert 0 < read <= 1000  # of 4000


def test_ingesting_again_adds_nothing_but_new_records(spark, odd, tmp_path):
    table, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    raw = raw_messages(spark, odd)
    middle = raw.approxQuantile("seq", [0.5], 0)[0]
    counts = []
    for part in raw.where(f"seq <= {middle}"), raw, raw:
        ingest_raw_batch(part, table, quarantine)
        counts.append([read_event_table(spark, table).count(), spark.read.parquet(quarantine).count()])
    assert counts[0][0] < counts[1][0] and counts[1] == counts[2]
    assert sum(counts[2]) == raw.select("seq").distinct().count()
    raw.write.parquet(str(tmp_path / "topic"))
    for checkpoint in "first", "second":  # a stream over the same topic, also on a new checkpoint
        await_query(jobs.start_ingest(spark, ParquetFolder(str(tmp_path / "topic")), table, quarantine, str(tmp_path / checkpoint)))
    assert [read_event_table(spark, table).count(), spark.read.parquet(quarantine).count()] == counts[2]


def page(when: dt.datetime, domain: str, bot: bool = False) -> str:
    return json.dumps({"event_time": f"{when:%Y-%m-%dT%H:%M:%S}.000Z", "domain": domain, "user_name": "u", "user_is_bot": bot,
                       "page_id": 1, "page_title": "t"})


def test_hours_close_on_the_clock_over_restarts(spark, tmp_path):
    topic, stats = tmp_path / "topic", str(tmp_path / "stats")

    def run() -> list[tuple]:
        await_query(quiet_hours.start_clock_hours(spark, ParquetFolder(str(topic), max_files_per_trigger=1), stats, str(tmp_path / "cp")))
        rows = spark.read.parquet(stats).collect()
        return sorted((round((r.time_start.astimezone(UTC) - START).total_seconds() / 3600), r.bots_only, sorted(r.statistics.items())) for r in rows)

    deliver(spark, topic, [(1, minute(10), page(minute(9), "a")), (2, minute(20), page(minute(20), "b", True)), (2, minute(20), page(minute(20), "b", True))])
    assert run() == []
    deliver(spark, topic, [(3, minute(50), page(minute(50), "a"))])  # the open hour is found again after a restart
    deliver(spark, topic, [(4, minute(65), page(minute(59), "a")), (5, minute(66), page(minute(61), "a"))])  # 4 is late
    first = [(0, False, [("a", 2), ("b", 1)]), (0, True, [("b", 1)])]
    assert run() == []  # the clock may be ten minutes ahead of records to come
    deliver(spark, topic, [(-1, minute(75), "{}")])
    assert run() == first
    deliver(spark, topic, [(6, minute(58), page(minute(58), "a"))])  # too late for its hour
    deliver(spark, topic, [(-2, minute(200), "{}")])
    assert run() == [*first, (1, False, [("a", 1)]), (1, True, [])]


def test_heartbeats_are_records_without_an_event(spark, tmp_path):
    topic = str(tmp_path / "topic")
    query = quiet_hours.start_heartbeats(spark, topic, str(tmp_path / "cp"), every_seconds=1)
    try:
        for _ in range(60):
            time.sleep(1)
            if query.recentProgress and any(p["numInputRows"] for p in query.recentProgress):
                break
    finally:
        query.stop()
    beats = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(topic).collect()
    assert beats and all(b.seq < 0 and bytes(b.value) == b"{}" and b.message_time for b in beats)
