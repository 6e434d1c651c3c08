"""Streams against batch, over several runs on one checkpoint."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pagepulse.operators import rollup
from pagepulse.plans.jobs import read_event_table, read_keyed_table
from pagepulse.schemas import EVENT_SCHEMA
from pagepulse.streaming import jobs
from pagepulse.streaming.sinks import await_query, latest_version, topic_records
from pagepulse.streaming.sources import ParquetFolder, read_event_table_stream
from tests.conftest import GOLDEN, t


def deliver(spark, folder, k, rows):
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(os.path.join(folder, f"run={k}"))


def closed_hours(spark, out):
    path = os.path.join(out, "stats")
    if not os.path.exists(path):
        return {}
    rows = spark.read.parquet(path).where(~F.col("bots_only")).collect()
    return {r.time_start.hour: dict(r.statistics) for r in rows}


def test_closed_hours_schedule(spark, tmp_path):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    source = ParquetFolder(inbox)

    def run():
        events = read_event_table_stream(spark, source)
        await_query(jobs.start_closed_hours(events, os.path.join(out, "stats"), os.path.join(out, "cp")))
        return closed_hours(spark, out)

    deliver(spark, inbox, 1, GOLDEN[0:5])
    assert run() == {6: {"a": 1}}
    deliver(spark, inbox, 2, GOLDEN[5:7])
    assert run() == {6: {"a": 1}, 7: {"a": 3, "b": 1}}
    extra = (11, t(7, 45), "a", "late", 5, False, 99, "X")
    deliver(spark, inbox, 3, GOLDEN[7:10] + [extra])
    after_three = run()
    assert after_three == {6: {"a": 1}, 7: {"a": 3, "b": 1}, 8: {"a": 1, "b": 1}, 11: {"b": 1}}
    assert run() == after_three
    # Recomputing closed hours from all events counts the late arrival.
    all_events = spark.createDataFrame(GOLDEN + [extra], EVENT_SCHEMA)
    batch = rollup.hourly_domain_stats(all_events).where("NOT bots_only AND hour(time_start) = 7").first()
    assert dict(batch.statistics) == {"a": 4, "b": 1}


def test_hourly_counts_stream_drops_replays_across_runs(spark, tmp_path):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    source = ParquetFolder(inbox)
    deliver(spark, inbox, 1, GOLDEN[:6])
    deliver(spark, inbox, 2, GOLDEN[4:])  # seq 5 and 6 again, as after a restart
    for _ in range(2):
        counts = jobs.stream_hourly_counts(read_event_table_stream(spark, source))
        await_query(jobs.start_update_sink(counts, os.path.join(out, "counts"), os.path.join(out, "cp")))
    got = latest_version(spark.read.parquet(os.path.join(out, "counts")), ["time_start", "domain"])
    expected = rollup.hour_domain_counts(spark.createDataFrame(GOLDEN, EVENT_SCHEMA))
    cols = ["time_start", "domain", "page_count", "bot_count"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in expected.select(*cols).collect())


def test_consumer_restarts_end_with_the_same_tables(spark, tmp_path):
    events = spark.createDataFrame(GOLDEN, EVENT_SCHEMA)
    records = topic_records(events).withColumn("topic_part", F.lit(0)).withColumn("topic_offset", F.col("seq"))
    records = records.withColumn("message_time", F.lit(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)))
    inbox = str(tmp_path / "inbox")
    records.where("seq <= 4").write.parquet(os.path.join(inbox, "run=1"))
    records.where("seq >= 3").write.parquet(os.path.join(inbox, "run=2"))
    root, cp = str(tmp_path / "tables"), str(tmp_path / "cp")
    for _ in range(3):
        for q in jobs.start_consumer(spark, ParquetFolder(inbox), root, cp):
            await_query(q)
    users = {r.user_id: r.page_title for r in read_keyed_table(spark, root, "users").collect()}
    assert users == {0: "P6", 1: "P9", 2: "P7", 3: "P8"}
    assert read_keyed_table(spark, root, "page_by_id").count() == 9
    assert read_keyed_table(spark, root, "domain").count() == 9
    assert sorted(r.domain for r in read_keyed_table(spark, root, "domains").collect()) == ["a", "b"]


def test_ingest_rerun_adds_nothing(spark, tmp_path):
    # A made-up raw document stream: two valid records, one replayed, one invalid.
    doc = '{"meta":{"dt":"2024-01-01T06:00:00Z","domain":"a"},"performer":{"user_text":"ann","user_id":1,"user_is_bot":false},"page_id":%d,"page_title":"P"}'
    rows = [(1, doc % 1), (2, doc % 2), (2, doc % 2), (3, "{oops")]
    raw = spark.createDataFrame(rows, "seq long, value string").select(
        "seq",
        F.lit(0).alias("topic_part"),
        F.col("seq").alias("topic_offset"),
        F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)).alias("message_time"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    inbox = str(tmp_path / "inbox")
    raw.write.parquet(inbox)
    table, quarantine, cp = (str(tmp_path / p) for p in ("events", "quarantine", "cp"))
    for _ in range(2):
        await_query(jobs.start_ingest(spark, ParquetFolder(inbox), table, quarantine, cp))
    stored = read_event_table(spark, table)
    assert sorted(r.seq for r in stored.collect()) == [1, 2]
    assert {r.event_date for r in stored.collect()} == {dt.date(2024, 1, 1)}
    assert [r.seq for r in spark.read.parquet(quarantine).collect()] == [3]


def test_streamed_rollup_reconciled_equals_batch(spark, sf001, tmp_path):
    from pagepulse.plans import jobs as batch_jobs
    from pagepulse.plans import runs
    from pagepulse.testing.compare import spark_rows

    landed = runs.page_creations(spark, sf001)
    bounds = landed.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    width = (hi - lo) // 3 + 1
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    for k in range(3):
        part = landed.where((F.col("seq") >= lo + k * width) & (F.col("seq") < lo + (k + 1) * width))
        part.write.parquet(os.path.join(inbox, f"run={k}"))
        events = read_event_table_stream(spark, ParquetFolder(inbox))
        await_query(jobs.start_closed_hours(events, os.path.join(out, "stats"), os.path.join(out, "cp")))
    streamed = spark.read.parquet(os.path.join(out, "stats"))
    ev = runs.events(spark, sf001)
    limit = runs.closed_hour_limit(ev)
    batch = rollup.hourly_domain_stats(ev).where(F.col("time_end") <= limit)
    assert sorted(spark_rows(streamed)) != sorted(spark_rows(batch))  # the stream missed late events
    fixed = batch_jobs.reconcile_late_stats(streamed, ev).where(F.col("time_end") <= limit)
    assert sorted(spark_rows(fixed)) == sorted(spark_rows(batch))


def test_compaction_keeps_the_tables(spark, tmp_path):
    from pagepulse.plans.jobs import KEYED_TABLES, compact_keyed_tables, write_keyed_batch
    from pagepulse.testing.compare import spark_rows

    events = spark.createDataFrame(GOLDEN, EVENT_SCHEMA)
    root, snapshot = str(tmp_path / "tables"), str(tmp_path / "snapshot")
    write_keyed_batch(events.where("seq <= 5"), root, 0)
    write_keyed_batch(events.where("seq > 5"), root, 1)
    compact_keyed_tables(spark, root, snapshot)
    for name in KEYED_TABLES:
        before = sorted(spark_rows(read_keyed_table(spark, root, name)))
        after = sorted(spark_rows(read_keyed_table(spark, snapshot, name)))
        assert before == after, name
        assert spark.read.parquet(f"{snapshot}/{name}").select("batch_id").distinct().count() == 1
    users = {r.user_id: r.page_title for r in read_keyed_table(spark, snapshot, "users").collect()}
    assert users == {0: "P6", 1: "P9", 2: "P7", 3: "P8"}


def test_each_batch_job_adds_to_a_table(spark, tmp_path):
    from pagepulse.plans.jobs import write_batch

    table = str(tmp_path / "t")
    for row in [(1, "a")], [(2, "b")]:
        write_batch(spark.createDataFrame(row, "k long, v string"), table, 0)
    assert sorted(tuple(r) for r in spark.read.parquet(table).select("k", "v").collect()) == [(1, "a"), (2, "b")]


def test_old_records_in_a_later_delivery_are_new(spark, tmp_path):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    source = ParquetFolder(inbox)
    far = 10**12
    first = [(far + row[0], *row[1:]) for row in GOLDEN[:2]]
    for number, rows in enumerate([first, [*GOLDEN[:3], first[0]]], 1):  # the last is a copy
        deliver(spark, inbox, number, rows)
        counts = jobs.stream_hourly_counts(read_event_table_stream(spark, source))
        await_query(jobs.start_update_sink(counts, os.path.join(out, "counts"), os.path.join(out, "cp")))
    got = latest_version(spark.read.parquet(os.path.join(out, "counts")), ["time_start", "domain"])
    assert sum(row.page_count for row in got.collect()) == 5


def test_a_new_checkpoint_on_the_same_table_loses_nothing(spark, tmp_path):
    from pagepulse.operators.keyed import reduce_latest

    inbox, table = str(tmp_path / "inbox"), str(tmp_path / "pages")
    for number, rows in enumerate([GOLDEN[:4], GOLDEN[4:]], 1):
        folder = f"{inbox}{number}"
        deliver(spark, folder, 1, rows)
        stream = read_event_table_stream(spark, ParquetFolder(folder))
        await_query(jobs.start_page_catalog(stream, table, str(tmp_path / f"cp{number}")))
    pages = reduce_latest(spark.read.parquet(table).drop("run", "batch_id"), ["domain", "page_id"])
    assert pages.count() == 9


def test_folder_tables_are_read_by_path_and_by_uri(spark, tmp_path):
    from pagepulse.streaming.sources import parquet_table_source

    (tmp_path / "t.parquet").mkdir()
    for root in str(tmp_path), f"file:{tmp_path}":
        assert parquet_table_source(spark, root, "t") == ParquetFolder(f"{root}/t.parquet")


def test_update_mode_emits_only_changed_groups(spark, tmp_path):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    source = ParquetFolder(inbox)

    def run():
        counts = jobs.stream_hourly_counts(read_event_table_stream(spark, source))
        await_query(jobs.start_update_sink(counts, os.path.join(out, "counts"), os.path.join(out, "cp")))

    deliver(spark, inbox, 1, GOLDEN[:5])
    run()
    deliver(spark, inbox, 2, [GOLDEN[8]])  # one event at 12:00 for domain a
    run()
    batches = spark.read.parquet(os.path.join(out, "counts"))
    last = batches.agg(F.max("batch_id")).first()[0]
    changed = [(r.time_start.hour, r.domain, r.page_count) for r in batches.where(F.col("batch_id") == last).collect()]
    assert changed == [(12, "a", 1)]
    assert batches.where(F.col("batch_id") < last).count() == 4  # hours 06 a, 07 a, 07 b, 08 b
