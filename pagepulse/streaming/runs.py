"""Runnable streaming jobs over a folder of landed tables.

Each ``run_*`` function streams one landed table through its job with an
available-now trigger, in a new folder under the session's checkpoint root,
and returns the job's output read back as a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators.keyed import reduce_latest
from pagepulse.operators.normalize import decode_payload, read_event_values
from pagepulse.plans.jobs import read_event_table
from pagepulse.plans.unique_events import read_unique_events
from pagepulse.session import work_dir
from pagepulse.streaming import jobs
from pagepulse.streaming.sinks import await_query, latest_version, start_file_sink
from pagepulse.streaming.sources import parquet_table_source, read_event_table_stream, read_topic_stream

SEVEN = ["event_time", "domain", "user_name", "user_id", "user_is_bot", "page_id", "page_title"]


def run_land_feed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer: JSON message frames landed on the raw topic; returns ``seq, value``."""
    out = work_dir(spark, "land_feed_frames")
    sink = os.path.join(out, "raw")
    q = jobs.start_producer(spark, parquet_table_source(spark, tables_dir, "feed_frames"), sink, os.path.join(out, "checkpoint"))
    await_query(q)
    return spark.read.parquet(sink).select("seq", F.col("value").cast("string").alias("value"))


def run_read_raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records from the earliest offset, payload as text, replays dropped."""
    out = work_dir(spark, "read_raw_stream")
    records = jobs.drop_copies(read_topic_stream(spark, parquet_table_source(spark, tables_dir, "raw_messages")))
    await_query(start_file_sink(decode_payload(records), os.path.join(out, "records"), os.path.join(out, "checkpoint")))
    return spark.read.parquet(os.path.join(out, "records"))


def published_events(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Flat events published by the normaliser, parsed back into columns."""
    return read_event_values(spark.read.parquet(sink_dir))


def run_normalize_raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normaliser end to end; the result is the published stream read back."""
    out = work_dir(spark, "normalize_raw_stream")
    sink = os.path.join(out, "events")
    q = jobs.start_normalizer(spark, parquet_table_source(spark, tables_dir, "raw_messages"), sink, os.path.join(out, "checkpoint"))
    await_query(q)
    return published_events(spark, sink)


def run_ingest_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw records into the date-partitioned event table; returns the table."""
    out = work_dir(spark, "ingest_raw_messages")
    table, quarantine = os.path.join(out, "events"), os.path.join(out, "quarantine")
    q = jobs.start_ingest(spark, parquet_table_source(spark, tables_dir, "raw_messages"), table, quarantine, os.path.join(out, "checkpoint"))
    await_query(q)
    return read_event_table(spark, table).select("seq", *SEVEN, "event_date")


def run_ingest_unique_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw records into a table that holds each source event once although the feed repeats some after a reconnect."""
    out = work_dir(spark, "ingest_unique_events")
    table, quarantine = os.path.join(out, "table"), os.path.join(out, "quarantine")
    source = parquet_table_source(spark, tables_dir, "raw_messages")
    await_query(jobs.start_unique_ingest(spark, source, table, quarantine, os.path.join(out, "checkpoint")))
    return read_unique_events(spark, table).select("seq", "event_id", *SEVEN, "event_date")


def run_read_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat event records read back into seven typed columns."""
    out = work_dir(spark, "read_event_stream")
    records = jobs.drop_copies(read_topic_stream(spark, parquet_table_source(spark, tables_dir, "event_messages")))
    await_query(start_file_sink(read_event_values(records), os.path.join(out, "events"), os.path.join(out, "checkpoint")))
    return spark.read.parquet(os.path.join(out, "events"))


def run_consume_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer in one trigger; returns each written table's row count."""
    out = work_dir(spark, "consume_event_stream")
    root = os.path.join(out, "tables")
    for q in jobs.start_consumer(spark, parquet_table_source(spark, tables_dir, "event_messages"), root, os.path.join(out, "checkpoint")):
        await_query(q)
    return jobs.consumer_table_counts(spark, root)


def _page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_event_table_stream(spark, parquet_table_source(spark, tables_dir, "page_creations"))


def run_stream_closed_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_closed_hours")
    q = jobs.start_closed_hours(_page_events(spark, tables_dir), os.path.join(out, "stats"), os.path.join(out, "checkpoint"))
    await_query(q)
    return spark.read.parquet(os.path.join(out, "stats"))


def run_stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_hourly_counts")
    table = os.path.join(out, "counts")
    q = jobs.start_update_sink(jobs.stream_hourly_counts(_page_events(spark, tables_dir)), table, os.path.join(out, "checkpoint"))
    await_query(q)
    return latest_version(spark.read.parquet(table), ["time_start", "domain"]).select(
        "time_start", "time_end", "domain", "page_count", "bot_count"
    )


def run_stream_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_latest_state")
    table = os.path.join(out, "users")
    q = jobs.start_update_sink(jobs.stream_latest_state(_page_events(spark, tables_dir)), table, os.path.join(out, "checkpoint"))
    await_query(q)
    return latest_version(spark.read.parquet(table), ["user_id"]).select(
        "user_id", "user_name", "event_time", "page_id", "page_title", "seq"
    )


def run_stream_page_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_page_catalog")
    table = os.path.join(out, "page_by_id")
    q = jobs.start_page_catalog(_page_events(spark, tables_dir), table, os.path.join(out, "checkpoint"))
    await_query(q)
    return reduce_latest(spark.read.parquet(table).drop("run", "batch_id"), ["domain", "page_id"])


def run_stream_distinct_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_distinct_domains")
    q = start_file_sink(jobs.stream_distinct_domains(_page_events(spark, tables_dir)), os.path.join(out, "domains"), os.path.join(out, "checkpoint"))
    await_query(q)
    return spark.read.parquet(os.path.join(out, "domains"))
