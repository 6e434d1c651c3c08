"""Streaming jobs: normaliser, ingest, consumer and stateful views.

A topic in Kafka hands each committed offset out once, so its records are taken
as they come. A folder may deliver a record again, with the same ``seq``; every
``seq`` that was taken is kept in the state store, so that a copy is recognised
however late it comes and no new record is taken for one. That state grows by
one number per record. The RocksDB store keeps it on disk.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions.time import add_hours, hour_floor
from pagepulse.operators import keyed
from pagepulse.operators.frames import land_feed_frames
from pagepulse.operators.normalize import normalize_events, read_event_values
from pagepulse.operators.rollup import stack_cohorts
from pagepulse.operators.validate import one_per_seq, split_invalid, valid_events
from pagepulse.plans.jobs import (
    KEYED_TABLES,
    read_keyed_table,
    write_batch,
    write_event_table,
    write_keyed_batch,
    write_rejected,
)
from pagepulse.plans.unique_events import add_unique_events
from pagepulse.session import is_folder
from pagepulse.streaming.sinks import start_file_sink, topic_records
from pagepulse.streaming.sources import KafkaTopic, ParquetFolder, read_frame_stream, read_topic_stream

WATERMARK_DELAY = "10 minutes"


def drop_copies(records: DataFrame) -> DataFrame:
    """One row per ``seq``, whenever its copies arrive."""
    return records.dropDuplicates(["seq"])


def read_new_records(spark: SparkSession, source: KafkaTopic | ParquetFolder) -> DataFrame:
    """Topic records from the earliest offset, each once."""
    records = read_topic_stream(spark, source)
    return records if isinstance(source, KafkaTopic) else drop_copies(records)


def _trigger(writer, trigger_once: bool):
    return writer.trigger(availableNow=True) if trigger_once else writer


def start_topic_sink(records: DataFrame, sink: KafkaTopic | str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Publish ``seq, key, value`` records to Kafka or append them to a Parquet folder."""
    if isinstance(sink, KafkaTopic):
        writer = (
            records.select("key", "value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", sink.bootstrap_servers)
            .option("topic", sink.topic)
            .option("checkpointLocation", checkpoint)
        )
        return _trigger(writer, trigger_once).start()
    return start_file_sink(records, sink, checkpoint, trigger_once)


# Producer -------------------------------------------------------------------


def write_raw_stream(frames: DataFrame, sink: KafkaTopic | str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Land the bodies of JSON message frames on the raw topic, unkeyed, unchanged."""
    landed = land_feed_frames(frames)
    records = landed.select("seq", F.lit(None).cast("binary").alias("key"), F.col("value"))
    return start_topic_sink(records, sink, checkpoint, trigger_once)


def start_producer(
    spark: SparkSession,
    frames: ParquetFolder,
    sink: KafkaTopic | str,
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Producer job: received frames to the raw topic."""
    return write_raw_stream(read_frame_stream(spark, frames), sink, checkpoint, trigger_once)


# Normaliser ------------------------------------------------------------------


def write_event_stream(events: DataFrame, sink: KafkaTopic | str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Publish each flat event as compact JSON with a null key, null fields left out."""
    return start_topic_sink(topic_records(events), sink, checkpoint, trigger_once)


def read_event_stream(spark: SparkSession, source: KafkaTopic | ParquetFolder, default_user_id: bool = True) -> DataFrame:
    """Flat JSON events from the earliest offset, as ``seq`` and seven typed columns."""
    return read_event_values(read_topic_stream(spark, source), default_user_id=default_user_id)


def start_normalizer(
    spark: SparkSession,
    source: KafkaTopic | ParquetFolder,
    sink: KafkaTopic | str,
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Read raw records from the earliest offset, publish flat JSON events."""
    events = normalize_events(read_new_records(spark, source))
    return write_event_stream(events, sink, checkpoint, trigger_once)


# Ingest -------------------------------------------------------------------------


def _start_ingest(events: DataFrame, write_valid: Callable[[DataFrame, int], None], quarantine_dir: str, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid, rejected = split_invalid(batch)
            write_valid(valid, batch_id)
            write_rejected(rejected, quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger_once).start()


def start_ingest(
    spark: SparkSession,
    source: KafkaTopic | ParquetFolder,
    table_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Raw records to the event table, partitioned by event date; invalid ones quarantined.

    Each micro-batch has its own folder in both outputs, which a retry of the
    batch writes anew. Records that the outputs hold already, such as after a start
    on a new checkpoint, are left out.
    """
    events = normalize_events(read_new_records(spark, source))
    return _start_ingest(events, lambda valid, batch_id: write_event_table(valid, table_dir, batch_id), quarantine_dir, checkpoint, trigger_once)


def start_unique_ingest(
    spark: SparkSession,
    source: KafkaTopic | ParquetFolder,
    table_root: str,
    quarantine_dir: str,
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """As ``start_ingest``, into a table that holds each source event once although the feed repeats some."""
    events = normalize_events(read_new_records(spark, source), with_event_id=True)
    return _start_ingest(events, lambda valid, batch_id: add_unique_events(valid, table_root, batch_id), quarantine_dir, checkpoint, trigger_once)


# Closed-hour rollup -------------------------------------------------------------------


def stream_closed_hours(events: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per closed hour, the all-users and bots-only maps, emitted once.

    Append mode: an hour is emitted when the event-time watermark passes its
    end, and its state is dropped then. Copies are removed per ``(seq, hour)``,
    whose state expires with the hour.
    """
    hours = (
        events.withWatermark("event_time", delay)
        .select("seq", F.window("event_time", "1 hour").alias("window"), "domain", "user_is_bot")
        .dropDuplicates(["seq", "window"])
    )
    counts = hours.groupBy("window", "domain").agg(
        F.count(F.lit(1)).alias("page_count"),
        F.count_if(F.col("user_is_bot")).alias("bot_count"),
    )
    entry_type = "array<struct<domain:string,n:bigint>>"
    per_hour = counts.groupBy("window").agg(
        F.array_sort(F.collect_list(F.struct(F.col("domain"), F.col("page_count").alias("n")))).alias("all_entries"),
        F.array_sort(
            F.collect_list(F.when(F.col("bot_count") > 0, F.struct(F.col("domain"), F.col("bot_count").alias("n"))))
        )
        .cast(entry_type)
        .alias("bot_entries"),
    )
    maps = per_hour.select(
        F.col("window.start").alias("time_start"),
        F.col("window.end").alias("time_end"),
        F.map_from_entries("all_entries").alias("all_users"),
        F.map_from_entries("bot_entries").alias("bots"),
    )
    return stack_cohorts(maps, "all_users", "bots")


def write_hourly_stats(stats: DataFrame, path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append each finished hour's two cohort rows to the stats folder, exactly once."""
    return start_file_sink(stats, path, checkpoint, trigger_once)


def start_closed_hours(events: DataFrame, path: str, checkpoint: str, delay: str = WATERMARK_DELAY, trigger_once: bool = True) -> StreamingQuery:
    """Valid events to the closed-hour rollup, appended to the stats folder."""
    return write_hourly_stats(stream_closed_hours(valid_events(events), delay), path, checkpoint, trigger_once)


# Consumer ------------------------------------------------------------------------------


def start_consumer(
    spark: SparkSession,
    source: KafkaTopic | ParquetFolder,
    root: str,
    checkpoint_root: str,
    delay: str = WATERMARK_DELAY,
    trigger_once: bool = True,
) -> list[StreamingQuery]:
    """Flat events to the five keyed tables, the quarantine and the hourly stats.

    Two queries on their own checkpoints: a stateless ``foreachBatch`` upsert
    of the keyed tables (last arrival wins on read, through the stored
    ``seq``), and the watermarked closed-hour rollup.
    """
    events = read_event_stream(spark, source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid, rejected = split_invalid(batch)
            write_keyed_batch(valid, root, batch_id)
            write_batch(rejected, os.path.join(root, "rejected"), batch_id)
        finally:
            batch.unpersist()

    writer = events.writeStream.foreachBatch(upsert).option(
        "checkpointLocation", os.path.join(checkpoint_root, "keyed")
    )
    keyed_query = _trigger(writer, trigger_once).start()
    stats_query = start_closed_hours(
        events,
        os.path.join(root, "hourly_domain_stats"),
        os.path.join(checkpoint_root, "hourly_domain_stats"),
        delay,
        trigger_once,
    )
    return [keyed_query, stats_query]


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records, one per message."""
    return one_per_seq(spark.read.parquet(os.path.join(root, "rejected")).drop("run", "batch_id"))


def consumer_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, row_count`` of every table the consumer wrote."""
    parts = [
        read_keyed_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in KEYED_TABLES
    ]
    stats_dir = os.path.join(root, "hourly_domain_stats")
    if is_folder(spark, stats_dir):
        stats = spark.read.parquet(stats_dir).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(stats.select(F.lit("hourly_domain_stats").alias("table_name"), "row_count"))
    rejected = read_rejected(spark, root).agg(F.count(F.lit(1)).alias("row_count"))
    parts.append(rejected.select(F.lit("rejected").alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Stateful views ------------------------------------------------------------------------


def stream_hourly_counts(events: DataFrame) -> DataFrame:
    """Counts per hour and domain, all users and bots, in update mode (no event-time watermark)."""
    rows = drop_copies(valid_events(events))
    return (
        rows.select(hour_floor("event_time").alias("time_start"), "domain", "user_is_bot")
        .groupBy("time_start", "domain")
        .agg(F.count(F.lit(1)).alias("page_count"), F.count_if(F.col("user_is_bot")).alias("bot_count"))
        .select("time_start", add_hours("time_start", 1).alias("time_end"), "domain", "page_count", "bot_count")
    )


def stream_latest_state(events: DataFrame) -> DataFrame:
    """Each user's latest page creation, kept in state and emitted in update mode."""
    return keyed.latest_per_user(valid_events(events))


def stream_distinct_domains(events: DataFrame) -> DataFrame:
    """Each new domain, emitted once in append mode; the state is the domain set."""
    return valid_events(events).select("domain").dropDuplicates(["domain"])


def start_update_sink(df: DataFrame, table_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Update mode into batch folders; read back with ``latest_version``. A new checkpoint needs a new table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger_once).start()


def start_page_catalog(events: DataFrame, table_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Each micro-batch upserts its keys: the batch's latest title per page.

    The catalog lives in the table, not in the state store; readers resolve
    each key to its largest ``seq``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(keyed.page_catalog(valid_events(batch)), table_dir, batch_id, sort_by=["domain", "page_id"])

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger_once).start()
