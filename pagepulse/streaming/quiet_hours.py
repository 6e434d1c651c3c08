"""Hourly statistics that are stored when the hour ends, even if no further event comes.

The clock is the time at which records reach the topic. Any record moves it, also
one that holds no event: while nothing is created, ``start_heartbeats`` sends one
now and then. Each hour has a timer that stores its statistics when the clock has
passed its end. Records that come later are left to ``reconcile_late_stats``.

Each task counts its records per hour and domain before they are shuffled, so an
hour's state gets a few rows from each task, however busy the hour or a domain is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from pagepulse.functions.time import MICROS_PER_HOUR, add_hours
from pagepulse.operators.normalize import read_event_values
from pagepulse.operators.rollup import stack_cohorts
from pagepulse.operators.validate import is_valid
from pagepulse.streaming.jobs import WATERMARK_DELAY, read_new_records, start_topic_sink, write_hourly_stats
from pagepulse.streaming.sources import KafkaTopic, ParquetFolder

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNTS = pa.schema([("hour", pa.int64()), ("domain", pa.string()), ("pages", pa.int64()), ("bots", pa.int64())])


class HourStatistics(StatefulProcessor):
    """Page and bot counts by domain of one hour, given as hours since 1970."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getMapState("counts", "domain string", "pages long, bots long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        end = (key[0] + 1) * MICROS_PER_HOUR // 1000
        if timerValues.getCurrentWatermarkInMs() < end:  # else the hour is stored already
            if not self.counts.exists():
                self.handle.registerTimer(end)
            for row in rows:
                domain = (row.domain,)
                pages, bots = self.counts.getValue(domain) if self.counts.containsKey(domain) else (0, 0)
                self.counts.updateValue(domain, (pages + row.pages, bots + row.bots))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        counts = {domain[0]: tuple(n) for domain, n in self.counts.iterator()}
        self.counts.clear()
        all_users = {domain: pages for domain, (pages, _) in counts.items()}
        yield Row(hour=key[0], all_users=all_users, bots={domain: bots for domain, (_, bots) in counts.items() if bots})


def _count_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the records that count; the others have moved the clock and are dropped."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).filter(pc.field("counts"))
        summed = rows.group_by(["hour", "domain"]).aggregate([("user_is_bot", "count"), ("user_is_bot", "sum")])
        yield from summed.rename_columns(COUNTS.names).cast(COUNTS).to_batches()


def stream_clock_hours(records: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Flat event records to each ended hour's two rows of statistics, emitted once.

    ``delay`` is how far records of different topic partitions may be out of order.
    """
    hour = F.floor(F.unix_micros("event_time") / F.lit(MICROS_PER_HOUR))
    in_time = F.unix_micros("message_time") < (hour + 1) * MICROS_PER_HOUR
    events = read_event_values(records, keep=("message_time",)).withWatermark("message_time", delay)
    marked = events.select("message_time", hour.alias("hour"), "domain", "user_is_bot", (is_valid() & in_time).alias("counts"))
    counted = marked.mapInArrow(_count_records, "hour long, domain string, pages long, bots long")
    hours = counted.groupBy("hour").transformWithState(
        HourStatistics(), "hour long, all_users map<string,long>, bots map<string,long>", "append", "EventTime"
    )
    start = F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR)
    return stack_cohorts(hours.select(start.alias("time_start"), add_hours(start, 1).alias("time_end"), "all_users", "bots"), "all_users", "bots")


def start_clock_hours(
    spark: SparkSession,
    source: KafkaTopic | ParquetFolder,
    path: str,
    checkpoint: str,
    delay: str = WATERMARK_DELAY,
    trigger_once: bool = True,
) -> StreamingQuery:
    """The event topic to the folder of hourly statistics, each hour stored when the clock has passed it."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # the only store with timers
    try:
        return write_hourly_stats(stream_clock_hours(read_new_records(spark, source), delay), path, checkpoint, trigger_once)
    finally:
        spark.conf.set(STATE_STORE, before)


def heartbeat_records(times: DataFrame) -> DataFrame:
    """Topic records without an event, one for each row of ``number, timestamp``."""
    return times.select(
        (-1 - F.col("number")).alias("seq"),  # events have numbers from 0
        F.lit(None).cast("binary").alias("key"),
        F.lit("{}").cast("binary").alias("value"),
        F.col("timestamp").alias("message_time"),
    )


def start_heartbeats(spark: SparkSession, sink: KafkaTopic | str, checkpoint: str, every_seconds: int = 60) -> StreamingQuery:
    """Send a record without an event to the topic every so often, until stopped."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load().where(F.col("value") % every_seconds == 0)
    return start_topic_sink(heartbeat_records(ticks.withColumnRenamed("value", "number")), sink, checkpoint, trigger_once=False)
