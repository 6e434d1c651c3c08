"""Batch jobs that write tables: the five keyed tables, the date-partitioned
event table, reconciled hourly statistics, merge snapshots and compaction.

Each table has its own folder. Every batch is written to ``run=<run>/batch_id=<n>``
in it, where the run is the streaming query, or a new one for each batch job, so
that no write hides another and a retried streaming batch replaces what it left.
The winning ``seq`` is stored with each row, and readers reduce all batches to
the latest row per key.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.time import hour_floor, report_bounds, to_utc, utc_date
from pagepulse.operators import keyed, rollup
from pagepulse.operators.normalize import normalize_records
from pagepulse.operators.repair import repaired_events
from pagepulse.operators.validate import split_invalid, valid_events, validate_events
from pagepulse.plans import reports
from pagepulse.plans.params import AS_OF
from pagepulse.schemas import SEQ_EVENT_COLUMNS
from pagepulse.session import is_folder, work_dir
from pagepulse.sources.tables import page_creations, raw_messages

KEYED_TABLES = ["domain", "hour", "users", "page_by_id", "domains"]
KEYS = {
    "domain": ["domain", "time"],
    "hour": ["time", "domain"],
    "users": ["user_id"],
    "page_by_id": ["domain", "page_id"],
}


def current_run(spark: SparkSession) -> str:
    """The id of the streaming query whose batch is being written, or a new id outside of one."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or str(uuid.uuid4())


def lay_out(df: DataFrame, partition_by: list[str] | None, sort_by: list[str] | None) -> DataFrame:
    """``df`` with each partition value in few tasks, and sorted as its files shall be."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    order = [*(partition_by or []), *(sort_by or [])]  # a partitioned write would sort again by anything else
    return df.sortWithinPartitions(*order) if order else df


def write_batch(
    df: DataFrame,
    table_dir: str,
    batch_id: int,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    run: str | None = None,
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as one batch of the table and return its folder."""
    path = os.path.join(table_dir, f"run={run or current_run(df.sparkSession)}", f"batch_id={batch_id}")
    writer = lay_out(df, partition_by, sort_by).write.mode("overwrite").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored_batches(spark: SparkSession, table_dir: str, run: str, batch_id: int) -> DataFrame | None:
    """What other batches have written to the table; None if it is new.

    A batch that is written again must not count its own earlier rows as stored.
    """
    if not is_folder(spark, table_dir):
        return None
    return spark.read.parquet(table_dir).where((F.col("run") != run) | (F.col("batch_id") != batch_id))


def not_stored(rows: DataFrame, table_dir: str, run: str, batch_id: int) -> DataFrame:
    """The ``rows`` whose ``seq`` the table does not hold yet, so that ingesting records again adds nothing.

    Only files that reach into the ``seq`` range of ``rows`` are read: none, if all
    records are new.
    """
    stored = stored_batches(rows.sparkSession, table_dir, run, batch_id)
    if stored is None:
        return rows
    span = rows.agg(F.min("seq").alias("low"), F.max("seq").alias("high")).first()
    held = stored.where(F.col("seq").between(span["low"], span["high"])).select("seq")
    return rows.join(held, "seq", "left_anti")


def write_keyed_batch(valid: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's reduction of each keyed table.

    ``domain`` is sorted by (domain, time) and ``hour`` is partitioned by UTC
    date and sorted by (time, domain), so Parquet min/max statistics skip row
    groups on range reads. ``hour`` and ``domains`` hold the same keys as the
    timeline, so they are derived from the timeline just written instead of
    aggregating the events again.
    """
    spark = valid.sparkSession
    timeline_dir = os.path.join(root, "domain")
    written = write_batch(keyed.domain_timeline(valid), timeline_dir, batch_id, sort_by=["domain", "time"])
    timeline = spark.read.parquet(written)
    index = timeline.select("time", "domain", "page_id", "user_is_bot", "seq").withColumn("time_date", utc_date("time"))
    write_batch(index, os.path.join(root, "hour"), batch_id, ["time_date"], ["time", "domain"])
    write_batch(keyed.distinct_domains(timeline), os.path.join(root, "domains"), batch_id)
    write_batch(keyed.latest_per_user(valid), os.path.join(root, "users"), batch_id)
    write_batch(keyed.page_catalog(valid), os.path.join(root, "page_by_id"), batch_id, sort_by=["domain", "page_id"])


def write_keyed_tables(events: DataFrame, root: str) -> None:
    """Fan valid events out to the five keyed tables under ``root``, beside what they hold."""
    write_keyed_batch(valid_events(events), root, 0)


def read_keyed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A keyed table as of now: the latest row per key across all batches."""
    rows = spark.read.parquet(os.path.join(root, name)).drop("run", "batch_id", "time_date")
    if name == "domains":
        return rows.distinct()
    return keyed.reduce_latest(rows, KEYS[name])


def keyed_table_counts(spark: SparkSession, root: str, names: list[str] = KEYED_TABLES) -> DataFrame:
    """``table_name, row_count`` of the keyed tables under ``root``."""
    parts = [
        read_keyed_table(spark, root, name)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_write_keyed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the keyed tables from the landed events; returns their row counts."""
    root = work_dir(spark, "keyed_tables")
    write_keyed_tables(page_creations(spark, tables_dir), root)
    return keyed_table_counts(spark, root)


def reconcile_hours(stats: DataFrame, events: DataFrame, hours: DataFrame, date_column: str | None = None) -> DataFrame:
    """The stats table with the rows of ``hours`` recomputed from all their events.

    ``hours`` has a ``time_start`` column. It holds at most one row per hour of
    the calendar, so it is broadcast. When the events are partitioned by UTC
    date, pass ``date_column`` and the join also prunes their partitions.
    """
    hours = hours.select("time_start").distinct()
    kept = stats.join(F.broadcast(hours), "time_start", "left_anti")
    keys = hours.withColumn("hour_date", utc_date("time_start"))
    tagged = events.withColumn("time_start", hour_floor("event_time"))
    if date_column:
        cond = (tagged[date_column] == keys["hour_date"]) & (tagged["time_start"] == keys["time_start"])
        touched = tagged.join(F.broadcast(keys), cond, "left_semi")
    else:
        touched = tagged.join(F.broadcast(keys.select("time_start")), "time_start", "left_semi")
    recomputed = rollup.hourly_domain_stats(touched.drop("time_start"))
    return kept.unionByName(recomputed)


def reconcile_late_stats(stats: DataFrame, events: DataFrame, date_column: str | None = None) -> DataFrame:
    """Correct a streamed stats table for the events its watermark dropped.

    Only the hours whose streamed totals differ from those of the events are
    recomputed, so it does not matter in which order or batches the stream got
    its events; the other hours keep the rows the stream wrote.
    """
    summed = F.aggregate(F.map_values("statistics"), F.lit(0).cast("long"), lambda total, n: total + n)
    streamed = stats.where(~F.col("bots_only")).select("time_start", summed.alias("streamed"))
    counted = rollup.hourly_domain_counts(events).groupBy("time_start").agg(F.sum("page_count").alias("counted"))
    both = counted.join(streamed, "time_start", "left")
    return reconcile_hours(stats, events, both.where(~F.col("counted").eqNullSafe(F.col("streamed"))), date_column)


# Event table ------------------------------------------------------------------


def write_event_table(valid: DataFrame, table_dir: str, batch_id: int) -> None:
    """Append one batch of valid events to the table partitioned by UTC event date, but for those it holds."""
    run = current_run(valid.sparkSession)
    rows = not_stored(valid, table_dir, run, batch_id).withColumn("event_date", utc_date("event_time"))
    write_batch(rows, table_dir, batch_id, ["event_date"], ["event_time"], run)


def write_rejected(rejected: DataFrame, quarantine_dir: str, batch_id: int) -> None:
    """Append one batch of rejected records to the quarantine."""
    run = current_run(rejected.sparkSession)
    write_batch(not_stored(rejected, quarantine_dir, run, batch_id), quarantine_dir, batch_id, run=run)


def ingest_raw_batch(raw: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Raw topic records to the event table (one row per message) and the quarantine."""
    events = normalize_records(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, rejected = split_invalid(events)
        write_event_table(valid, table_dir, 0)
        write_rejected(rejected, quarantine_dir, 0)
    finally:
        events.unpersist()


def read_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The event table; it holds one row per message, so counts need no de-duplication."""
    return spark.read.parquet(table_dir).drop("run", "batch_id")


def event_table_window(table: DataFrame, start, end) -> DataFrame:
    """Events with ``start <= event_time < end``, reading only the dates involved."""
    start, end = to_utc(start), to_utc(end)
    last_day = (end - dt.timedelta(microseconds=1)).date()
    return table.where(
        F.col("event_date").between(F.lit(start.date()), F.lit(last_day))
        & (F.col("event_time") >= F.lit(start))
        & (F.col("event_time") < F.lit(end))
    )


def run_domain_statistics_from_event_table(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 6) -> DataFrame:
    """Ingest raw records into the date-partitioned event table, then report from it.

    The report reads only the partitions of the dates its hours fall on, and
    skips de-duplication: the table already holds one row per message.
    """
    as_of = AS_OF if as_of is None else as_of
    out = work_dir(spark, "event_table")
    table, quarantine = os.path.join(out, "events"), os.path.join(out, "quarantine")
    ingest_raw_batch(raw_messages(spark, tables_dir), table, quarantine)
    start, end = report_bounds(as_of, hours)
    window = event_table_window(read_event_table(spark, table), start, end)
    return reports.domain_statistics(rollup.hourly_domain_stats(window, unique_seq=True), as_of, hours)


def add_repaired_events(raw: DataFrame, table_dir: str) -> DataFrame:
    """Repair rejected raw records, add them to the event table and return them; a rerun adds nothing."""
    repaired = repaired_events(raw).persist(StorageLevel.MEMORY_AND_DISK)
    write_event_table(repaired.select(*SEQ_EVENT_COLUMNS), table_dir, 0)
    return repaired


def read_quarantine(spark: SparkSession, quarantine_dir: str, table_dir: str) -> DataFrame:
    """The rejected records that no repair has brought into the event table."""
    rejected = spark.read.parquet(quarantine_dir).drop("run", "batch_id")
    return rejected.join(read_event_table(spark, table_dir).select("seq"), "seq", "left_anti")


def run_repair_rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw records, then add those rejected ones whose fields can be read in another form."""
    out, raw = work_dir(spark, "repaired_messages"), raw_messages(spark, tables_dir)
    table = os.path.join(out, "events")
    ingest_raw_batch(raw, table, os.path.join(out, "quarantine"))
    return add_repaired_events(raw, table)


# Snapshots ---------------------------------------------------------------------


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return the table read back.

    Each merge writes a fresh snapshot instead of overwriting the table it
    reads, so rerunning it with the same inputs writes the same rows. An
    existing ``path`` is an error, never replaced.
    """
    writer = lay_out(df, partition_by, sort_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_validated_events(events: DataFrame, valid_dir: str, rejected_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid and rejected messages to separate tables; return both read back."""
    validated = validate_events(events)
    valid = write_snapshot(validated.where(F.col("is_valid")), valid_dir)
    rejected = write_snapshot(validated.where(~F.col("is_valid")), rejected_dir)
    return valid, rejected


def compact_keyed_tables(spark: SparkSession, root: str, snapshot_root: str) -> None:
    """Reduce every keyed table under ``root`` to one row per key in ``snapshot_root``.

    Streams and repeated batch writes leave one folder per batch, and readers
    reduce all of them on every read. Compaction writes the reduced tables as
    batch 0 of a new root; readers switch to it, and the old root is left in
    place for its owner to retire.
    """
    for name in KEYED_TABLES:
        table = read_keyed_table(spark, root, name)
        out = os.path.join(snapshot_root, name)
        if name == "hour":
            write_batch(table.withColumn("time_date", utc_date("time")), out, 0, ["time_date"], ["time", "domain"])
        elif name == "domain":
            write_batch(table, out, 0, sort_by=["domain", "time"])
        elif name == "page_by_id":
            write_batch(table, out, 0, sort_by=["domain", "page_id"])
        else:
            write_batch(table, out, 0)
