"""An event table that holds each source event once, and grows without being rewritten.

The feed repeats events after a reconnect. Each batch of new records is compared
with the stored ones by the event's id. The stored files carry Bloom filters of
their ids, so for a batch of usual size only those files are read that may hold
one of its ids.

Of the records of one event, the first to arrive (smallest ``seq``) stands for it.
If it comes in a later batch than another, the table takes it, and the ``seq`` of
the other is noted as replaced. Readers leave replaced rows out.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.time import utc_date
from pagepulse.plans.jobs import current_run, stored_batches, write_batch

# Beyond so many ids, almost every file holds one of them; the id column is then read whole.
IDS_LOOKED_UP = 10_000
ID_FILTERS = {
    "parquet.bloom.filter.enabled#event_key": "true",
    "parquet.bloom.filter.fpp#event_key": "0.000001",  # so that 10,000 ids together seldom hit a file by chance
    "parquet.bloom.filter.max.bytes": str(8 << 20),
    "parquet.bloom.filter.adaptive.enabled": "true",  # small files get small filters
    "parquet.bloom.filter.candidates.number#event_key": "14",
}


def _by_key(events: DataFrame) -> DataFrame:
    """One row per event; a record without an ``event_id`` is an event of its own."""
    own = F.concat(F.lit("seq:"), F.col("seq").cast("string"))
    key = F.coalesce(F.concat(F.lit("id:"), F.col("event_id")), own).alias("event_key")
    return events.groupBy(key).agg(F.min_by(F.struct(*events.columns), "seq").alias("first")).select("event_key", "first.*")


def stored_keys(table: DataFrame, keys: list[str] | None) -> DataFrame:
    """``event_key, seq`` of stored rows; only those with one of ``keys``, if given."""
    rows = table.select("event_key", "seq")
    return rows if keys is None else rows.where(F.col("event_key").isin(keys))


def add_unique_events(valid: DataFrame, root: str, batch_id: int, ids_looked_up: int = IDS_LOOKED_UP) -> None:
    """Append those of the ``valid`` events (with ``event_id``) that the table under ``root`` does not hold.

    Writing the same batch of the same run again replaces what it wrote.
    """
    spark = valid.sparkSession
    rows, replaced = os.path.join(root, "events"), os.path.join(root, "replaced")
    run = current_run(spark)
    new = _by_key(valid).withColumn("event_date", utc_date("event_time")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table = stored_batches(spark, rows, run, batch_id)
        late = None
        if table is not None:
            few = [row["event_key"] for row in new.select("event_key").limit(ids_looked_up + 1).collect()]
            held = stored_keys(table, few if len(few) <= ids_looked_up else None)
            met = new.select("event_key", F.col("seq").alias("new_seq")).join(held, "event_key")
            met = met.persist(StorageLevel.MEMORY_AND_DISK)
            late = met.where(F.col("new_seq") < F.col("seq")).select("seq")
            new_rows = new.join(met.where(F.col("new_seq") >= F.col("seq")).select("event_key"), "event_key", "left_anti")
        else:
            new_rows = new
        write_batch(new_rows, rows, batch_id, ["event_date"], ["event_time"], run, ID_FILTERS)
        write_batch(spark.createDataFrame([], "seq long") if late is None else late.distinct(), replaced, batch_id, run=run)
        if late is not None:
            met.unpersist()
    finally:
        new.unpersist()


def read_unique_events(spark: SparkSession, root: str) -> DataFrame:
    """The table as of now, each event once."""
    replaced = spark.read.parquet(os.path.join(root, "replaced")).select("seq")
    events = spark.read.parquet(os.path.join(root, "events")).drop("run", "batch_id", "event_key")
    return events.join(replaced, "seq", "left_anti")
