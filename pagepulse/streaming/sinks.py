"""Idempotent sinks and their readers.

``foreachBatch`` runs at least once per micro-batch. Writers therefore use a
folder named after the streaming query and the batch, and a retried batch
writes its folder anew. Readers take the union of all batch folders and
resolve it (latest row per key, or one row per seq).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions.json import encode_event_json


def latest_version(rows: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Per key, the row written last by an update-mode query, whose batches are numbered on over restarts."""
    values = [c for c in rows.columns if c not in [*keys, order, "run"]]
    w = F.max_by(F.struct(*values), order).alias("w")
    return rows.groupBy(*keys).agg(w).select(*keys, *[F.col(f"w.{c}").alias(c) for c in values])


def topic_records(events: DataFrame) -> DataFrame:
    """Flat events as topic records: ``seq``, a null key and the JSON value."""
    return events.select("seq", F.lit(None).cast("binary").alias("key"), encode_event_json().alias("value"))


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger_once: bool = True,
    partition_by: list[str] | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append to a Parquet folder with the exactly-once file sink."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode(output_mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def await_query(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
