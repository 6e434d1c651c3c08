"""Streaming sources: topic records and landed event files.

A topic source is either Kafka or a folder of Parquet files holding topic
records (``seq, topic_part, topic_offset, message_time, key, value``). Both
are read from the earliest record, and lost offsets do not fail the query.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.schemas import EVENT_SCHEMA, FEED_FRAME_SCHEMA, TOPIC_RECORD_SCHEMA
from pagepulse.session import is_folder

# Kafka has no single arrival counter across partitions. Records are ordered by the
# millisecond in which they reached the topic, then by the low bits of their offset
# (more than a partition takes in a millisecond), then by partition.
KAFKA_OFFSET_BITS = 12
KAFKA_PARTITION_BITS = 9


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class ParquetFolder:
    """Parquet files in ``folder``; ``pattern`` selects which file names belong."""

    folder: str
    pattern: str | None = None
    max_files_per_trigger: int | None = None


def parquet_table_source(spark: SparkSession, tables_dir: str, name: str) -> ParquetFolder:
    """The landed table ``<name>.parquet`` as a stream source (file or folder)."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    if is_folder(spark, path):
        return ParquetFolder(path)
    return ParquetFolder(tables_dir, f"{name}.parquet")


def _read_parquet_stream(spark: SparkSession, source: ParquetFolder, schema: T.StructType) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if source.pattern:
        reader = reader.option("pathGlobFilter", source.pattern)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    return reader.parquet(source.folder)


def read_topic_stream(spark: SparkSession, source: KafkaTopic | ParquetFolder) -> DataFrame:
    """Topic records from the earliest offset, as ``TOPIC_RECORD_SCHEMA`` columns."""
    if isinstance(source, ParquetFolder):
        return _read_parquet_stream(spark, source, TOPIC_RECORD_SCHEMA)
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", source.bootstrap_servers)
        .option("subscribe", source.topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
        .options(**source.options)
        .load()
    )
    return kafka_records(raw)


def kafka_records(raw: DataFrame) -> DataFrame:
    """Records as Kafka's reader gives them, as ``TOPIC_RECORD_SCHEMA`` columns."""
    arrival = F.shiftleft(F.unix_millis("timestamp"), KAFKA_OFFSET_BITS) + F.pmod("offset", F.lit(1 << KAFKA_OFFSET_BITS))
    return raw.select(
        (F.shiftleft(arrival, KAFKA_PARTITION_BITS) + F.col("partition")).alias("seq"),
        F.col("partition").alias("topic_part"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("message_time"),
        "key",
        "value",
    )


def read_event_table_stream(spark: SparkSession, source: ParquetFolder) -> DataFrame:
    """Landed flat events (``seq`` plus the seven columns) as a stream."""
    return _read_parquet_stream(spark, source, EVENT_SCHEMA)


def read_frame_stream(spark: SparkSession, source: ParquetFolder) -> DataFrame:
    """Received feed frames (``seq, event, frame_id, data, received_at``) as a stream."""
    return _read_parquet_stream(spark, source, FEED_FRAME_SCHEMA)
