"""Batch access to landed tables.

Every table is Parquet. ``tables_dir`` holds one ``<name>.parquet`` file or
folder per table; readers select only the columns a job needs so the scan
reads just those column chunks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators.validate import valid_events
from pagepulse.schemas import SEQ_EVENT_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The whole table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Full scan of chosen columns of the Parquet table at ``path``."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def page_creations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed flat events, unvalidated."""
    return scan_table(spark, table_path(tables_dir, "page_creations"), SEQ_EVENT_COLUMNS)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed events (replayed copies still present)."""
    return valid_events(page_creations(spark, tables_dir))


def raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the raw topic."""
    return read_table(spark, tables_dir, "raw_messages")


def feed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server-sent frames as received."""
    return read_table(spark, tables_dir, "feed_frames")
