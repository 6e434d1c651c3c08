"""Reports served from stored tables: the hourly statistics and the merged page and user tables.

Each function first writes the table as the jobs that keep it would, then reads
the report from that table alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.time import add_hours, hour_floor
from pagepulse.operators import rollup
from pagepulse.operators.normalize import read_event_values
from pagepulse.operators.validate import valid_events
from pagepulse.plans import reports, runs
from pagepulse.plans.jobs import write_snapshot
from pagepulse.plans.params import AS_OF, DOMAIN, USER_ID, WATERMARK_MINUTES
from pagepulse.session import work_dir
from pagepulse.sources.tables import events, read_table


def store_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly statistics of all closed hours, written from the records of the event topic."""
    valid = valid_events(read_event_values(read_table(spark, tables_dir, "event_messages")))
    latest = valid.agg(F.max("event_time") - F.expr(f"INTERVAL {WATERMARK_MINUTES} MINUTES")).scalar()
    closed = rollup.hourly_domain_stats(valid.where(add_hours(hour_floor("event_time"), 1) <= latest))
    return write_snapshot(closed, os.path.join(work_dir(spark, "hourly_stats"), "hourly_domain_stats"))


def run_domain_statistics_from_rollup(spark: SparkSession, tables_dir: str, as_of=AS_OF, hours: int = 6) -> DataFrame:
    return reports.domain_statistics(store_hourly_stats(spark, tables_dir), as_of, hours)


def run_bot_statistics_from_rollup(spark: SparkSession, tables_dir: str, as_of=AS_OF, hours: int = 6) -> DataFrame:
    return reports.bot_statistics(store_hourly_stats(spark, tables_dir), as_of, hours)


def run_article_count_from_catalog(spark: SparkSession, tables_dir: str, domain: str = DOMAIN) -> DataFrame:
    """Pages in one domain, those from before the events included."""
    catalog = runs.run_upsert_page_index(spark, tables_dir)
    return reports.article_count(catalog, domain)


def run_page_by_id_from_catalog(spark: SparkSession, tables_dir: str, page_id: int | None = None) -> DataFrame:
    """The pages with one id; by default the smallest that several domains share, or else the smallest."""
    catalog = runs.run_upsert_page_index(spark, tables_dir)
    if page_id is None:
        uses = catalog.groupBy("page_id").agg(F.count("*").alias("domains"))
        page_id = uses.agg(F.min(F.struct(F.col("domains") < 2, "page_id"))["page_id"]).scalar()
    return catalog.where(F.col("page_id") == page_id).select("page_id", "page_title", "domain").orderBy("domain")


def run_pages_by_user_from_table(spark: SparkSession, tables_dir: str, user_id: int | None = None) -> DataFrame:
    """One user's last page; by default of the first user without a page since the users table was exported."""
    table = runs.run_upsert_user_index(spark, tables_dir)
    if user_id is None:
        idle = read_table(spark, tables_dir, "user_index").join(events(spark, tables_dir), "user_id", "left_anti")
        user_id = F.coalesce(idle.agg(F.min("user_id")).scalar(), F.lit(USER_ID))
    return table.where(F.col("user_id") == user_id).select(
        "user_id", "page_id", "page_title", F.col("event_time").alias("time")
    )
