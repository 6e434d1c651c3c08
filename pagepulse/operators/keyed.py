"""Last-write-wins keyed tables.

On every key the event that arrived last (largest ``seq``) wins, whatever its
event time. Each table is one ``groupBy(key).agg(max_by(..., seq))``: partial
aggregates are combined before the shuffle, so a hot key (user 0, a busy bot,
a large domain) reaches the reducer as one row per map task. Replayed copies
share their ``seq`` and content, so they need no de-duplication here.

The winning ``seq`` is kept, so a table can be reduced again: per-batch tables
union and reduce to the same result as reducing all events at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def domain_timeline(events: DataFrame) -> DataFrame:
    """One row per ``(domain, time)``: page and bot flag of the last arrival."""
    return (
        events.groupBy("domain", F.col("event_time").alias("time"))
        .agg(
            F.max_by("page_id", "seq").alias("page_id"),
            F.max_by("user_is_bot", "seq").alias("user_is_bot"),
            F.max("seq").alias("seq"),
        )
        .select("domain", "time", "page_id", "user_is_bot", "seq")
    )


def time_index(events: DataFrame) -> DataFrame:
    """The timeline's rows, time first, for time-range reads."""
    return domain_timeline(events).select("time", "domain", "page_id", "user_is_bot", "seq")


def latest_per_user(events: DataFrame) -> DataFrame:
    """Each user's last page creation to arrive; all anonymous users are user 0."""
    latest = F.max_by(F.struct("user_name", "event_time", "page_id", "page_title", "seq"), "seq")
    return (
        events.groupBy("user_id")
        .agg(latest.alias("w"))
        .select("user_id", "w.user_name", "w.event_time", "w.page_id", "w.page_title", "w.seq")
    )


def page_catalog(events: DataFrame) -> DataFrame:
    """Latest title per ``(domain, page_id)``; a page id is unique only within a domain."""
    return events.groupBy("domain", "page_id").agg(
        F.max_by("page_title", "seq").alias("page_title"),
        F.max("seq").alias("seq"),
    )


def distinct_domains(events: DataFrame) -> DataFrame:
    """Domains in which pages were created, compared exactly."""
    return events.select("domain").distinct()


def count_pages(catalog: DataFrame) -> DataFrame:
    """Row count of a page catalog, hence its distinct pages; one row even when empty."""
    return catalog.agg(F.count(F.lit(1)).alias("article_count"))


def reduce_latest(table: DataFrame, keys: list[str]) -> DataFrame:
    """Reduce a keyed table that may hold several rows per key to the latest one."""
    values = [c for c in table.columns if c not in keys]
    winner = F.max_by(F.struct(*values), "seq").alias("w")
    return table.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"w.{c}").alias(c) for c in values])
