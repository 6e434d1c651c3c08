"""Merge new events into tables exported before them.

Exports predate every event, so any key with events takes the event side.
Each merge is one full outer join on the table key. Exports hold each key
once. The event side comes out of its own ``groupBy`` on that key already
hash-partitioned, so only the export side is shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.operators.keyed import distinct_domains, latest_per_user, page_catalog


def upsert_page_index(page_index: DataFrame, events: DataFrame) -> DataFrame:
    """``domain, page_id, page_title, from_events``; last write wins per page."""
    new = page_catalog(events).select("domain", "page_id", F.col("page_title").alias("new_title"), F.lit(True).alias("hit"))
    old = page_index.select("domain", "page_id", F.col("page_title").alias("old_title"))
    merged = new.join(old, ["domain", "page_id"], "full_outer")
    from_events = F.coalesce(F.col("hit"), F.lit(False))
    return merged.select(
        "domain",
        "page_id",
        F.when(from_events, F.col("new_title")).otherwise(F.col("old_title")).alias("page_title"),
        from_events.alias("from_events"),
    )


def upsert_user_index(user_index: DataFrame, events: DataFrame) -> DataFrame:
    """``user_id, user_name, event_time, page_id, page_title, from_events``."""
    value_cols = ["user_name", "event_time", "page_id", "page_title"]
    new = latest_per_user(events).select(
        "user_id", F.struct(*value_cols).alias("new"), F.lit(True).alias("hit")
    )
    old = user_index.select("user_id", F.struct(*value_cols).alias("old"))
    merged = new.join(old, "user_id", "full_outer")
    from_events = F.coalesce(F.col("hit"), F.lit(False))
    picked = F.when(from_events, F.col("new")).otherwise(F.col("old"))
    return merged.select("user_id", picked.alias("v"), from_events.alias("from_events")).select(
        "user_id", *[F.col(f"v.{c}").alias(c) for c in value_cols], "from_events"
    )


def upsert_domain_index(domain_index: DataFrame, events: DataFrame) -> DataFrame:
    """``domain, in_index``: the known-domain set grown by new event domains."""
    new = distinct_domains(events)
    old = domain_index.select("domain", F.lit(True).alias("in_index"))
    return new.join(old, "domain", "full_outer").select(
        "domain", F.coalesce(F.col("in_index"), F.lit(False)).alias("in_index")
    )
