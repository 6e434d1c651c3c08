"""Bursts of page creation.

Time is cut into blocks as long as the greatest pause within a session. All events
of a user in one block then belong together, so each block is reduced to one row
with partial sums, and sessions are built from blocks. However busy a user is, no
task gets more of their rows than there are blocks in the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.operators.validate import one_per_seq

PAUSE_MINUTES = 30


def creation_sessions(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``user_id, session_start, session_end, page_count, domain_count``.

    Events of a user at most ``pause_minutes`` apart are one session, in whatever
    order they arrived.
    """
    pause = pause_minutes * 60_000_000
    micros = F.unix_micros("event_time")
    block = (micros - F.pmod(micros, F.lit(pause))).alias("block")
    by_domain = (
        one_per_seq(events.select("seq", "user_id", "event_time", "domain"))
        .groupBy("user_id", block, "domain")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("pages"))
    )
    blocks = by_domain.groupBy("user_id", "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.collect_list(F.struct("domain", "pages")).alias("domains")
    )
    of_user = Window.partitionBy("user_id").orderBy("block")
    rest = F.unix_micros("first") - F.unix_micros(F.lag("last").over(of_user))
    begins = F.when(rest.isNull() | (rest > pause), F.col("first"))
    sessions = blocks.withColumn("begins", begins).withColumn("session_start", F.last("begins", ignorenulls=True).over(of_user))
    return (
        sessions.select("user_id", "session_start", "last", F.inline("domains"))
        .groupBy("user_id", "session_start", "domain")
        .agg(F.max("last").alias("last"), F.sum("pages").alias("pages"))
        .groupBy("user_id", "session_start")
        .agg(F.max("last").alias("session_end"), F.sum("pages").alias("page_count"), F.count(F.lit(1)).alias("domain_count"))
    )
