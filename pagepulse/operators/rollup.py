"""Hourly per-domain rollups.

An hour is ``[h, h + 1h)`` of event time in UTC. Counts are of messages: a
replayed copy (same ``seq``) counts once, a repeated message with a new
``seq`` counts again. The counting path is: project the few needed columns,
drop copies, then aggregate with partial counts before the shuffle, so even a
domain holding a large share of all rows arrives at its reducer pre-summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.time import add_hours, hour_floor
from pagepulse.operators.validate import one_per_seq


def _counted_rows(events: DataFrame, unique_seq: bool, *extra: str) -> DataFrame:
    rows = events.select("seq", hour_floor("event_time").alias("time_start"), "domain", *extra)
    return rows if unique_seq else one_per_seq(rows)


def hour_domain_counts(events: DataFrame, unique_seq: bool = False) -> DataFrame:
    """``time_start, domain, page_count, bot_count`` in one pass."""
    return _counted_rows(events, unique_seq, "user_is_bot").groupBy("time_start", "domain").agg(
        F.count(F.lit(1)).alias("page_count"),
        F.count_if(F.col("user_is_bot")).alias("bot_count"),
    )


def hourly_domain_counts(events: DataFrame, unique_seq: bool = False) -> DataFrame:
    """Events per hour and domain, bots included."""
    return (
        _counted_rows(events, unique_seq)
        .groupBy("time_start", "domain")
        .agg(F.count(F.lit(1)).alias("page_count"))
        .select("time_start", add_hours("time_start", 1).alias("time_end"), "domain", "page_count")
    )


def hourly_bot_counts(events: DataFrame, unique_seq: bool = False) -> DataFrame:
    """Bot events per hour and domain; a domain without bot events is absent."""
    return (
        _counted_rows(events.where(F.col("user_is_bot")), unique_seq)
        .groupBy("time_start", "domain")
        .agg(F.count(F.lit(1)).alias("bot_count"))
        .select("time_start", add_hours("time_start", 1).alias("time_end"), "domain", "bot_count")
    )


def stats_from_counts(counts: DataFrame) -> DataFrame:
    """Per-hour counts to the stats table's two rows per hour.

    ``counts`` has ``time_start, domain, page_count, bot_count``. The all-users
    map holds every domain; the bots-only map holds domains with bot events and
    is empty, but present, when the hour has none. Maps are bounded by the
    number of domains, so building them in one task per hour is safe.
    """
    entry_type = "array<struct<domain:string,n:bigint>>"
    per_hour = counts.groupBy("time_start").agg(
        F.array_sort(F.collect_list(F.struct(F.col("domain"), F.col("page_count").alias("n")))).alias("all_entries"),
        F.array_sort(
            F.collect_list(F.when(F.col("bot_count") > 0, F.struct(F.col("domain"), F.col("bot_count").alias("n"))))
        )
        .cast(entry_type)
        .alias("bot_entries"),
    )
    maps = per_hour.select(
        "time_start",
        add_hours("time_start", 1).alias("time_end"),
        F.map_from_entries("all_entries").alias("all_users"),
        F.map_from_entries("bot_entries").alias("bots"),
    )
    return stack_cohorts(maps, "all_users", "bots")


def hourly_domain_stats(events: DataFrame, unique_seq: bool = False) -> DataFrame:
    """Two rows per hour with events: all users and bots only, domain -> count."""
    return stats_from_counts(hour_domain_counts(events, unique_seq))


def stack_cohorts(hours: DataFrame, all_users: str, bots: str) -> DataFrame:
    """Two tagged rows per hour from its all-users and bots-only map columns.

    One pass: ``inline`` of a two-element array, rather than a union that would
    read the hours twice.
    """
    both = F.array(
        F.struct(F.lit(False).alias("bots_only"), F.col(all_users).alias("statistics")),
        F.struct(F.lit(True).alias("bots_only"), F.col(bots).alias("statistics")),
    )
    return hours.select("time_start", "time_end", F.inline(both))


def merge_hourly_stats(stats: DataFrame) -> DataFrame:
    """Sum the maps key by key across hours, per cohort; totals above zero only."""
    return (
        stats.select("bots_only", F.explode("statistics").alias("domain", "n"))
        .groupBy("bots_only", "domain")
        .agg(F.sum("n").cast("long").alias("page_count"))
        .where(F.col("page_count") > 0)
    )


def stats_to_counts(stats: DataFrame) -> DataFrame:
    """Stats rows back to long form ``time_start, time_end, bots_only, domain, page_count``."""
    return stats.select("time_start", "time_end", "bots_only", F.explode("statistics").alias("domain", "page_count"))
