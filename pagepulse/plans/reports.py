"""The eight reports, as flat DataFrames, and their response shapes.

Hourly reports read the hourly statistics table; user and page reports read
events (or, for the as-written variants, the latest-event-per-user table).
Time bounds are computed once on the driver from ``as_of`` and enter the plan
as literals, so the event-time filters reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.nested import map_to_singletons, nest_records
from pagepulse.functions.time import hour_label, report_bounds, ts_lit
from pagepulse.operators.keyed import count_pages
from pagepulse.operators.filters import filter_by_key, filter_time_range, filter_trailing_hours
from pagepulse.operators.rollup import merge_hourly_stats, stats_to_counts
from pagepulse.operators.users import top_users_with_titles, user_page_counts
from pagepulse.operators.validate import one_per_seq


def domain_statistics(stats: DataFrame, as_of: dt.datetime | str | None = None, hours: int = 6) -> DataFrame:
    """Pages per domain for each complete hour of ``[H - hours, H)``, oldest first."""
    rows = filter_trailing_hours(stats.where(~F.col("bots_only")), as_of, hours)
    counts = stats_to_counts(rows).select(
        "time_start", "time_end", "domain", F.col("page_count").cast("long").alias("page_count")
    )
    return order_by_hour(counts)


def bot_statistics(stats: DataFrame, as_of: dt.datetime | str | None = None, hours: int = 6) -> DataFrame:
    """Bot-created pages per domain summed over ``[H - hours, H)``, with those bounds."""
    start, end = report_bounds(as_of, hours)
    rows = filter_trailing_hours(stats.where(F.col("bots_only")), as_of, hours)
    return merge_hourly_stats(rows).select(
        ts_lit(start).alias("time_start"),
        ts_lit(end).alias("time_end"),
        "domain",
        F.col("page_count").alias("created_by_bots"),
    )


def top_users(
    events: DataFrame,
    as_of: dt.datetime | str | None = None,
    k: int = 20,
    hours: int = 6,
    lag_hours: int = 1,
    unique_seq: bool = False,
) -> DataFrame:
    """The ``k`` busiest users in ``[H - hours - lag, H - lag]``, with their titles."""
    start, end = report_bounds(as_of, hours, lag_hours)
    ranked = top_users_with_titles(filter_time_range(events, start, end), k, unique_seq)
    return ranked.orderBy(F.col("page_count").desc(), "user_id").select(
        "user_id",
        "user_name",
        ts_lit(start).alias("time_start"),
        ts_lit(end).alias("time_end"),
        "page_titles",
        "page_count",
    )


def list_domains(events: DataFrame) -> DataFrame:
    """Every domain with a created page, in code-point order."""
    return events.select("domain").distinct().orderBy("domain")


def pages_by_user(events: DataFrame, user_id: int) -> DataFrame:
    """All pages one user created: ``user_id, seq, page_id, page_title, time``."""
    rows = filter_by_key(events, user_id=user_id).select(
        "user_id", "seq", "page_id", "page_title", F.col("event_time").alias("time")
    )
    return one_per_seq(rows)


def article_count(events: DataFrame, domain: str) -> DataFrame:
    """One row: distinct pages created in ``domain``; 0 when there are none."""
    return count_pages(filter_by_key(events, domain=domain).select("page_id").distinct()).select(
        F.lit(domain).alias("domain"), "article_count"
    )


def page_by_id(events: DataFrame, page_id) -> DataFrame:
    """Every page with this id, one per domain, with its latest title, by domain."""
    matches = events.where(F.col("page_id") == (page_id if hasattr(page_id, "alias") else F.lit(page_id)))
    return (
        matches.groupBy("domain")
        .agg(F.max_by("page_title", "seq").alias("page_title"), F.first("page_id").alias("page_id"))
        .select("page_id", "page_title", "domain")
        .orderBy("domain")
    )


def order_by_hour(hourly: DataFrame) -> DataFrame:
    """Oldest hour first, domains in code-point order within an hour."""
    return hourly.orderBy("time_start", *(["domain"] if "domain" in hourly.columns else []))


def first_match(rows: DataFrame, *order_by: str) -> DataFrame:
    """The first row by ``order_by``, or nothing."""
    return rows.orderBy(*order_by).limit(1)


def active_users(events: DataFrame, start, end, unique_seq: bool = False) -> DataFrame:
    """Users with a page in ``[start, end]`` (both included) and their counts there."""
    return user_page_counts(filter_time_range(events, start, end), unique_seq).select(
        "user_id", "user_name", "page_count"
    )


def domain_statistics_nested(stats: DataFrame, as_of: dt.datetime | str | None = None, hours: int = 6) -> DataFrame:
    """Response shape of the hourly report: labels and single-entry maps per hour."""
    rows = filter_trailing_hours(stats.where(~F.col("bots_only") & (F.size("statistics") > 0)), as_of, hours)
    return rows.orderBy("time_start").select(
        hour_label("time_start").alias("time_start"),
        hour_label("time_end").alias("time_end"),
        map_to_singletons("statistics").alias("statistics"),
    )


def bot_statistics_nested(stats: DataFrame, as_of: dt.datetime | str | None = None, hours: int = 6) -> DataFrame:
    """Response shape of the bot report: one row with a sorted list of pairs."""
    start, end = report_bounds(as_of, hours)
    pairs = bot_statistics(stats, as_of, hours)
    nested = nest_records(F.col("domain"), F.col("created_by_bots").cast("long").alias("created_by_bots"))
    return pairs.agg(nested.alias("statistics")).select(
        hour_label(ts_lit(start)).alias("time_start"),
        hour_label(ts_lit(end)).alias("time_end"),
        "statistics",
    )


def top_users_nested(events: DataFrame, as_of: dt.datetime | str | None = None, k: int = 20) -> DataFrame:
    """Response shape of the top users: labels instead of times."""
    top = top_users(events, as_of, k)
    return top.withColumns({name: hour_label(name) for name in ("time_start", "time_end")})


def list_domains_nested(events: DataFrame) -> DataFrame:
    """Response shape of the domain list: one row with all domains in order."""
    return events.agg(F.array_sort(F.collect_set("domain")).alias("domains"))


def pages_by_user_nested(events: DataFrame, user_id: int) -> DataFrame:
    """Response shape of a user's pages: one row with the list in time order."""
    entry = F.struct("time", "seq", "page_id", "page_title")
    pages = pages_by_user(events, user_id).agg(F.array_sort(F.collect_list(entry)).alias("pages"))
    shaped = F.transform("pages", lambda page: F.struct(page["page_id"], page["page_title"], page["time"]))
    named = shaped.cast("array<struct<page_id:bigint,page_title:string,time:timestamp>>")
    return pages.select(F.lit(user_id).cast("long").alias("user_id"), named.alias("pages"))
