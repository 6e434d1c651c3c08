"""Runnable batch reports over a folder of landed tables.

Each ``run_*`` function takes a session and the folder holding the tables
(``page_creations.parquet``, ``raw_messages.parquet``, ...) and returns the
report's DataFrame. Report parameters default to the standard values of
``pagepulse.plans.params`` and can be passed by keyword.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.json import encode_event_json
from pagepulse.functions.time import report_bounds, utc_date
from pagepulse.operators import creators, history, keyed, lateness, merge, retention, rollup, sessions, titles, users
from pagepulse.operators.changes import table_changes
from pagepulse.operators.filters import filter_bots, filter_time_range, filter_nonempty_stats
from pagepulse.operators.frames import keep_message_frames, keep_valid_json, land_feed_frames
from pagepulse.operators.inventory import field_inventory
from pagepulse.operators.normalize import decode_payload, event_time_texts, normalize_events, normalize_records, read_event_values
from pagepulse.operators.unusual import unusual_hours
from pagepulse.operators.validate import (
    one_per_seq,
    rejected_field_counts,
    split_invalid,
    valid_events,
    validate_events,
)
from pagepulse.plans import jobs, reports
from pagepulse.plans.jobs import write_snapshot, write_validated_events
from pagepulse.plans.params import AS_OF, DOMAIN, RANGE_END, RANGE_START, USER_ID, WATERMARK_MINUTES
from pagepulse.session import work_dir
from pagepulse.sources.tables import events, feed_frames, page_creations, raw_messages, read_table


def window_events(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    """Valid events with ``start <= event_time < end``, filtered in the scan."""
    ev = events(spark, tables_dir)
    return ev.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))


# Hourly rollups ------------------------------------------------------------


def run_hourly_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.hourly_domain_counts(events(spark, tables_dir))


def run_hourly_bot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.hourly_bot_counts(events(spark, tables_dir))


def run_hourly_domain_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.hourly_domain_stats(events(spark, tables_dir))


def run_merge_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.merge_hourly_stats(rollup.hourly_domain_stats(events(spark, tables_dir)))


def run_trailing_hour_stats(spark: SparkSession, tables_dir: str, as_of=AS_OF, hours: int = 6) -> DataFrame:
    """Stats rows of the complete hours before ``as_of``; only those hours are read."""
    start, end = report_bounds(as_of, hours)
    return rollup.hourly_domain_stats(window_events(spark, tables_dir, start, end))


def run_nonempty_hour_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_nonempty_stats(rollup.hourly_domain_stats(events(spark, tables_dir)))


def closed_hour_limit(ev: DataFrame, delay_minutes: int = WATERMARK_MINUTES) -> Column:
    """Scalar: the watermark after all events, ``max(event_time) - delay``."""
    latest = ev.agg(F.max("event_time").alias("m")).scalar()
    return latest - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")


def run_reconcile_late_events(spark: SparkSession, tables_dir: str, delay_minutes: int = WATERMARK_MINUTES) -> DataFrame:
    """Every closed hour as it stands after reconciliation with all valid events.

    The streaming rollup first writes the closed hours it saw; the hours that
    hold late events are then recomputed from the events, and their rows
    replace the streamed ones in a new snapshot of the stats table.
    """
    from pagepulse.streaming.runs import run_stream_closed_hours

    ev = events(spark, tables_dir)
    streamed = run_stream_closed_hours(spark, tables_dir)
    fixed = jobs.reconcile_late_stats(streamed, ev)
    closed = fixed.where(F.col("time_end") <= closed_hour_limit(ev, delay_minutes))
    return jobs.write_snapshot(closed, os.path.join(work_dir(spark, "reconciled_stats"), "stats"))


def run_late_events(spark: SparkSession, tables_dir: str, delay_minutes: int = WATERMARK_MINUTES) -> DataFrame:
    return lateness.late_events(events(spark, tables_dir), delay_minutes)


def run_late_hour_counts(spark: SparkSession, tables_dir: str, delay_minutes: int = WATERMARK_MINUTES) -> DataFrame:
    """Hours and domains a streaming rollup undercounts, with the missed events."""
    return lateness.late_hour_counts(lateness.late_events(events(spark, tables_dir), delay_minutes))


def run_arrival_delay_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events reach the raw topic, per domain: how long a rollup should wait for them."""
    records = valid_events(normalize_events(raw_messages(spark, tables_dir), keep=("seq", "message_time")))
    counts = lateness.delay_counts(records)
    stored = write_snapshot(counts, os.path.join(work_dir(spark, "arrival_delays"), "counts"))
    return lateness.delay_quantiles(stored)


# Creators and pages over time --------------------------------------------------


def run_creator_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New page creators by first week, and how many create pages again in later weeks."""
    return retention.creator_retention(events(spark, tables_dir), read_table(spark, tables_dir, "user_index"))


def run_page_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title each page has had, from the exported page table on."""
    return history.page_title_history(read_table(spark, tables_dir, "page_index"), events(spark, tables_dir))


def run_creation_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's bursts of page creation."""
    return sessions.creation_sessions(events(spark, tables_dir))


def run_creators_in_any_range(spark: SparkSession, tables_dir: str, as_of=AS_OF, ranges=(6, 24, 168)) -> DataFrame:
    """Distinct and new page creators per domain over several spans of hours, all answered from one table of sketches."""
    path = os.path.join(work_dir(spark, "creators"), "sketches")
    stored = write_snapshot(creators.hourly_creator_sketches(events(spark, tables_dir)), path, sort_by=["time_start"])
    return reduce(DataFrame.unionByName, [creators.creators_in_range(stored, as_of, hours) for hours in ranges])


def run_page_titles_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title each page had just before each event of the event topic: new pages have none."""
    created = valid_events(read_event_values(read_table(spark, tables_dir, "event_messages")))
    return titles.page_titles_at(created, events(spark, tables_dir), read_table(spark, tables_dir, "page_index"))


def run_frequent_titles(spark: SparkSession, tables_dir: str, one_in: int = 10_000) -> DataFrame:
    """Titles that more than one page in 10,000 carries now: placeholders and mass-produced pages."""
    return titles.frequent_titles(run_upsert_page_index(spark, tables_dir), one_in)


def run_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would change if a page table rebuilt from the events replaced the exported one."""
    path = os.path.join(work_dir(spark, "rebuilt_pages"), "page_by_id")
    rebuilt = write_snapshot(keyed.page_catalog(events(spark, tables_dir)), path, sort_by=["domain", "page_id"])
    return table_changes(read_table(spark, tables_dir, "page_index"), rebuilt)


def run_unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with far more new pages than usual in a domain, such as imports or floods of spam."""
    return unusual_hours(events(spark, tables_dir))


# Keyed tables ----------------------------------------------------------------


def run_domain_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timeline, written sorted by (domain, time) and read back."""
    path = os.path.join(work_dir(spark, "domain_timeline"), "domain")
    return write_snapshot(keyed.domain_timeline(events(spark, tables_dir)), path, sort_by=["domain", "time"])


def run_time_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time index, written partitioned by UTC date and sorted by (time, domain)."""
    path = os.path.join(work_dir(spark, "time_index"), "hour")
    index = keyed.time_index(events(spark, tables_dir)).withColumn("time_date", utc_date("time"))
    written = write_snapshot(index, path, partition_by=["time_date"], sort_by=["time", "domain"])
    return written.select("time", "domain", "page_id", "user_is_bot", "seq")


def run_latest_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.latest_per_user(events(spark, tables_dir))


def run_page_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.page_catalog(events(spark, tables_dir))


def run_distinct_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.distinct_domains(events(spark, tables_dir))


def run_upsert_page_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page export merged with new events, written as a new snapshot."""
    merged = merge.upsert_page_index(read_table(spark, tables_dir, "page_index"), events(spark, tables_dir))
    return write_snapshot(merged, os.path.join(work_dir(spark, "page_index"), "page_by_id"), sort_by=["domain", "page_id"])


def run_upsert_user_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users export merged with new events, written as a new snapshot."""
    merged = merge.upsert_user_index(read_table(spark, tables_dir, "user_index"), events(spark, tables_dir))
    return write_snapshot(merged, os.path.join(work_dir(spark, "user_index"), "users"))


def run_upsert_domain_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known-domain set grown by new event domains, written as a new snapshot."""
    merged = merge.upsert_domain_index(read_table(spark, tables_dir, "domain_index"), events(spark, tables_dir))
    return write_snapshot(merged, os.path.join(work_dir(spark, "domain_index"), "domains"))


# Users and pages ---------------------------------------------------------------


def run_user_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_page_counts(events(spark, tables_dir))


def run_user_page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_page_titles(events(spark, tables_dir))


def run_user_page_title_pages(spark: SparkSession, tables_dir: str, page_size: int = 1000) -> DataFrame:
    """Each user's titles in time order, in pages of at most ``page_size``."""
    return users.user_page_title_pages(events(spark, tables_dir), page_size)


def run_top_users_all_time(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return users.top_k_by_count(users.user_page_counts(events(spark, tables_dir)), k)


def run_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pages per domain; copies need no removal for a distinct count."""
    return (
        events(spark, tables_dir)
        .groupBy("domain")
        .agg(F.count_distinct("page_id").cast("long").alias("article_count"))
    )


# Relative standard deviation of the distinct-page estimate; five standard
# deviations stay inside a 5% error bound.
APPROX_RSD = 0.01


def run_approx_article_counts(spark: SparkSession, tables_dir: str, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct pages per domain, one sketch per domain."""
    return (
        events(spark, tables_dir)
        .groupBy("domain")
        .agg(F.approx_count_distinct("page_id", rsd).cast("double").alias("article_count_estimate"))
    )


# The eight reports ---------------------------------------------------------------


def run_domain_statistics(spark: SparkSession, tables_dir: str, as_of=AS_OF, hours: int = 6) -> DataFrame:
    return reports.domain_statistics(run_trailing_hour_stats(spark, tables_dir, as_of, hours), as_of, hours)


def run_bot_statistics(spark: SparkSession, tables_dir: str, as_of=AS_OF, hours: int = 6) -> DataFrame:
    return reports.bot_statistics(run_trailing_hour_stats(spark, tables_dir, as_of, hours), as_of, hours)


def run_domain_statistics_nested(spark: SparkSession, tables_dir: str, as_of=AS_OF, hours: int = 6) -> DataFrame:
    return reports.domain_statistics_nested(run_trailing_hour_stats(spark, tables_dir, as_of, hours), as_of, hours)


def run_bot_statistics_nested(spark: SparkSession, tables_dir: str, as_of=AS_OF, hours: int = 6) -> DataFrame:
    return reports.bot_statistics_nested(run_trailing_hour_stats(spark, tables_dir, as_of, hours), as_of, hours)


def run_top_users(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 20) -> DataFrame:
    return reports.top_users(events(spark, tables_dir), as_of, k)


def run_top_users_latest(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 20) -> DataFrame:
    latest = keyed.latest_per_user(events(spark, tables_dir))
    return reports.top_users(latest, as_of, k, unique_seq=True)


def run_list_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.list_domains(events(spark, tables_dir))


def run_pages_by_user(spark: SparkSession, tables_dir: str, user_id: int = USER_ID) -> DataFrame:
    return reports.pages_by_user(events(spark, tables_dir), user_id)


def run_pages_by_user_latest(spark: SparkSession, tables_dir: str, user_id: int = USER_ID) -> DataFrame:
    latest = keyed.latest_per_user(events(spark, tables_dir).where(F.col("user_id") == F.lit(user_id)))
    return reports.pages_by_user(latest, user_id).select("user_id", "page_id", "page_title", "time")


def run_article_count(spark: SparkSession, tables_dir: str, domain: str = DOMAIN) -> DataFrame:
    return reports.article_count(events(spark, tables_dir), domain)


def default_lookup_page_id(ev: DataFrame) -> Column:
    """Scalar: the smallest page id used in two or more domains, else the first event's page."""
    shared = (
        ev.groupBy("page_id")
        .agg(F.count_distinct("domain").alias("n"))
        .where(F.col("n") >= 2)
        .agg(F.min("page_id"))
        .scalar()
    )
    earliest = ev.agg(F.min_by("page_id", "seq")).scalar()
    return F.coalesce(shared, earliest)


def run_page_by_id(spark: SparkSession, tables_dir: str, page_id: int | None = None) -> DataFrame:
    ev = events(spark, tables_dir)
    return reports.page_by_id(ev, default_lookup_page_id(ev) if page_id is None else page_id)


def run_page_by_id_first(spark: SparkSession, tables_dir: str, page_id: int | None = None) -> DataFrame:
    return reports.first_match(run_page_by_id(spark, tables_dir, page_id), "domain")


def run_active_users(spark: SparkSession, tables_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return reports.active_users(events(spark, tables_dir), start, end)


def run_active_users_latest(spark: SparkSession, tables_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    latest = keyed.latest_per_user(events(spark, tables_dir))
    return reports.active_users(latest, start, end, unique_seq=True)


# Event filters and encodings ----------------------------------------------------------


def run_validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and rejected messages written to separate tables; both read back."""
    out = work_dir(spark, "validated_events")
    valid, rejected = write_validated_events(
        page_creations(spark, tables_dir), os.path.join(out, "valid"), os.path.join(out, "rejected")
    )
    return valid.unionByName(rejected)


def run_rejected_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine summary: invalid messages per missing required field."""
    return rejected_field_counts(validate_events(page_creations(spark, tables_dir)))


def run_bot_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_per_seq(filter_bots(events(spark, tables_dir)))


def run_events_in_range(spark: SparkSession, tables_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return one_per_seq(filter_time_range(events(spark, tables_dir), start, end))


def run_encode_event_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = one_per_seq(page_creations(spark, tables_dir))
    return rows.select("seq", encode_event_json().alias("value"))


# Topic records and feed frames ------------------------------------------------------------


def run_decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_per_seq(decode_payload(raw_messages(spark, tables_dir).select("seq", "value")))


def run_raw_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_inventory(raw_messages(spark, tables_dir))


def run_normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_records(raw_messages(spark, tables_dir))


def run_parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_time_texts(raw_messages(spark, tables_dir))


def run_raw_to_domain_statistics(spark: SparkSession, tables_dir: str, as_of=AS_OF, hours: int = 6) -> DataFrame:
    """From raw topic records to the hourly report: parse, validate, roll up, report.

    Only records whose event time falls in the report's hours reach the
    de-duplicating shuffle.
    """
    start, end = report_bounds(as_of, hours)
    ev = valid_events(normalize_events(raw_messages(spark, tables_dir)))
    ev = ev.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    return reports.domain_statistics(rollup.hourly_domain_stats(ev), as_of, hours)


def run_keep_message_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_message_frames(feed_frames(spark, tables_dir))


def run_keep_valid_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_valid_json(feed_frames(spark, tables_dir))


def run_land_feed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_feed_frames(feed_frames(spark, tables_dir))


def frames_to_events(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """JSON message frames to ``(valid events, rejected events)``."""
    landed = land_feed_frames(frames)
    return split_invalid(normalize_events(landed))


def run_feed_frames_to_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events from received frames; invalid bodies go to a quarantine table."""
    valid, rejected = frames_to_events(feed_frames(spark, tables_dir))
    write_snapshot(rejected, os.path.join(work_dir(spark, "frames_quarantine"), "rejected"))
    return valid


def run_top_users_nested(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 20) -> DataFrame:
    return reports.top_users_nested(events(spark, tables_dir), as_of, k)


def run_list_domains_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.list_domains_nested(events(spark, tables_dir))


def run_pages_by_user_nested(spark: SparkSession, tables_dir: str, user_id: int = USER_ID) -> DataFrame:
    return reports.pages_by_user_nested(events(spark, tables_dir), user_id)
