"""Reconciling only the hours with late events equals recomputing every closed hour."""

from pyspark.sql import functions as F

from pagepulse.functions.time import hour_floor
from pagepulse.operators import lateness, rollup
from pagepulse.plans import runs
from pagepulse.plans.jobs import reconcile_late_stats
from pagepulse.testing.compare import spark_rows


def test_incremental_reconcile_matches_full_recompute(spark, odd):
    ev = runs.events(spark, odd)
    late = lateness.late_events(ev).select("seq")
    # What a watermarked stream writes: every hour, without its late events.
    streamed = rollup.hourly_domain_stats(ev.join(late, "seq", "left_anti"))
    limit = runs.closed_hour_limit(ev)
    fixed = reconcile_late_stats(streamed, ev).where(F.col("time_end") <= limit)
    full = rollup.hourly_domain_stats(ev).where(F.col("time_end") <= limit)
    assert late.count() > 0
    assert sorted(spark_rows(fixed)) == sorted(spark_rows(full))
    late_hours = {r[0] for r in spark_rows(lateness.late_events(ev).select(hour_floor("event_time")).distinct())}
    changed = {r[0] for r in set(spark_rows(streamed)) - set(spark_rows(rollup.hourly_domain_stats(ev)))}
    assert changed <= late_hours


def test_land_feed_frames_stream_matches_batch(spark, odd):
    from pagepulse.streaming.runs import run_land_feed_frames

    streamed = spark_rows(run_land_feed_frames(spark, odd))
    batch = spark_rows(runs.run_land_feed_frames(spark, odd))
    assert sorted(streamed) == sorted(batch)
    assert streamed
