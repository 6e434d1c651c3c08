"""Distinct page creators over any span of hours, from stored sketches.

A theta sketch per domain and hour keeps a bounded sample of hashed user ids.
Sketches can be joined and subtracted, so any range of hours is answered from
them without going back to the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.time import hour_floor, report_bounds

SKETCH_BITS = 14  # 16,384 hashes at most: about 0.8% standard error


def hourly_creator_sketches(events: DataFrame) -> DataFrame:
    """``time_start, domain, creators``: a sketch of the user ids for each hour; copies do not matter."""
    return events.groupBy(hour_floor("event_time").alias("time_start"), "domain").agg(
        F.theta_sketch_agg("user_id", SKETCH_BITS).alias("creators")
    )


def creators_in_range(sketches: DataFrame, as_of, hours: int) -> DataFrame:
    """``domain, range_hours, creators, new_creators`` for the ``hours`` complete hours before ``as_of``.

    New creators have created no page in the domain in as many hours before those.
    """
    start, end = report_bounds(as_of, hours)
    earlier, _ = report_bounds(as_of, hours, hours)
    time = F.col("time_start")

    def joined(condition):
        return F.theta_union_agg(F.when(condition, F.col("creators")), SKETCH_BITS)

    per_domain = (
        sketches.where((time >= F.lit(earlier)) & (time < F.lit(end)))
        .groupBy("domain")
        .agg(
            joined(time >= F.lit(start)).alias("now"),
            joined(time < F.lit(start)).alias("before"),
            F.max(time).alias("latest"),
        )
        .where(F.col("latest") >= F.lit(start))
    )
    return per_domain.select(
        "domain",
        F.lit(hours).alias("range_hours"),
        F.theta_sketch_estimate("now").cast("double").alias("creators"),
        F.theta_sketch_estimate(F.theta_difference("now", "before")).cast("double").alias("new_creators"),
    )
