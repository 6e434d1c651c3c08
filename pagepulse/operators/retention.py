"""Retention of new page creators, by the week of their first page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.time import utc_date


def creator_retention(events: DataFrame, known_users: DataFrame) -> DataFrame:
    """``cohort_week, weeks_later, cohort_size, active_creators``.

    Counts people who first created a page in the period: no anonymous users,
    no ``known_users``, and nobody with a bot event. A user is reduced to the
    set of their active weeks before the shuffle, however many events they have.
    """
    week = F.trunc(utc_date("event_time"), "week")
    users = (
        events.where(F.col("user_id") != 0)
        .groupBy("user_id")
        .agg(F.collect_set(week).alias("weeks"), F.bool_or("user_is_bot").alias("is_bot"))
        .where(~F.col("is_bot"))
        .join(known_users.select("user_id"), "user_id", "left_anti")
    )
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count(F.lit(1)).alias("active_creators"))
    # All creators of a cohort are active in its first week.
    size = F.max("active_creators").over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_later", size.alias("cohort_size"), "active_creators")
