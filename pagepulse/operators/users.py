"""Per-user aggregates: page counts, titles and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.time import hour_floor
from pagepulse.operators.validate import one_per_seq


def user_page_counts(events: DataFrame, unique_seq: bool = False) -> DataFrame:
    """Per ``user_id``: number of page creations and the name of the last arrival."""
    rows = events.select("seq", "user_id", "user_name")
    rows = rows if unique_seq else one_per_seq(rows)
    return rows.groupBy("user_id").agg(
        F.max_by("user_name", "seq").alias("user_name"),
        F.count(F.lit(1)).alias("page_count"),
    )


def top_k_by_count(counts: DataFrame, k: int = 20, count_column: str = "page_count") -> DataFrame:
    """Highest counts first, ties by smaller ``user_id``; the first ``k`` rows.

    Planned as a per-partition top-k followed by a merge of ``k`` rows per
    partition, not as a full sort.
    """
    return counts.orderBy(F.col(count_column).desc(), F.col("user_id").asc()).limit(k)


def _title_lists(events: DataFrame) -> DataFrame:
    """Per user: ``page_titles`` in (event_time, seq) order, duplicates kept, and their count.

    Two levels: titles are first sorted per (user, hour), which spreads a busy
    user's sorting over many tasks; each user's step then only orders its hour
    buckets and concatenates them.
    """
    per_hour = events.groupBy("user_id", hour_floor("event_time").alias("hour")).agg(
        F.array_sort(F.collect_list(F.struct("event_time", "seq", "page_title"))).alias("part")
    )
    buckets = F.array_sort(F.collect_list(F.struct("hour", F.transform("part", lambda r: r["page_title"]).alias("titles"))))
    return per_hour.groupBy("user_id").agg(F.flatten(F.transform(buckets, lambda b: b["titles"])).alias("page_titles"))


def user_page_titles(events: DataFrame, unique_seq: bool = False) -> DataFrame:
    """Per user: last name seen, all titles in time order, and their number.

    The title list of a user is one row by definition, so its size grows with
    that user's activity.
    """
    rows = events.select("seq", "user_id", "user_name", "event_time", "page_title")
    rows = rows if unique_seq else one_per_seq(rows)
    names = user_page_counts(rows, unique_seq=True)
    return names.join(_title_lists(rows), "user_id").select("user_id", "user_name", "page_titles", "page_count")


def top_users_with_titles(events: DataFrame, k: int = 20, unique_seq: bool = False) -> DataFrame:
    """The ``k`` busiest users with their titles.

    Ranks on counts first (a hash aggregate), then collects titles only for
    the ``k`` winners through a broadcast semi-join of at most ``k`` ids.
    """
    rows = events.select("seq", "user_id", "user_name", "event_time", "page_title")
    rows = rows if unique_seq else one_per_seq(rows)
    top = top_k_by_count(user_page_counts(rows, unique_seq=True), k)
    winners = rows.join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
    ranked = top.join(_title_lists(winners), "user_id")
    return ranked.orderBy(F.col("page_count").desc(), F.col("user_id").asc()).select(
        "user_id", "user_name", "page_titles", "page_count"
    )


MICROS_PER_MINUTE = 60_000_000


def user_page_title_pages(events: DataFrame, page_size: int = 1000, unique_seq: bool = False) -> DataFrame:
    """Each user's titles in (event_time, seq) order, cut into pages of ``page_size``.

    ``user_id, page, page_titles``: page 0 holds a user's first ``page_size``
    titles, and so on. No step puts all of a user's titles in one task:

    1. titles are numbered within (user, minute) buckets by a window, so a
       window partition holds one user's titles of one minute;
    2. each bucket's start position is the sum of the sizes of the user's
       earlier buckets, a window over one row per (user, minute), bounded by
       the length of the calendar rather than by activity;
    3. pages are grouped on (user, page), at most ``page_size`` titles each.
    """
    rows = events.select("seq", "user_id", "event_time", "page_title")
    rows = rows if unique_seq else one_per_seq(rows)
    micros = F.unix_micros("event_time")
    rows = rows.withColumn("minute", micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE)))
    numbered = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy("user_id", "minute").orderBy("event_time", "seq")) - 1
    )
    earlier = Window.partitionBy("user_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("user_id", "minute")
        .agg(F.count(F.lit(1)).alias("size"))
        .select("user_id", "minute", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    )
    positioned = numbered.join(starts, ["user_id", "minute"]).withColumn("position", F.col("start") + F.col("n"))
    ordered = F.array_sort(F.collect_list(F.struct("position", "page_title")))
    return (
        positioned.groupBy("user_id", F.floor(F.col("position") / F.lit(page_size)).cast("long").alias("page"))
        .agg(F.transform(ordered, lambda r: r["page_title"]).alias("page_titles"))
    )
