"""Hours in which a domain gets far more new pages than usual at that time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.time import add_hours
from pagepulse.operators.rollup import hourly_domain_counts

DAYS_BEFORE = 7
LEAST_PAGES = 5
TIMES_USUAL = 3


def unusual_hours(events: DataFrame, least_pages: int = LEAST_PAGES, times_usual: int = TIMES_USUAL) -> DataFrame:
    """``domain, time_start, page_count, usual_count`` of the unusual hours.

    Usual is the median of the same hour on the seven days before, hours without
    pages included. An hour is unusual with ``least_pages`` and more than
    ``times_usual`` times the usual pages. The first seven days are not judged.
    """
    counts = hourly_domain_counts(events).select("domain", "time_start", "page_count")
    first_judged = add_hours(counts.agg(F.min("time_start")).scalar(), 24 * DAYS_BEFORE)
    many = counts.where((F.col("page_count") >= least_pages) & (F.col("time_start") >= first_judged))
    # Every hour with pages is one of the days before for seven later hours.
    days = F.explode(F.array(*[add_hours("time_start", 24 * k) for k in range(1, DAYS_BEFORE + 1)]))
    before = counts.select("domain", days.alias("time_start"), F.col("page_count").alias("earlier"))
    # With zeros for the days that have no row, the median is the fourth largest.
    middle = F.sort_array(F.collect_list("earlier"), asc=False)
    judged = many.join(before, ["domain", "time_start"], "left").groupBy("domain", "time_start", "page_count").agg(
        F.coalesce(F.get(middle, F.lit(DAYS_BEFORE // 2)), F.lit(0).cast("long")).alias("usual_count")
    )
    return judged.where(F.col("page_count") > times_usual * F.col("usual_count"))
