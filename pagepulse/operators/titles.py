"""Page titles: the one a page had at a given time, and those that many pages share."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.time import MICROS_PER_HOUR
from pagepulse.operators.validate import one_per_seq

PAGE = ["domain", "page_id"]
BLOCK_HOURS = 24
COUNTERS_PER_SHARE = 10


def page_titles_at(created: DataFrame, history: DataFrame, page_index: DataFrame, block_hours: int = BLOCK_HOURS) -> DataFrame:
    """Each of the ``created`` events with the title its page had just before.

    That is the title of the page's latest event in ``history`` with an earlier
    time (the last to arrive, if several share it), else the one in
    ``page_index``. Adds ``previous_title`` and ``existed``.

    Time is cut into blocks. Titles are looked up within the block, and each
    page's last title of a block is handed on to the next, so a page with very
    many events is spread over tasks.
    """
    micros = F.unix_micros("event_time")
    block = F.floor(micros / F.lit(block_hours * MICROS_PER_HOUR)).alias("block")
    asked = one_per_seq(created.select("seq", "event_time", *PAGE, "page_title"))
    known = one_per_seq(history.select("seq", "event_time", *PAGE, "page_title"))
    # A struct tells a page without a title from a page that is not there.
    title = F.struct(F.col("page_title").alias("title"))
    rows = asked.select("*", block, F.lit(None).cast("struct<title:string>").alias("known")).unionByName(
        known.select("*", block, title.alias("known"))
    )
    is_known = F.col("known").isNotNull()

    last = F.max_by("known", F.when(is_known, F.struct("event_time", "seq")))
    blocks = rows.groupBy(*PAGE, "block").agg(last.alias("last"))
    before = Window.partitionBy(*PAGE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    exported = page_index.select(*PAGE, title.alias("exported"))
    carried = (
        blocks.withColumn("carried", F.last("last", ignorenulls=True).over(before))
        .join(exported, PAGE, "left")
        .select(*PAGE, "block", F.coalesce("carried", "exported").alias("carried"))
    )

    # At one time, questions come before answers: only earlier titles count.
    in_block = Window.partitionBy(*PAGE, "block").orderBy("event_time", is_known, "seq").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("found", F.last("known", ignorenulls=True).over(in_block)).where(~is_known)
    previous = F.coalesce("found", "carried")
    return found.join(carried, [*PAGE, "block"]).select(
        "seq", "event_time", *PAGE, "page_title", previous["title"].alias("previous_title"), previous.isNotNull().alias("existed")
    )


def _frequent_in_part(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Counts of the frequent titles of one partition, too low by at most its rows / ``counters``."""
    counts: Counter[str] = Counter()

    def drop_rare() -> None:
        if len(counts) > counters:
            taken = sorted(counts.values(), reverse=True)[counters]
            for title, n in list(counts.items()):
                if n > taken:
                    counts[title] = n - taken
                else:
                    del counts[title]

    for batch in batches:
        counts.update(batch.column(0).drop_null().to_pylist())
        if len(counts) > 2 * counters:
            drop_rare()
    drop_rare()
    yield pa.RecordBatch.from_pydict({"page_title": list(counts), "n": list(counts.values())}, _COUNTED)


_COUNTED = pa.schema([("page_title", pa.string()), ("n", pa.int64())])


def frequent_titles(pages: DataFrame, one_in: int = 10_000) -> DataFrame:
    """``page_title, page_count`` of the titles that more than one in ``one_in`` of all ``pages`` carry.

    ``pages`` is read twice, so pass a stored table. Each task first counts with a
    bounded number of counters, which finds every title that may be frequent: a few
    more than ``one_in`` at most. These are then counted exactly.
    """
    counters = COUNTERS_PER_SHARE * one_in
    all_pages = pages.count()
    titles = pages.select("page_title")
    counted = titles.mapInArrow(lambda batches: _frequent_in_part(batches, counters), "page_title string, n long")
    # A frequent title lost at most one in ``counters`` of all pages.
    candidates = (
        counted.groupBy("page_title")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > all_pages / one_in - all_pages / counters)
        .select("page_title")
    )
    return (
        titles.join(F.broadcast(candidates), "page_title", "left_semi")
        .groupBy("page_title")
        .agg(F.count(F.lit(1)).alias("page_count"))
        .where(F.col("page_count") * one_in > all_pages)
    )
