"""The titles a page has had.

A page's events are cut into blocks of arrival order, so that a page with very
many events is spread over tasks. Each block is reduced to the rows that change
the title; then the blocks of a page are put in order to number its versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.operators.lateness import ROWS_PER_BLOCK, seq_block
from pagepulse.operators.validate import one_per_seq

PAGE = ["domain", "page_id"]


def page_title_history(page_index: DataFrame, events: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``domain, page_id, version, page_title, since, from_seq, is_current``, one row per title in a row.

    A page begins with its title in ``page_index``, if it is there; its events
    follow by ``seq``. Equal titles next to each other are one version.
    """
    created = one_per_seq(events.select("seq", *PAGE, "page_title", F.col("event_time").alias("since")))
    exported = page_index.select(F.lit(None).cast("long").alias("seq"), *PAGE, "page_title", F.col("write_time").alias("since"))
    titles = exported.unionByName(created).withColumn("block", seq_block("seq", rows_per_block))  # null, the first, for exports

    in_block = Window.partitionBy(*PAGE, "block").orderBy("seq")
    changes = (
        titles.withColumn("place", F.row_number().over(in_block))
        .withColumn("before", F.lag("page_title").over(in_block))
        .where((F.col("place") == 1) | ~F.col("page_title").eqNullSafe(F.col("before")))
        .withColumn("place", F.row_number().over(in_block))
    )

    title = F.struct("page_title")  # a null title is a value like any other
    blocks = changes.groupBy(*PAGE, "block").agg(
        F.min_by(title, "place").alias("first"), F.max_by(title, "place").alias("last"), F.count(F.lit(1)).alias("changes")
    )
    by_block = Window.partitionBy(*PAGE).orderBy("block")
    repeats = F.coalesce(F.col("first").eqNullSafe(F.lag("last").over(by_block)), F.lit(False)).cast("int")
    numbered = (
        blocks.withColumn("repeats", repeats)
        .withColumn("added", F.col("changes") - F.col("repeats"))
        .select(
            *[F.col(c).alias(f"_{c}") for c in [*PAGE, "block"]],
            "repeats",
            (F.sum("added").over(by_block) - F.col("changes")).alias("offset"),
            F.sum("added").over(Window.partitionBy(*PAGE)).alias("versions"),
        )
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*PAGE, "block"]]
    return (
        changes.join(numbered, same)
        .where(F.col("place") > F.col("repeats"))
        .withColumn("version", F.col("offset") + F.col("place"))
        .select(
            *PAGE, "version", "page_title", "since", F.col("seq").alias("from_seq"),
            (F.col("version") == F.col("versions")).alias("is_current"),
        )
    )
