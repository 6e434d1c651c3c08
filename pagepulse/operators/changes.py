"""Differences between two tables of pages.

Both tables are summed up in ranges of page ids. Only ranges whose checksums
differ are compared row by row, so two large tables that are nearly equal cost
little more than reading them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGES_PER_RANGE = 4096


def table_changes(stored: DataFrame, rebuilt: DataFrame, pages_per_range: int = PAGES_PER_RANGE) -> DataFrame:
    """``domain, page_id, change, old_title, new_title`` of the pages that differ.

    ``change`` is ``added``, ``removed`` or ``changed``. Both tables hold each page
    once; columns other than ``domain, page_id, page_title`` do not count.
    """
    page_range = F.floor(F.col("page_id") / pages_per_range).alias("range")
    row = (F.col("domain"), F.col("page_id"), F.col("page_title"), F.col("page_title").isNull())

    def summed(table: DataFrame, name: str) -> DataFrame:
        # Two hashes, as one alone may agree by chance in a very large table.
        sums = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*row)), F.bit_xor(F.xxhash64(F.lit(name != ""), *row)))
        return table.groupBy("domain", page_range).agg(sums.alias(name))

    both = summed(stored, "old").join(summed(rebuilt, "new"), ["domain", "range"], "full_outer")
    differing = both.where(~F.col("old").eqNullSafe(F.col("new"))).select("domain", "range")

    def rows(table: DataFrame, name: str) -> DataFrame:
        title = F.struct(F.col("page_title").alias("title")).alias(name)  # a null title is a title here
        return table.select("domain", "page_id", title, page_range).join(differing, ["domain", "range"], "left_semi").drop("range")

    old, new = F.col("old"), F.col("new")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    pages = rows(stored, "old").join(rows(rebuilt, "new"), ["domain", "page_id"], "full_outer")
    return pages.where(~old.eqNullSafe(new)).select(
        "domain", "page_id", change.alias("change"), old["title"].alias("old_title"), new["title"].alias("new_title")
    )
