"""Response shaping: nest flat report rows into lists and single-entry maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_to_singletons(statistics: Column | str) -> Column:
    """Map to a list of one-entry maps, ordered by key."""
    m = F.col(statistics) if isinstance(statistics, str) else statistics
    return F.transform(F.array_sort(F.map_entries(m)), lambda e: F.create_map(e["key"], e["value"]))


def nest_records(*fields: Column) -> Column:
    """Aggregate: the group's rows as one list of records, sorted by field order."""
    return F.array_sort(F.collect_list(F.struct(*fields)))
