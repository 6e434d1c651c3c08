"""Compare a Spark DataFrame with rows computed by DuckDB.

Rows are normalised to plain Python values (timestamps as naive UTC, maps as
sorted pairs, arrays as tuples) and compared as multisets, or as sequences
when order is part of the result.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

TABLES = [
    "page_creations",
    "raw_messages",
    "event_messages",
    "feed_frames",
    "page_index",
    "user_index",
    "domain_index",
]


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((normalise(k), normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, normalise(v)) for k, v in value.asDict(recursive=False).items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()]


def diff(spark_result: list[tuple], expected: list[tuple], ordered: bool = False, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    if ordered:
        if spark_result == expected:
            return None
        for i, (a, b) in enumerate(zip(spark_result, expected)):
            if a != b:
                return f"first difference at row {i}: {a!r} != {b!r}"
        return f"row counts differ: {len(spark_result)} != {len(expected)}"
    a, b = Counter(spark_result), Counter(expected)
    if a == b:
        return None
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return f"{len(spark_result)} vs {len(expected)} rows; extra {extra!r}; missing {missing!r}"
