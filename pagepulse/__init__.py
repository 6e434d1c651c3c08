"""pagepulse: page-creation event analytics on Apache Spark.

The library turns a feed of page-creation events into validated event tables,
last-write-wins keyed tables, hourly per-domain rollups and a set of reports.
Every transformation is a ``DataFrame -> DataFrame`` function, so the same code
runs in batch over landed tables and inside Structured Streaming queries.
"""

__version__ = "0.1.0"
