"""Files of date-partitioned tables are sorted, and as many as the data needs."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pagepulse.functions.json import is_json_text, parse_event_json
from pagepulse.functions.time import parse_event_time
from pagepulse.plans import runs
from pagepulse.plans.jobs import write_event_table


def test_event_table_files_are_in_time_order(spark, odd, tmp_path):
    events = runs.events(spark, odd).repartition(8)
    write_event_table(events, str(tmp_path / "events"), 0)
    files = glob.glob(f"{tmp_path}/events/**/*.parquet", recursive=True)
    dates = events.select(F.to_date("event_time")).distinct().count()
    assert len(files) <= 2 * dates
    for file in files:
        times = pq.ParquetFile(file).read(columns=["event_time"])["event_time"].to_pylist()
        assert times == sorted(times)


def test_only_one_json_object_counts(spark):
    # Texts made up for the test.
    whole = '{"page_id": 7, "page_title": "A"}'
    texts = [whole, f" {whole}\n", whole + "}", whole + " garbage }", whole + whole, f"{whole},{whole}", "[1]", "42", ""]
    texts += [whole + "]", whole + " ] garbage", whole + "],[1", whole + "],0", whole[:-1] + ', "a": [{}]}', whole[:-1] + ', "a": [{}]}]']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_json("t")["page_id"].alias("id"))
    assert [row.id for row in rows.collect()] == [7, 7] + [None] * 11 + [7, None]


def test_repeated_keys_are_json(spark):
    texts = [('{"a":1,"a":2}', True), ("{'a':1}", False), ("NaN", False), ("1]", False), ("1,2", False), ("null", True)]
    rows = spark.createDataFrame(texts, "t string, expected boolean").select("expected", is_json_text("t").alias("got"))
    assert all(row.expected == row.got for row in rows.collect())


def test_long_fractions_parse(spark):
    row = spark.createDataFrame([("2025-02-01T00:00:00.123456789012Z",)], "t string").select(
        F.unix_micros(parse_event_time("t")).alias("micros")
    )
    assert row.first().micros % 1_000_000 == 123456
