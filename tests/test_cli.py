"""The command line lists and runs reports."""

import os

import pytest

from pagepulse.__main__ import endpoint, main, runnable
from pagepulse.streaming.sources import KafkaTopic, ParquetFolder


def test_every_report_is_runnable():
    names = runnable()
    assert {"domain_statistics", "top_users", "consume_event_stream", "write_keyed_tables"} <= set(names)


def test_endpoints():
    assert endpoint("kafka:b1:9092,b2:9092/input_stream") == KafkaTopic("b1:9092,b2:9092", "input_stream")
    assert endpoint("/data/topic") == ParquetFolder("/data/topic")


def test_run_writes_the_report(spark, sf001, tmp_path):
    out = str(tmp_path / "domains")
    assert main(["run", "list_domains", "--tables", sf001, "--out", out]) == 0
    assert os.path.isdir(out)
    assert spark.read.parquet(out).count() == 60


def test_reports_take_a_range_and_read_stored_tables(spark, odd, tmp_path):
    one, other = str(tmp_path / "one"), str(tmp_path / "other")
    main(["run", "events_in_range", "--tables", odd, "--start", "2025-02-10", "--end", "2025-02-10T12:00:00Z", "--out", one])
    times = [str(r.m) for r in spark.read.parquet(one).selectExpr("min(event_time) as m").union(spark.read.parquet(one).selectExpr("max(event_time)")).collect()]
    assert "2025-02-10 00" <= times[0] <= times[1] <= "2025-02-10 12:00:00"
    main(["run", "article_count_from_catalog", "--tables", odd, "--out", other])
    assert spark.read.parquet(other).count() == 1


def test_a_failed_stream_ends_the_command(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "bad.parquet").write_bytes(b"not a table, made up for the test")
    args = ["stream", "consumer", "--source", str(tmp_path / "topic"), "--root", str(tmp_path / "root"), "--checkpoint", str(tmp_path / "cp")]
    with pytest.raises(Exception, match="bad.parquet"):
        main(args)
    for query in spark.streams.active:
        query.stop()


def test_stream_normalizer_once_over_a_folder(spark, odd, tmp_path):
    inbox, sink, checkpoint = (str(tmp_path / p) for p in ("inbox", "events", "cp"))
    raw = spark.read.parquet(os.path.join(odd, "raw_messages.parquet"))
    raw.write.parquet(inbox)
    args = ["stream", "normalizer", "--source", inbox, "--sink", sink, "--checkpoint", checkpoint, "--once"]
    assert main(args) == 0
    published = spark.read.parquet(sink)
    assert published.count() == raw.select("seq").distinct().count()
    assert main(args) == 0
    assert spark.read.parquet(sink).count() == published.count()
