"""Physical plan checks: pruning, pushdown, top-k, no Python in the plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagepulse.plans import runs
from pagepulse.plans import jobs


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


RUNNERS = sorted(n for n in dir(runs) if n.startswith("run_"))


@pytest.mark.parametrize("name", RUNNERS)
def test_no_python_in_plans(spark, sf001, name):
    text = plan(getattr(runs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_time_window_reaches_the_scan(spark, sf001):
    text = plan(runs.run_domain_statistics(spark, sf001))
    assert "GreaterThanOrEqual(event_time" in text and "LessThan(event_time" in text


def test_user_filter_reaches_the_scan(spark, sf001):
    assert "EqualTo(user_id,4417)" in plan(runs.run_pages_by_user(spark, sf001))
    assert "EqualTo(user_id,4417)" in plan(runs.run_pages_by_user_latest(spark, sf001))


def test_only_needed_columns_are_read(spark, sf001):
    text = plan(runs.run_list_domains(spark, sf001))
    read = text[text.index("ReadSchema"):].split("\n")[0]
    assert "user_id" not in read and "seq" not in read


def test_rankings_use_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(runs.run_top_users_all_time(spark, sf001))
    assert "TakeOrderedAndProject" in plan(runs.run_top_users(spark, sf001))


def test_ingested_table_prunes_dates(spark, tmp_path):
    events = [(i, dt.datetime(2025, 2, 1 + i % 5, 12), "d", "u", 1, False, i, "t") for i in range(50)]
    df = spark.createDataFrame(events, "seq long, event_time timestamp, domain string, user_name string, user_id long, user_is_bot boolean, page_id long, page_title string")
    path = str(tmp_path / "events")
    df.withColumn("event_date", F.to_date("event_time")).write.partitionBy("event_date").parquet(path + "/batch_id=0")
    table = jobs.read_event_table(spark, path)
    text = plan(table.where(F.col("event_date") == F.lit(dt.date(2025, 2, 3))))
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert table.where(F.col("event_date") == F.lit(dt.date(2025, 2, 3))).count() == 10


def test_event_table_report_prunes_dates_and_skips_dedup(spark, odd, tmp_path):
    from pagepulse.operators import rollup

    table, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    jobs.ingest_raw_batch(runs.raw_messages(spark, odd), table, quarantine)
    window = jobs.event_table_window(jobs.read_event_table(spark, table), runs.AS_OF - dt.timedelta(hours=7), runs.AS_OF)
    text = plan(rollup.hourly_domain_stats(window, unique_seq=True))
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert "hashpartitioning(seq" not in text
    stored = jobs.read_event_table(spark, table)
    assert stored.count() == stored.select("seq").distinct().count()
