"""Properties that hold for any input: partitioning, order, and re-reduction."""

from pyspark.sql import functions as F

from pagepulse.operators import keyed, rollup, users
from pagepulse.plans import runs
from pagepulse.testing.compare import spark_rows


def test_results_do_not_depend_on_partitioning(spark, odd):
    ev = runs.events(spark, odd)
    shuffled = ev.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    for op in (rollup.hourly_domain_stats, keyed.latest_per_user, keyed.page_catalog, users.user_page_titles):
        assert sorted(spark_rows(op(ev))) == sorted(spark_rows(op(shuffled)))


def test_bot_counts_never_exceed_totals(spark, odd):
    counts = rollup.hour_domain_counts(runs.events(spark, odd))
    assert counts.where(F.col("bot_count") > F.col("page_count")).count() == 0


def test_hourly_counts_sum_to_distinct_valid_events(spark, odd):
    ev = runs.events(spark, odd)
    total = rollup.hourly_domain_counts(ev).agg(F.sum("page_count")).first()[0]
    assert total == ev.select("seq").distinct().count()


def test_reducing_per_batch_then_again_equals_reducing_once(spark, odd):
    ev = runs.events(spark, odd)
    parts = ev.randomSplit([0.3, 0.3, 0.4], seed=11)
    for op, key in ((keyed.latest_per_user, ["user_id"]), (keyed.page_catalog, ["domain", "page_id"]), (keyed.domain_timeline, ["domain", "time"])):
        per_batch = op(parts[0]).unionByName(op(parts[1])).unionByName(op(parts[2]))
        assert sorted(spark_rows(keyed.reduce_latest(per_batch, key))) == sorted(spark_rows(op(ev)))


def test_merged_stats_equal_event_totals(spark, odd):
    ev = runs.events(spark, odd)
    merged = {(r.bots_only, r.domain): r.page_count for r in rollup.merge_hourly_stats(rollup.hourly_domain_stats(ev)).collect()}
    distinct = ev.select("seq", "domain", "user_is_bot").distinct()
    totals = {(False, r.domain): r["count"] for r in distinct.groupBy("domain").count().collect()}
    totals.update({(True, r.domain): r["count"] for r in distinct.where("user_is_bot").groupBy("domain").count().collect()})
    assert merged == totals


def _instants(df):
    """Timestamps as epoch microseconds, so collection does not depend on any zone."""
    from pyspark.sql import types as T

    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in df.schema.fields]
    return sorted(spark_rows(df.select(*cols)), key=repr)


def test_results_do_not_depend_on_the_session_zone(spark, odd):
    names = ["run_domain_statistics", "run_domain_statistics_nested", "run_bot_statistics_nested", "run_top_users",
             "run_active_users", "run_late_events", "run_parse_event_time", "run_hourly_domain_stats"]
    before = {n: _instants(getattr(runs, n)(spark, odd)) for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = {n: _instants(getattr(runs, n)(spark, odd)) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for n in names:
        assert before[n] == after[n], n


def test_title_pages_concatenate_to_the_full_lists(spark, odd):
    ev = runs.events(spark, odd)
    full = {r.user_id: r.page_titles for r in users.user_page_titles(ev).collect()}
    pages = {}
    for r in users.user_page_title_pages(ev, page_size=3).collect():
        pages.setdefault(r.user_id, {})[r.page] = r.page_titles
    assert set(pages) == set(full)
    for user, by_page in pages.items():
        numbers = sorted(by_page)
        assert numbers == list(range(len(numbers)))
        assert all(len(by_page[p]) == 3 for p in numbers[:-1]) and 1 <= len(by_page[numbers[-1]]) <= 3
        assert [t for p in numbers for t in by_page[p]] == full[user]
