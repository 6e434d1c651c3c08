"""Ten hand-made events with known answers for every keyed table and report."""

from pyspark.sql import functions as F

from pagepulse.functions.time import to_utc
from pagepulse.operators import keyed, rollup
from pagepulse.plans import reports
from tests.conftest import GOLDEN_AS_OF, t


def naive(ts):
    return to_utc(ts).replace(tzinfo=None)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_timeline_collapses_simultaneous_events(golden):
    tl = keyed.domain_timeline(golden)
    assert tl.count() == 9
    hit = tl.where((F.col("domain") == "a") & (F.col("time") == F.lit(t(7)))).first()
    assert (hit.page_id, hit.seq) == (12, 3)
    assert keyed.time_index(golden).count() == 9


def test_latest_per_user_follows_arrival(golden):
    latest = keyed.latest_per_user(golden)
    assert rows(latest, "user_id", "page_title") == [(0, "P6"), (1, "P9"), (2, "P7"), (3, "P8")]
    assert latest.where("user_id = 0").first().user_name == "anon2"


def test_page_catalog_last_title_wins(golden):
    cat = keyed.page_catalog(golden)
    assert cat.count() == 9
    assert cat.where("domain = 'a' AND page_id = 10").first().page_title == "P1b"


def test_hourly_stats_have_two_rows_per_hour(golden):
    stats = rollup.hourly_domain_stats(golden).collect()
    assert len(stats) == 12
    empty_bot_hours = sorted(r.time_start.hour for r in stats if r.bots_only and not r.statistics)
    assert empty_bot_hours == [6, 12, 13]


def test_domain_statistics(golden):
    q1 = reports.domain_statistics(rollup.hourly_domain_stats(golden), GOLDEN_AS_OF).collect()
    got = [(r.time_start.hour, r.domain, r.page_count) for r in q1]
    assert got == [(7, "a", 3), (7, "b", 1), (8, "a", 1), (8, "b", 1), (11, "b", 1), (12, "a", 1)]


def test_bot_statistics_has_true_bounds(golden):
    q2 = reports.bot_statistics(rollup.hourly_domain_stats(golden), GOLDEN_AS_OF).collect()
    assert sorted((r.domain, r.created_by_bots) for r in q2) == [("a", 1), ("b", 2)]
    assert {(naive(r.time_start).hour, naive(r.time_end).hour) for r in q2} == {(7, 13)}
    nested = reports.bot_statistics_nested(rollup.hourly_domain_stats(golden), GOLDEN_AS_OF).first()
    assert (nested.time_start, nested.time_end) == ("07:00", "13:00")
    assert [(p.domain, p.created_by_bots) for p in nested.statistics] == [("a", 1), ("b", 2)]


def test_domain_statistics_nested(golden):
    out = reports.domain_statistics_nested(rollup.hourly_domain_stats(golden), GOLDEN_AS_OF).collect()
    assert [(r.time_start, r.time_end) for r in out] == [("07:00", "08:00"), ("08:00", "09:00"), ("11:00", "12:00"), ("12:00", "13:00")]
    assert out[0].statistics == [{"a": 3}, {"b": 1}]


def test_top_users_on_events_and_on_latest(golden):
    q3 = {r.user_id: (r.user_name, r.page_titles, r.page_count) for r in reports.top_users(golden, GOLDEN_AS_OF).collect()}
    assert q3 == {
        1: ("ann", ["P1", "P3", "P1b"], 3),
        2: ("robo", ["P2", "P5", "P7"], 3),
        0: ("anon2", ["P6", "P4"], 2),
        3: ("cy", ["P8"], 1),
    }
    on_latest = reports.top_users(keyed.latest_per_user(golden), GOLDEN_AS_OF, unique_seq=True).collect()
    assert sorted((r.user_id, r.page_count) for r in on_latest) == [(0, 1), (2, 1), (3, 1)]


def test_top_users_ranks_by_count_then_id(golden):
    q3 = reports.top_users(golden, GOLDEN_AS_OF, k=2).collect()
    assert [r.user_id for r in q3] == [1, 2]


def test_list_domains_and_pages_by_user(golden):
    assert [r.domain for r in reports.list_domains(golden).collect()] == ["a", "b"]
    titles = [r.page_title for r in reports.pages_by_user(golden, 1).orderBy("seq").collect()]
    assert titles == ["P1", "P3", "P1b", "P9"]
    latest = reports.pages_by_user(keyed.latest_per_user(golden), 1).collect()
    assert [r.page_title for r in latest] == ["P9"]


def test_article_count(golden):
    counts = {d: reports.article_count(golden, d).first().article_count for d in ["a", "b", "zz"]}
    assert counts == {"a": 5, "b": 4, "zz": 0}


def test_page_by_id_returns_every_domain(golden):
    assert [(r.domain, r.page_title) for r in reports.page_by_id(golden, 10).collect()] == [("a", "P1b"), ("b", "P4")]
    assert reports.page_by_id(golden, 99).count() == 0
    assert [r.domain for r in reports.first_match(reports.page_by_id(golden, 10), "domain").collect()] == ["a"]


def test_active_users_closed_range(golden):
    q8 = reports.active_users(golden, t(7), t(8)).collect()
    assert sorted((r.user_id, r.page_count) for r in q8) == [(0, 2), (1, 1), (2, 2)]
    on_latest = reports.active_users(keyed.latest_per_user(golden), t(7), t(8), unique_seq=True).collect()
    assert [(r.user_id, r.page_count) for r in on_latest] == [(0, 1)]


def test_replayed_copies_count_once(spark, golden):
    replayed = golden.unionByName(golden.where("seq IN (2, 3)"))
    counts = rollup.hourly_domain_counts(replayed).where(F.col("time_start") == F.lit(t(7))).collect()
    assert sorted((r.domain, r.page_count) for r in counts) == [("a", 3), ("b", 1)]
    # A repeated message with a new seq counts again.
    repeated = golden.unionByName(golden.where("seq = 2").withColumn("seq", F.lit(99).cast("long")))
    counts = rollup.hourly_domain_counts(repeated).where((F.col("time_start") == F.lit(t(7))) & (F.col("domain") == "a"))
    assert counts.first().page_count == 4


def test_small_helpers(spark, golden, tmp_path):
    from pagepulse.functions.json import coerce_bot_flag
    from pagepulse.sources.tables import scan_table

    flags = spark.createDataFrame([('{"b": true}',), ('{"b": "false"}',), ('{"b": 1}',), ('{}',)], "t string")
    got = [r.f for r in flags.select(coerce_bot_flag(F.variant_get(F.parse_json("t"), "$.b", "variant")).alias("f")).collect()]
    assert got == [True, None, None, None]
    path = str(tmp_path / "events")
    golden.write.parquet(path)
    assert scan_table(spark, path, ["seq", "domain"]).columns == ["seq", "domain"]
    assert scan_table(spark, path).count() == 10
