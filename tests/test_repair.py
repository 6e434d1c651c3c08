"""Repaired records against the same repair in plain Python, and the arrival order of Kafka records."""

import datetime as dt
import json

from pagepulse.plans import jobs
from pagepulse.plans.runs import run_normalize_events
from pagepulse.schemas import REQUIRED_FIELDS, TOPIC_RECORD_SCHEMA
from pagepulse.sources.tables import raw_messages
from pagepulse.streaming.sources import kafka_records


def plain_repair(event: dict, text: str) -> tuple | None:
    missing = [c for c in REQUIRED_FIELDS if event[c] is None]
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not missing or not isinstance(doc, dict):
        return None
    part = lambda name: doc[name] if isinstance(doc.get(name), dict) else {}
    uri, bot, page, filled = part("meta").get("uri"), part("performer").get("user_is_bot"), doc.get("page_id"), {}
    if isinstance(uri, str) and "://" in uri and uri.split("://", 1)[1].split("/")[0]:
        filled["domain"] = uri.split("://", 1)[1].split("/")[0].lower()
    if isinstance(bot, str) and bot.lower() in ("true", "false"):
        filled["user_is_bot"] = bot.lower() == "true"
    if isinstance(page, str) and page and set(page) <= set("0123456789") and int(page) < 2**63:
        filled["page_id"] = int(page)
    if set(missing) <= set(filled):
        return tuple(filled.get(c) if c in missing else event[c] for c in REQUIRED_FIELDS), [c for c in filled if c in missing]
    return None


def test_rejected_records_are_repaired_once(spark, sf001, tmp_path):
    made_up = [
        '{"meta": {"dt": "2025-02-01T00:00:00Z", "uri": "https://A.example/x"}, "performer": {"user_text": "u", "user_is_bot": "TRUE"}, "page_id": "007", "page_title": ""}',
        '{"meta": {"dt": "2025-02-01T00:00:00Z", "uri": "https://a.example"}, "performer": {"user_text": "u", "user_is_bot": 1}, "page_id": 7, "page_title": ""}',
        '{"meta": {"dt": "2025-02-01T00:00:00Z", "uri": "x:///a"}, "performer": {"user_text": "u", "user_is_bot": false}, "page_id": "99999999999999999999", "page_title": ""}',
        '{"meta": {"dt": "2025-02-01T00:00:00Z", "domain": "b", "uri": "x://a"}, "performer": {"user_text": "u", "user_is_bot": false}, "page_id": "5\\n", "page_title": ""}',
    ]
    when = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(10**9 + k, 0, k, when, None, text.encode()) for k, text in enumerate(made_up)]
    raw_messages(spark, sf001).unionByName(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).write.parquet(str(tmp_path / "raw_messages.parquet"))
    raw = raw_messages(spark, str(tmp_path))
    texts = {r.seq: bytes(r.value).decode() for r in raw.collect()}
    expected = {r.seq: e for r in run_normalize_events(spark, str(tmp_path)).collect() if (e := plain_repair(r.asDict(), texts[r.seq]))}
    table, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    jobs.ingest_raw_batch(raw, table, quarantine)
    rejected, stored = spark.read.parquet(quarantine).count(), jobs.read_event_table(spark, table).count()
    for _ in range(2):
        found = {r.seq: (tuple(r[c] for c in REQUIRED_FIELDS), r.repaired_fields) for r in jobs.add_repaired_events(raw, table).collect()}
        assert found == expected and 10**9 in found and 10**9 + 1 not in found
        assert jobs.read_event_table(spark, table).count() == stored + len(found)
        assert jobs.read_quarantine(spark, quarantine, table).count() == rejected - len(found)


def test_later_kafka_records_win_on_quiet_partitions(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    at = lambda ms: dt.datetime(2025, 2, 1, 0, 0, 0, 1000 * ms, tzinfo=dt.timezone.utc)
    arrived = [(0, 5_000_000_000, 1), (0, 5_000_000_001, 1), (1, 3, 2), (0, 5_000_000_002, 3), (2, 3, 3)]
    rows = [(None, None, partition, offset, at(ms)) for partition, offset, ms in arrived]
    found = kafka_records(spark.createDataFrame(rows, schema)).collect()
    order = sorted(found, key=lambda r: r.seq)
    assert [r.message_time for r in order] == sorted(r.message_time for r in found) and len({r.seq for r in found}) == len(found)
    assert [r.topic_offset for r in order if r.topic_part == 0] == [5_000_000_000, 5_000_000_001, 5_000_000_002]
