"""The inventory of document fields. All records are made up for the test."""

import datetime as dt
import json

from pagepulse.operators.inventory import field_inventory

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def inventory(spark, texts):
    """``{(path, type): (records, first, last)}``, the times as the places of the texts."""
    rows = [(n, DAY + dt.timedelta(hours=n), t if t is None or isinstance(t, bytes) else t.encode()) for n, t in enumerate(texts)]
    records = spark.createDataFrame(rows + rows[:1], "seq long, message_time timestamp, value binary")
    place = lambda time: int((time.timestamp() - DAY.timestamp()) / 3600)
    return {(tuple(r.path), r.json_type): (r.record_count, place(r.first_time), place(r.last_time)) for r in field_inventory(records).collect()}


def test_fields_types_and_times(spark):
    found = inventory(spark, [
        '{"id": 1, "meta": {"dt": "x", "tags": [{"inner": 1}]}}',
        '{"meta": {"tags": []}, "id": 1e999}',
        '{"id": null, "meta": null, "a.b": true, "": {"/~": 1}}',
        ' {"id": "7", "id": "8", "Id": ' + "9" * 5000 + "}",
    ])
    assert found == {
        (("id",), "number"): (2, 0, 1), (("id",), "null"): (1, 2, 2), (("id",), "string"): (1, 3, 3),
        (("Id",), "number"): (1, 3, 3), (("meta",), "object"): (2, 0, 1), (("meta",), "null"): (1, 2, 2),
        (("meta", "dt"), "string"): (1, 0, 0), (("meta", "tags"), "array"): (2, 0, 1),
        (("a.b",), "boolean"): (1, 2, 2), (("",), "object"): (1, 2, 2), (("", "/~"), "number"): (1, 2, 2),
    }


def test_only_whole_objects_count(spark):
    bad = [None, "", "[]", "1", '{"a": 1', '{"a": 1} x', '{"a": 1}]', '{"a": NaN}', "{'a': 1}", b'{"a": "\xff"}', "{}", '{"a":' * 100_000]
    assert inventory(spark, bad) == {}


def test_unpaired_surrogates_do_not_end_the_job(spark):
    assert len(inventory(spark, [json.dumps({"\ud800": 1, "b": 2})])) == 2


def test_names_with_quotes_repeated_names_and_deep_values(spark):
    found = inventory(spark, [
        r'{"a\\\"b": "x\\", "c\"" : {"#{": "\"}"}, "d": {"e": 1}, "d": 2}',
        '{"deep": ' + "[" * 3000 + "]" * 3000 + "}",
    ])
    assert found == {
        (('a\\"b',), "string"): (1, 0, 0), (('c"',), "object"): (1, 0, 0), (('c"', "#{"), "string"): (1, 0, 0),
        (("d",), "object"): (1, 0, 0), (("d", "e"), "number"): (1, 0, 0), (("deep",), "array"): (1, 1, 1),
    }
