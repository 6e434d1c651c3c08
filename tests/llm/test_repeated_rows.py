"""Rows that repeat, clashing column names, long words and few long texts. All texts are made up for the tests."""

import json
import time

import pytest
from pyspark.sql import functions as F

from pagepulse.llm import bpe, decontaminate, language, sharding, simhash, tool_calls

LONG = [" ".join(f"{w}{k}" for k in range(60)) for w in ("alpha", "beta", "gamma")]


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rows = [(1, LONG[0]), (1, LONG[0]), (1, LONG[1]), (None, LONG[1]), (None, LONG[2]), (None, LONG[2]), (7, LONG[2]), (8, None), (9, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("kept"))
    kept = simhash.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", *LONG]


def test_columns_with_the_names_of_results_are_replaced(spark):
    table = spark.createDataFrame([(1, "Ab c", "x", "y", "z")], "doc_id long, text string, token_ids string, leak string, slot string")
    encoded = bpe.encode_documents(table, bpe.default_tokenizer())
    assert encoded.columns == ["doc_id", "token_ids", "leak", "slot"] and len(encoded.first().token_ids) > 0
    found = decontaminate.find_leaks(table, table.selectExpr("doc_id as item_id", "text"))
    assert sorted(found.columns) == sorted(table.columns) and found.first().leak.n_hit == 2
    numbered = sharding.number_slots(sharding.shard_rows(table, "doc_id", {0: 1.0}))
    assert numbered.columns.count("slot") == 1 and numbered.first().slot == 0


def test_words_without_a_space_take_time_in_proportion():
    tokenizer, seconds = bpe.default_tokenizer(), []
    for size in 100_000, 800_000:
        text = "abcdefgh" * (size // 8)
        tokenizer.encode("warm")
        began = time.perf_counter()
        assert tokenizer.decode(tokenizer.encode(text)) == text
        seconds.append(time.perf_counter() - began)
    assert seconds[1] < 24 * seconds[0]  # 64 times, if it grew with the square


def test_a_language_of_few_long_texts_is_learned(spark):
    rows = [(f"wort{k} satz der die das " * 4000, "de") for k in range(2)] + [(f"the word{k} is here ", "en") for k in range(500)]
    documents = spark.createDataFrame(rows, "text string, lang string")
    assert [m.language for m in language.train(documents, sample_chars=3000)] == ["de", "en"]


def test_removed_spans_leave_the_rest_as_it_is(spark):
    item = " ".join(f"Q{k}" for k in range(10))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    documents = spark.createDataFrame([(1, f"  (Hello) {item}, End."), (2, "  (Hello) there")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in decontaminate.remove_leaked_spans(documents, items).collect()} == {1: "  (Hello) End.", 2: "  (Hello) there"}


@pytest.mark.parametrize(
    "value,schema,errors",
    [
        (None, {"type": ["string", "null"]}, 0), (3, {"type": ["string", "null"]}, 1), (3, {"minimum": 3, "exclusiveMaximum": 3}, 1),
        (0.3, {"multipleOf": 0.1}, 0), ("ab", {"pattern": "^a", "minLength": 3}, 1), ([1, 1.0], {"uniqueItems": True, "maxItems": 2}, 1),
        (1, {"const": True}, 1), (1, {"anyOf": [{"type": "string"}, {"minimum": 1}]}, 0), (1, {"oneOf": [{}, {"minimum": 1}]}, 1),
        (1, {"not": {"type": "integer"}}, 1), ({"a": 1}, {"additionalProperties": {"type": "string"}}, 1), ({"a": 1}, {"$ref": "#/x"}, 1),
        (1, {"allOf": [{"minimum": 2}, {"maximum": 0}], "title": "n"}, 2), ({}, {"minProperties": 1}, 1), (1, False, 1),
    ],
)
def test_schema_keywords(value, schema, errors):
    assert len(tool_calls.violations(value, schema)) == errors


def test_numbers_are_written_in_their_shortest_form():
    written = {1e-7: "1e-7", 1.5e-7: "1.5e-7", 1e-6: "0.000001", 1.0: "1", -0.0: "0", 1e21: "1e+21", 0.1: "0.1", 1.2345678901234568e20: "123456789012345680000"}
    for value, text in written.items():
        assert tool_calls.canonical(value) == text and float(json.loads(text)) == value
    assert tool_calls.canonical({"b": [True, None], "a": 12}) == '{"a":12,"b":[true,null]}'
    with pytest.raises(ValueError):
        tool_calls.parse("1e999")
