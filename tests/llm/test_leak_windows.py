"""Benchmark leaks against a plain search of every window in every document. All texts are made up."""

import random
import re

import pytest

from pagepulse.llm import decontaminate
from pagepulse.sources.tables import read_table

WIDTH = 10


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_leaks(text, items):
    """The hit word places and the items with a window in ``text``."""
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        parts = words_of(item)
        for first in range(max(len(parts) - WIDTH, 0) + 1 if parts else 0):
            window = parts[first : first + WIDTH]
            for start in range(len(words) - len(window) + 1):
                if words[start : start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    found.add(str(name))
    return hit, sorted(found)


@pytest.fixture(scope="module")
def tables():
    chance = random.Random(3)
    draw = lambda count, words: " ".join(chance.choice(words) for _ in range(count))
    items = [(1, "Solo"), (2, "two, THREE four"), (3, draw(12, "ab")), (4, draw(12, "ab")), (5, None), (6, "..."), (7, "solo")]
    parts = ["solo", "two three four", "two three", items[2][1], items[3][1], "Ünï", "a b", "x-y!"]
    texts = [" ".join(chance.choice(parts) for _ in range(chance.randrange(12))) for _ in range(60)]
    texts += [None, "", draw(3000, "ab"), " ".join(["solo x"] * 3000)]
    return list(enumerate(texts)) + [(0, texts[0]), (0, "another solo text"), (None, "solo")], items


@pytest.mark.parametrize("most_broadcast", [decontaminate.MAX_BROADCAST_WINDOWS, 0])
def test_leaks_equal_a_plain_search(spark, tables, monkeypatch, most_broadcast):
    monkeypatch.setattr(decontaminate, "MAX_BROADCAST_WINDOWS", most_broadcast)
    rows, items = tables
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.find_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        hit, names = plain_leaks(row.text, items)
        ranges = row.leak.ranges
        assert [k for r in ranges for k in range(r.first, r.last)] == sorted(hit)
        assert all(a.last < b.first for a, b in zip(ranges, ranges[1:]))
        assert (row.leak.n_words, row.leak.n_hit, row.leak.item_ids) == (len(words_of(row.text)), len(hit), names)


def test_other_words_stay_when_passages_go(spark, tables):
    rows, items = tables
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = decontaminate.remove_leaked_spans(documents, spark.createDataFrame(items, "item_id long, text string"))

    def left(text):
        hit, _ = plain_leaks(text, items)
        return [w for k, w in enumerate(words_of(text)) if k not in hit]

    assert sorted(words_of(r.text) for r in cleaned.collect()) == sorted(left(text) for _, text in rows)


def test_documents_are_read_once_for_all_lengths(spark, tables, tmp_path):
    rows, items = tables
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents"))
    documents = spark.read.parquet(str(tmp_path / "documents"))
    found = decontaminate.find_leaks(documents, spark.createDataFrame(items, "item_id long, text string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 2  # the lookup, and the rows themselves


def test_only_documents_without_passages_stay(spark, sf001):
    documents, items = read_table(spark, sf001, "documents"), read_table(spark, sf001, "benchmark")
    clean = {row.doc_id for row in decontaminate.find_leaks(documents, items).collect() if row.leak.n_hit == 0}
    kept = [row.doc_id for row in decontaminate.drop_leaking_documents(documents, items).collect()]
    assert sorted(kept) == sorted(clean) and 0 < len(kept) < documents.count()
