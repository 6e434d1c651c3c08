"""Importance resampling against the same weights and ranks in plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

from pagepulse.llm import importance

TEXTS = [None, "", "...", "One two, THREE\x00two", "É é É", "a b c d " * 30_000] + [f"w{k % 7} w{k} same words here " * 6 for k in range(80)]


def runs_of_words(text: str | None) -> tuple[int, Counter]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def ranked(texts: dict, target: list) -> dict:
    found = {key: runs_of_words(text) for key, text in texts.items()}
    here, there = sum((c for _, c in found.values()), Counter()), sum((runs_of_words(t)[1] for t in target), Counter())
    sizes = here.total() + 10_000, there.total() + 10_000
    gain = {b: math.floor(1000 * math.log((there[b] + 1) * sizes[0] / ((here[b] + 1) * sizes[1]))) for b in here}
    rows = {}
    for key, (words, counts) in found.items():
        weight = sum(gain[b] * n for b, n in counts.items())
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = [counts.total(), weight, weight + noise, None]
    order = sorted((k for k in rows if found[k][0] >= 20), key=lambda k: (-rows[k][2], k))
    for rank, key in enumerate(order[: 5 * len(order) // 100], 1):
        rows[key][3] = rank
    return rows


def test_weights_and_ranks_of_odd_texts(spark):
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, rank string")
    target = ["same words", None, "w3 W3 w3", "é"]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.rank_documents(importance.weigh_documents(documents, items)).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == ranked(dict(enumerate(TEXTS)), target)
    drawn = importance.resample(documents, items)
    assert drawn.columns == documents.columns and {r.doc_id for r in drawn.collect()} == {r.doc_id for r in found if r["rank"]}


def test_repeated_rows_and_empty_tables(spark):
    text = "one two three four " * 5
    documents = spark.createDataFrame([(1, text)] * 40 + [(None, text)] * 40, "doc_id long, text string")
    items = documents.select("text").limit(0)
    ranks = [r["rank"] for r in importance.rank_documents(importance.weigh_documents(documents, items)).collect()]
    assert len(ranks) == 80 and sorted(r for r in ranks if r) == [1, 2, 3, 4]
    assert importance.rank_documents(importance.weigh_documents(documents.limit(0), items)).count() == 0


def test_ranks_of_a_whole_table(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    target = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    found = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in importance.run_resample_documents(spark, sf001).collect()}
    assert found == ranked(texts, target)
