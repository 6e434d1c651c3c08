"""Scores under the n-gram model against the same probabilities from plain counts of word triples."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pagepulse.llm import language_model

WORDS = [f"w{k}" for k in range(12)]


def made_up_texts(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS[: pick.choice([3, 12])], k=pick.randrange(9))) for _ in range(count)]


def plain_score(counts: list[Counter], text: str) -> float:
    """log10 of the probability of ``text``: what a sequence itself gets, and the rest by its shorter context."""
    followers = [defaultdict(list) for _ in counts]
    for level, sequences in enumerate(counts):
        for sequence, n in sequences.items():
            followers[level][sequence[:-1]].append(n)
    tokens = sum(counts[0].values())
    total, path = 0.0, ["", *text.split(), ""]
    for k in range(1, len(path)):
        probability = (counts[0][path[k],] + 1) / (tokens + len(counts[0]) + 1)
        for length in range(1, len(counts)):
            context = tuple(path[k - length : k])
            if k >= length and context in counts[length - 1]:
                after, seen = followers[length][context], counts[length - 1][context]
                rest = 1 - (sum(after) - 0.75 * len(after)) / seen
                own = counts[length][*context, path[k]]
                probability = probability * rest + (own - 0.75 if own else 0) / seen
        total += math.log10(probability)
    return total


@pytest.mark.parametrize("shard_entries", [language_model.SHARD_ENTRIES, 40, 7])
def test_scores_follow_counts_of_triples(spark, monkeypatch, shard_entries):
    monkeypatch.setattr(language_model, "SHARD_ENTRIES", shard_entries)  # so that levels are in one range or many
    texts = made_up_texts(1, 150)
    counts = [Counter() for _ in range(3)]
    for text in texts:
        path = ["", *text.split(), ""]
        for length in range(1, 4):
            first = 1 if length == 1 else 0  # the end mark before a text is only a context
            counts[length - 1].update(tuple(path[k : k + length]) for k in range(first, len(path) - length + 1))
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4))
    asked = spark.createDataFrame([(t,) for t in made_up_texts(2, 60) + ["", "w0 unknown w1 w2 w0"]], "text string")
    for row in asked.select("text", language_model.text_scores(spark, model, F.col("text")).alias("s")).collect():
        assert row.s.score == pytest.approx(plain_score(counts, row.text), abs=2e-3 * (row.s.n_tokens + 1))


def test_ranges_hold_very_large_places():
    import numpy as np

    u64 = np.uint64
    ranges = language_model.Ranges(np.array([0, 2**40, 2**40, 2**41], u64), np.array([0, 5, 2**33, 0], u64), 2**34)
    context = np.array([0, 2**40 - 1, 2**40, 2**40, 2**40, 2**40 + 1, 2**41, 2**42], u64)
    word = np.array([3, 2**34 - 1, 4, 5, 2**33 + 1, 0, 0, 9], u64)
    assert ranges.find(context, word).tolist() == [0, 0, 0, 1, 2, 2, 3, 3]
    assert ranges.numbers(2, context[4:6], word[4:6]).tolist() == [2**33 + 1, 2**34]
    assert ranges.context_of(2, np.array([2**34 + 7], u64)).tolist() == [2**40 + 1]


def test_tokens_of_whole_columns_are_those_of_each_text(monkeypatch):
    import numpy as np
    import pyarrow as pa

    letters = "abcdefgh" * 9
    # All made up for the test: every ASCII white space, texts that touch, and words of lengths around those hashed in one piece.
    texts = [None, "", "a b", "c", "C\x0bc\x0cc\rc\tc\nc \x1fc\x85  c", "É é ☃", "A" * 8, " \n", "a\0 a", "a", "abcdefg" * 2 + "h"]
    texts += [letters[:n] + last for n in (6, 7, 8, 14, 15, 16, 62, 63, 64, 65) for last in "xyX"]
    expected = [[*(text or "").encode().lower().split(), b""] for text in texts]
    distinct = len({token for tokens in expected for token in tokens})
    for column in (pa.array(texts), pa.array(["x y", *texts, "z"]).slice(1, len(texts)), pa.array(texts, pa.large_string())):
        for size in (1, 40, language_model.CHUNK_BYTES):
            monkeypatch.setattr(language_model, "CHUNK_BYTES", size)
            chunks = list(language_model._token_chunks(column))
            assert np.concatenate([chunk.sizes for chunk in chunks]).tolist() == [len(tokens) for tokens in expected]
            hashes = np.concatenate([chunk.tokens for chunk in chunks]).tolist()
            pairs = set(zip((token for tokens in expected for token in tokens), hashes, strict=True))
            assert len(pairs) == len(set(hashes)) == distinct
    assert list(language_model._token_chunks(pa.array([], pa.string()))) == []
