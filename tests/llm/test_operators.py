"""The training-data operators against plain statements of what they compute.

All texts, credentials and transcripts here are made up for the tests.
"""

import base64
import gzip
import math
import os
import re
import textwrap
import urllib.parse
from collections import Counter
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pagepulse.llm import bpe, decontaminate, language, language_model, secret_scan, sharding, simhash, tool_calls
from pagepulse.llm import url_filter, vectors
from pagepulse.llm.components import connected_components
from pagepulse.llm.elias_fano import EliasFano

DOCUMENT = "doc_id long, text string, lang string"
WORDS = [f"w{k}" for k in range(200)]
LONG = " ".join(WORDS * 50)
ODD_TEXTS = [None, "", " \n", "Ünï ☃ word", "a", LONG, LONG]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Null, empty, long and repeated texts, a null id, and columns with the names of results."""
    rows = [(k, text, None, "x", 1) for k, text in enumerate(ODD_TEXTS)] + [(None, "a", "en", None, None)]
    return spark.createDataFrame(rows, f"{DOCUMENT}, leak string, component_id long")


def test_shards_move_few_rows_and_have_gapless_slots(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"))  # a third is null
    before = sharding.number_slots(sharding.shard_rows(rows, "key", {0: 1, 1: 1, 2: 2})).collect()
    after = {r.key: r.shard for r in sharding.shard_rows(rows, "key", {0: 1, 1: 1, 2: 2, 3: 1}).collect()}
    assert all(after[r.key] in (r.shard, 3) for r in before)
    for shard in range(3):
        slots = sorted(r.slot for r in before if r.shard == shard)
        assert slots == list(range(len(slots)))
    sizes = Counter(r.shard for r in before if r.key is not None)
    assert 0.4 < sizes[2] / sum(sizes.values()) < 0.6


def test_leaks_are_found_in_every_place(spark, odd_documents):
    item = " ".join(f"Q{k}" for k in range(12))
    items = spark.createDataFrame([(1, item), (2, "lone Word"), (3, None), (4, ""), (5, item)], "item_id long, text string")
    texts = [item, f"x {item}, y LONE-word", "lone", "q0 q1 q2 q3 q4 q5 q6 q7 q8", f"{item} {item}"]
    documents = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], DOCUMENT)
    found = {r.doc_id: r.leak for r in decontaminate.find_leaks(documents, items).collect()}
    assert [found[k].n_hit for k in range(5)] == [12, 14, 0, 0, 24]
    assert found[1].item_ids == ["1", "2", "5"]
    cleaned = {r.doc_id: r.text for r in decontaminate.remove_leaked_spans(documents, items).collect()}
    assert cleaned[1] == "x y " or cleaned[1] == "y " or "Q" not in cleaned[1]
    assert cleaned[2] == "lone"
    assert decontaminate.drop_leaking_documents(odd_documents, items).count() == odd_documents.count()
    assert decontaminate.drop_leaking_documents(odd_documents, items.limit(0)).columns == odd_documents.columns


def test_all_close_fingerprints_are_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 100)  # so that buckets are dealt out again
    random = np.random.default_rng(1)
    values = sorted({*random.integers(0, 2**11, 300).tolist(), *random.integers(-(2**62), 2**62, 200).tolist()})
    links = simhash.link_near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    bits = np.array(values).view(np.uint64)
    near, expected = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3, np.array(values)
    while ((smaller := np.where(near, expected, 2**62).min(axis=1)) != expected).any():
        expected = smaller
    assert [got.get(v, v) for v in values] == expected.tolist()


def test_one_of_each_group_of_copies_stays(odd_documents):
    kept = simhash.keep_one_of_each_group(odd_documents)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5]
    assert kept.columns == odd_documents.columns
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, sf001, odd_documents):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    models = language.train(documents.where("doc_id % 3 > 0"))
    judged = documents.where("doc_id % 3 = 0").withColumn("found", language.identify(spark, models, F.col("text")))
    right, kept, rows = judged.agg(
        F.avg((F.col("found.lang") == F.col("lang")).cast("int")), F.avg((~F.col("found.rejected")).cast("int")), F.count("*")
    ).first()
    assert rows > 300 and right > 0.98 and kept > 0.99
    names, scores, rejected = language.LanguageIdentifier(models).identify([None, "", "123 !", "xqzw kjhgqw zzkq vbnmx " * 20])
    assert names[:3] == ["und"] * 3 and list(rejected) == [True] * 4 and (0 <= scores).all()
    assert language.keep_known_languages(spark, odd_documents, models).columns == odd_documents.columns
    assert language.train(odd_documents.limit(0)) == []


@pytest.mark.parametrize("unknown", ["de", "en", "es", "fr"])
def test_texts_in_an_unknown_language_are_rejected_despite_a_wrong_label(sf001, unknown):
    documents = pd.read_parquet(f"{sf001}/documents.parquet").dropna(subset=["lang", "text"])
    asked = documents["doc_id"] % 3 == 0
    others = documents[documents["lang"] == unknown]["text"]
    models = []
    for lang, rows in documents[~asked & (documents["lang"] != unknown)].groupby("lang"):
        rows = rows.assign(pick=1 + np.arange(len(rows)))
        # A label made wrong for the test; the text picked first is one of those that calibrate.
        wrong = pd.DataFrame({"lang": [lang], "text": [others.iloc[0]], "pick": [0]})
        models.append(language._fit_language(pd.concat([wrong, rows]), language.ORDER))
    _, _, rejected = language.LanguageIdentifier(models).identify(documents[asked]["text"].tolist())
    is_unknown = (documents[asked]["lang"] == unknown).to_numpy()
    assert rejected[is_unknown].mean() > 0.9 and rejected[~is_unknown].mean() < 0.01


def test_token_ids_equal_those_of_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    own, random = bpe.default_tokenizer(), np.random.default_rng(3)
    texts = ["", "aaaaaaa", "I'll  go\n\n now ", "a<|endoftext|> b", "　x\x1c\x85 ½²", "日本語 ☃", LONG]
    texts += ["".join(random.choice(list("abehinrst  .\n'1é"), 40)) for _ in range(3000)]
    for text in texts:
        ids = own.encode(text)
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text
    assert len(own.encode(None)) == 0


def test_secrets_are_found_in_nested_encodings(odd_documents):
    secret = "password=hunter2hunter2x"
    pack = lambda data: base64.b64encode(data).decode()
    wrapped = [
        pack(secret.encode()),
        pack(pack(secret.encode()).encode()),
        pack(gzip.compress(secret.encode())),
        urllib.parse.quote(urllib.parse.quote(secret)),
        "".join(f"\\u{ord(c):04x}" for c in secret),
    ]
    for part in wrapped:
        text = f"é {part} tail"
        base, spans = secret_scan.find_secrets(text)
        assert not base and len(spans) == 1
        assert 2 <= spans[0].start and spans[0].end <= 2 + len(part) and spans[0].kind == 0
        assert secret_scan.find_secrets(secret_scan.redact(text, spans))[1] == []
    assert [str(s) for s in secret_scan.find_secrets("token=secret:abcdefghijklmnop " + "0" * 16)[0]] == ["hex:30:46"]
    assert secret_scan.find_secrets(None) == ([], [])
    cleaned = secret_scan.redact_secrets(odd_documents)
    assert sorted(map(str, cleaned.collect())) == sorted(map(str, odd_documents.collect()))


def test_secrets_are_found_in_every_kind_of_base64_layer():
    secret, noise = "password=hunter2hunter2x", "".join(sha256(bytes([k])).hexdigest()[:15] + " " for k in range(40))
    wrap = lambda data, width=76: "\n".join(textwrap.wrap(base64.b64encode(data).decode(), width))
    wrapped = {
        "utf-16-le": wrap(secret.encode("utf-16-le"), 999),
        "utf-16-be": wrap(f"é {secret}".encode("utf-16-be"), 999),
        "latin-1": wrap(f"é {secret}".encode("latin-1"), 999),
        "zero byte": wrap(f"a\0b {secret}".encode(), 999),
        "escape byte": wrap(f"\x1b[0m {secret}".encode(), 999),
        "over a line break": wrap(f"{'x' * 45} {secret}".encode()),
        "odd width": wrap(f"{'x' * 45} {secret}".encode(), 61),
        "compressed over lines": wrap(gzip.compress(f"{noise}{secret}".encode())),
        "second member": wrap(gzip.compress(b"nothing") + gzip.compress(secret.encode()), 999),
        "after another line": "a_line_of_22_characters\n" + wrap(f"{noise}{secret}".encode()),
    }
    for name, part in wrapped.items():
        for text in f"é {part} tail", f"é\n{part}\ntail":
            base, spans = secret_scan.find_secrets(text)
            assert not base and len(spans) == 1, name
            assert 2 <= spans[0].start and spans[0].end <= 2 + len(part) + 5 and spans[0].kind == 0, name
            assert secret_scan.find_secrets(secret_scan.redact(text, spans))[1] == [], name


def test_secrets_of_a_table_are_counted_and_digested(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = secret_scan.run_find_secrets(spark, sf001).collect()
    assert len(rows) == len(texts) and sum(r.n_assign for r in rows) > 0
    for row in rows:
        spans = [str(secret_scan.Span(*found)) for found in secret_scan.scan(texts[row.doc_id])]
        kinds = Counter(span.split(":")[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_longest_host_rule_wins():
    rules = url_filter.default_rules()
    judge = lambda url: rules.judge(*url_filter.split_url(url))
    assert judge("http://www.Example.org/en/12?x") == ("example.org/en/1", "block")
    assert judge("http://example.org/en/2") == ("org/", "allow")
    assert judge("http://example.org") == judge(None) == judge("org/") == (None, "allow")
    assert judge("http://cheap-pills.net/") == (None, "block")
    assert judge("http://pillsbury.net/") == (None, "allow")


def test_most_nearest_vectors_are_found(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(1500, 16))
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(2000 + k, points[0].tolist()) for k in range(500)]
    rows += [(3000, None), (3001, [0.0] * 16), (3002, [math.nan] * 16), (3003, [None] * 16), (3004, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vectors.nearest_neighbours(table, F.col("id") % 50 == 0).collect()
    got = {}
    for row in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(row.query_id, []).append(row.vec_id)
    assert got[0] == [2000, 2001, 2002, 2003, 2004] and got[2050] == [0, 2000, 2001, 2002, 2003]
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    hits = [len({*got[q]} & {*np.argsort(-(unit[1:] @ unit[q]))[1:6] + 1}) for q in range(50, 1500, 50)]
    assert np.mean(hits) / 5 >= 0.9
    assert vectors.nearest_neighbours(table.limit(0), F.col("id") == 0).count() == 0


def test_elias_fano_finds_successors():
    random = np.random.default_rng(0)
    for count, top in (1, 10), (1000, 2**64 - 1), (1000, 1200), (3000, 2**20):
        numbers = np.unique(random.integers(0, top, count, dtype=np.uint64))
        asked = np.r_[numbers, random.integers(0, top, 2000, dtype=np.uint64)]
        coded = EliasFano.encode(numbers)
        place, found = coded.successor(asked)
        assert (coded.decode() == numbers).all()
        assert (place == np.searchsorted(numbers, asked)).all() and (found == np.isin(asked, numbers)).all()


@pytest.mark.parametrize("shard_entries", [language_model.SHARD_ENTRIES, 4])
def test_text_scores_follow_the_counts(spark, odd_documents, monkeypatch, shard_entries):
    monkeypatch.setattr(language_model, "SHARD_ENTRIES", shard_entries)  # so that levels are in one range or several
    texts = ["a b a b c", "A b c", "a  c"]
    model = language_model.train(spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], DOCUMENT), order=2)
    assert (model.training_tokens, model.vocabulary) == (13, 4)
    single = {"a": 5 / 18, "b": 4 / 18, "c": 4 / 18, "": 4 / 18, "z": 1 / 18}  # (count + 1) / (tokens + words + 1)
    # Every pair keeps its count less 0.75, also one that occurs once.
    kept = {("", "a"): 2.25 / 3, ("a", "b"): 2.25 / 4, ("b", "c"): 1.25 / 3, ("c", ""): 2.25 / 3}
    kept |= {("a", "c"): 0.25 / 4, ("b", "a"): 0.25 / 3}
    rest = {"": 0.25, "a": 1.5 / 4, "b": 1.5 / 3, "c": 0.25, "z": 1}
    path = ["", "a", "b", "a", "z", "a", "c", ""]
    expected = sum(math.log10(kept.get((h, w), 0) + rest[h] * single[w]) for h, w in zip(path, path[1:]))
    asked = spark.createDataFrame([("a b a z a c",)], "text string")
    row = asked.select(language_model.text_scores(spark, model, F.col("text")).alias("s")).first().s
    assert (row.n_tokens, row.n_known) == (7, 6)
    assert row.score == pytest.approx(expected, abs=2e-3)
    assert row.base_score == pytest.approx(sum(math.log10(single[w]) for w in path[1:]))
    untrained = language_model.train(odd_documents.limit(0))
    scored = odd_documents.select(language_model.text_scores(spark, untrained, F.col("text")).alias("s"))
    assert {r.s.n_known for r in scored.collect()} == {0}


def test_tool_calls_are_linked_checked_and_ordered(spark):
    schemas = {"add": {"type": "object", "properties": {"x": {"type": "integer"}}, "required": ["x"]}}
    call = lambda name, arguments: [(name, "add", arguments)]
    rows = [
        (1, 0, "assistant", None, call("b", '{"x": {"$result": "a"}}'), None),
        (1, 1, "assistant", None, call("a", '{"y": "é", "x": 1.0}'), None),
        (1, 2, "tool", "one", None, "a"),
        (1, 3, "tool", "two", None, "b"),
        (1, 4, "tool", "lost", None, "q"),
        (1, 5, "assistant", None, call("c", '{"x": {"$result": "c"}}'), None),
        (None, 0, "assistant", None, call("d", "{"), None),
        (None, None, "tool", None, None, None),
    ]
    schema = (
        "conv_id long, turn long, role string, text string, "
        "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    )
    messages = spark.createDataFrame(rows, schema)
    found = {r.call_id: r for r in tool_calls.link_tool_calls(messages, schemas).collect()}
    assert [found[c].step for c in "abc"] == [0, 1, None]
    assert found["a"].json == '{"arguments":{"x":1,"y":"é"},"id":"a","name":"add","result":"one"}'
    assert found["a"].errors == [] and found["q"].errors == ["result without a call"]
    assert found["c"].errors == ["no result", "circular reference"]
    assert found["d"].errors == ["arguments: not JSON", "no result"]
    assert found[None].errors == ["result without a call"]
    assert tool_calls.link_tool_calls(messages.limit(0), schemas).count() == 0


def test_every_tool_result_is_returned(spark):
    call = [("a", "add", "{}")]
    rows = [(1, 0, "assistant", None, call, None)]
    rows += [(1, turn, "tool", text, None, "a") for turn, text in [(3, "late"), (1, "first"), (3, "late"), (None, "unplaced")]]
    rows += [(1, turn, "tool", "lost", None, "q") for turn in (4, 5)]
    schema = (
        "conv_id long, turn long, role string, text string, "
        "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    )
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, schema), {"add": {}}).collect()
    assert sorted((r.call_id, r.result, r.turn or 0, *r.errors) for r in found) == [
        ("a", "first", 0),
        ("a", "late", 3, "repeated result"),
        ("a", "late", 3, "repeated result"),
        ("a", "unplaced", 0, "repeated result"),
        ("q", "lost", 4, "result without a call"),
        ("q", "lost", 5, "repeated result"),
    ]


def test_normalised_words_change_only_ascii(spark):
    text = "ÉCOLE É-cole_A1  B"
    got = spark.createDataFrame([(text,)], "t string").select(decontaminate.normalised_words(F.col("t")).alias("w")).first().w
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert got == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
