"""Fill-in-the-middle texts against a plain cut of the lines, and the way back."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from pagepulse.llm import fill_in_middle as fim

TEXTS = [
    None, "", "\n", "one line", "a\nb", "a\nb\n", "\n\nü☃\U0001f600\n\nx", "holds <S> already\nx", "tail\r\n" * 3,
    "".join(f"line {k} é\n" for k in range(5000)), "".join(f"line {k} é\n" for k in range(5000)), "x" * 300_000,
]


def lines_of(text: str) -> list[str]:
    return re.findall(r"[^\n]*\n|[^\n]+", text)


@pytest.mark.parametrize("text", [t for t in TEXTS if t is not None])
def test_skip_list_finds_every_line(text):
    lines, found = lines_of(text), fim.LineSkipList(text)
    assert found.size == len(lines)
    offset = 0
    for rank, line in enumerate([*lines, ""]):
        assert found.offset(rank) == offset
        offset += len(line)


def expected(key, text: str, cut_percent: int):
    units = lines_of(text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    first, second = sorted(n % (len(units) + 1) for n in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= cut_percent:
        return text, "plain", len(units), None, None
    if h[3] % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


@pytest.mark.parametrize("cut_percent", [100, 40])
def test_texts_are_cut_as_drawn_and_restored(spark, cut_percent):
    rows = [(k, text, "kept", 1) for k, text in enumerate(TEXTS * 4)] + [(None, "a\nb\nc", "kept", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, `output.x` string, fim long")
    cut = fim.fill_in_middle(documents, cut_percent=cut_percent)
    assert cut.columns == documents.columns
    restored = fim.restored_text(F.col("fim.output"), F.col("fim.form")).alias("restored")
    found = cut.select("doc_id", "text", "fim", restored).collect()
    assert len(found) == len(rows) and {r.fim.form for r in found} == {"plain", "psm", "spm"}
    for row in found:
        text = row.text or ""
        assert tuple(row.fim) == expected("" if row.doc_id is None else row.doc_id, text, cut_percent)
        assert row.restored == text
    assert fim.fill_in_middle(documents.limit(0)).count() == 0


def test_whole_table_is_restored(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = fim.run_fill_in_middle(spark, odd).collect()
    assert len(found) == len(texts)
    for row in found:
        output, form, lines, prefix, middle = expected(row.doc_id, texts[row.doc_id], 100)
        assert (row.form, row.n, row.prefix_chars, row.middle_chars) == (form, lines, prefix, middle)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
