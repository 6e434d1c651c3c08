"""Secrets in encodings that surround them closely, and open ones against patterns written here.

All credentials are made up for the tests.
"""

import base64
import gzip
import random
import re
import urllib.parse
import zlib

import pytest

from pagepulse.llm import secret_scan

SECRET = "password=hunter2hunter2x"


def pack(data: bytes) -> str:
    return base64.b64encode(data).decode()


def deflated(data: bytes) -> bytes:
    stream = zlib.compressobj(wbits=-15)
    return stream.compress(data) + stream.flush()


@pytest.mark.parametrize("before", ["", "/v/", "id_", "x/", "-", "key-", "Zz"])
@pytest.mark.parametrize("data", [SECRET.encode(), gzip.compress(SECRET.encode()), zlib.compress(SECRET.encode()), deflated(SECRET.encode())])
def test_secrets_in_base64_that_something_is_glued_to(before, data):
    if data == deflated(SECRET.encode()) and len(before) > 3:
        return  # nothing tells where such data begins
    part = before + pack(data)
    base, spans = secret_scan.find_secrets(f"é {part} tail")
    assert not base and any(s.kind == 0 for s in spans)
    assert all(2 <= s.start < s.end <= 2 + len(part) for s in spans)
    assert SECRET not in repr(secret_scan.find_secrets(secret_scan.redact(f"é {part} tail", spans)))
    assert secret_scan.find_secrets(secret_scan.redact(f"é {part} tail", spans))[1] == []


def test_secrets_in_url_escaped_latin_1():
    text = urllib.parse.quote(f"café {SECRET}", encoding="latin-1", safe="")
    assert [s.kind for s in secret_scan.find_secrets(text)[1]] == [0]


def test_large_compressed_parts_are_scanned_to_the_end(monkeypatch):
    monkeypatch.setattr(secret_scan, "PIECE_BYTES", 100_000)
    monkeypatch.setattr(secret_scan, "OVERLAP_BYTES", 1000)
    for place in 0, 99_990, 100_005, 450_000:
        data = ("a b " * 200_000)[:place].encode() + f" {SECRET} ".encode() + b"c d " * 50_000
        assert [s.kind for s in secret_scan.find_secrets(pack(gzip.compress(data)))[1]] == [0]


def test_open_secrets_are_those_of_the_patterns():
    pick = random.Random(3)
    parts = ["password", "PassWord", "api_key", "apikey", "secret", "token", "=", ":", " ", "  ", '"', "'", "\t", "abcdefghijkl", "Ab+/_.=-12",
             "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "ſecret", "é", "\n", "K"]
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)"""
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=12))
        expected = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 12]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        base, spans = secret_scan.find_secrets(text)
        assert base == sorted(expected) and set(base) <= set(spans)
