"""Secret scanning through nested encodings.

Every text is scanned for assigned credentials, access keys and long
hexadecimal strings. Then its encoded parts are unwrapped and scanned as well:
URL escapes, Unicode escapes, base64, also broken over lines or with other
characters right before it, and what gzip or zlib compressed inside it. Compressed
data without a header is found if it begins within four characters. Decoded bytes
are read as UTF-8 or else Latin-1, and as UTF-16 if they hold zero bytes. Unwrapped
texts go back on the worklist until nothing new appears; a text that was met before
in the same document is not taken again. Whatever is found in a layer is reported
where it stands in the original text.

A null text is scanned as an empty one. Texts are scanned whole. What a compressed
part holds is scanned in overlapping pieces of ``PIECE_BYTES``, however large it is.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.sources.tables import read_table

PIECE_BYTES = 16 << 20  # a larger compressed part is scanned in pieces
OVERLAP_BYTES = 1 << 16
REDACTED = "[secret]"
KINDS = ("assign", "access", "hex")

# Letters of the keywords match in either case, and only A-Z and a-z.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++)*+={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_COMPRESSED = re.compile(r"H4sI|e[A-P]")  # how gzip and zlib data begin in base64
_PROBE_CHARS = 512  # of base64, to tell whether data can be compressed


class Span(NamedTuple):
    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


class Layer(NamedTuple):
    """A text and, for each of its characters, where it begins and ends in the original."""

    text: str
    starts: np.ndarray | None = None  # None: the original itself
    ends: np.ndarray | None = None

    def span(self, start: int, kind: int, end: int) -> Span:
        if self.starts is None:
            return Span(start, kind, end)
        return Span(int(self.starts[start]), kind, int(self.ends[start:end].max()))

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        if self.starts is None:
            places = np.arange(len(self.text) + 1)
            return places[:-1], places[1:]
        return self.starts, self.ends


def scan(text: str) -> list[tuple[int, int, int]]:
    """The secrets that stand openly in ``text``, as start, kind and end."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _replace(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """``layer`` with the matches of ``pattern`` decoded in place; None if nothing changes."""
    parts, starts, ends, last = [], [], [], 0
    first, after = None, None
    for match in pattern.finditer(layer.text):
        plain = decode(match)
        if plain is None:
            continue
        if first is None:
            first, after = layer.positions()
        low, high = match.span()
        parts += [layer.text[last:low], plain]
        starts += [first[last:low], np.full(len(plain), first[low])]
        ends += [after[last:low], np.full(len(plain), after[low:high].max())]
        last = high
    if first is None:
        return None
    parts.append(layer.text[last:])
    return Layer("".join(parts), np.concatenate([*starts, first[last:]]), np.concatenate([*ends, after[last:]]))


def _percent(match: re.Match) -> str:
    data = bytes.fromhex(match[0].replace("%", ""))
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1")


def _escape(match: re.Match) -> str | None:
    digits = next(group for group in match.groups() if group)
    code = int(digits, 10 if match[5] else 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def _is_compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or len(data) > 2 and data[0] == 0x78 and not (data[0] << 8 | data[1]) % 31


def _decode(packed: str) -> bytes:
    packed = packed[: len(packed) - (len(packed) % 4 == 1)]  # a single character holds no byte
    return base64.b64decode(packed + "=" * (-len(packed) % 4))


def _streams(data: bytes, header: int) -> Iterator[bytes]:
    """What the compressed streams at the start of ``data`` hold, then the rest of it; a broken stream ends early."""
    while data and (header < 0 or _is_compressed(data)):
        stream = zlib.decompressobj(header)
        try:
            while data and not stream.eof:
                yield stream.decompress(data, PIECE_BYTES)
                data = stream.unconsumed_tail
        except zlib.error:
            return
        data = stream.unused_data
    yield data


def _inflate(data: bytes, header: int = zlib.MAX_WBITS | 32) -> Iterator[bytes]:
    """``data`` decompressed until it is not compressed any more, in overlapping pieces if it is large."""
    held = b""
    for plain in _streams(data, header):
        held += plain
        if len(held) > PIECE_BYTES:
            yield from _inflate(held) if _is_compressed(held) else [held]
            held = held[-OVERLAP_BYTES:]
    yield from _inflate(held) if _is_compressed(held) and held != data else [held]


def _is_deflated(data: bytes) -> bool:
    """Whether ``data`` is one whole stream of compressed data without a header."""
    stream = zlib.decompressobj(-zlib.MAX_WBITS)
    try:
        found = bool(stream.decompress(data, PIECE_BYTES))
    except zlib.error:
        return False
    return found and (bool(stream.unconsumed_tail) or stream.eof and not stream.unused_data)


def _can_inflate(packed: str) -> bool:
    """Whether the base64 text ``packed`` begins with compressed data."""
    data = _decode(packed[:_PROBE_CHARS])
    try:
        return _is_compressed(data) and bool(zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(data))
    except zlib.error:
        return False


def _runs(lines: list[re.Match]) -> list[list[re.Match]]:
    """The parts of consecutive base64 ``lines`` that can be one encoded text each.

    That is all lines together; lines of one width with a shorter last one;
    single lines that do not continue the one before; and what begins like
    compressed data. Parts that only repeat a piece of a longer one are left out.
    """
    width = [len(line[0]) for line in lines]
    runs, begin, before = [lines], 0, 0  # characters before the block of one width
    for k in range(1, len(lines) + 1):
        if k == len(lines) or width[k - 1] != width[begin] or width[k] > width[begin]:
            if before % 4:
                runs.append(lines[begin:k])
            runs += [[lines[j]] for j in range(begin + 1, k) if (j - begin) * width[begin] % 4]
            before += sum(width[begin:k])
            begin = k
    packed = [k for k, line in enumerate(lines) if _COMPRESSED.match(line[0])]
    return runs + [lines[k:stop] for k, stop in zip(packed, [*packed[1:], len(lines)]) if stop - k < len(lines)]


def _readings(data: bytes) -> list[tuple[str, np.ndarray]]:
    """The texts that ``data`` can be, with the bytes of each character."""
    try:
        text = data.decode()
        found = [(text, np.fromiter((len(c.encode()) for c in text), np.int64) if len(text) < len(data) else None)]
    except UnicodeDecodeError:
        found = [(data.decode("latin-1"), None)]
    if b"\0" in data:
        for order in "utf-16-le", "utf-16-be":
            text = data[: len(data) // 2 * 2].decode(order, "surrogatepass")
            found.append((text, np.fromiter((4 if c > "\uffff" else 2 for c in text), np.int64)))
    return [(text, np.ones(len(text), np.int64) if size is None else size) for text, size in found if _may_hold_secrets(text)]


def _may_hold_secrets(text: str) -> bool:
    return bool(_BASE64.search(text) or "%" in text and _URL.search(text) or _UNICODE.search(text) or scan(text))


def _unpacked(layer: Layer) -> list[Layer]:
    """The texts that base64 holds in ``layer``.

    Letters, digits, slashes and dashes before an encoded text look like a part of
    it, so it is read from each of the first four characters on, and compressed
    data from wherever it begins.
    """
    layers, positions = [], None
    for match in _BASE64.finditer(layer.text):
        for run in _runs(list(_LINE.finditer(layer.text, *match.span()))):
            packed = "".join(line[0] for line in run).replace("-", "+").replace("_", "/")
            high = match.end() if run[-1].end() == match.end() - match[0].count("=") else run[-1].end()
            place = np.concatenate([np.arange(*line.span()) for line in run])
            inner = [m.start() for m in _COMPRESSED.finditer(packed) if _can_inflate(packed[m.start() : m.start() + _PROBE_CHARS])]
            for begin in sorted({*range(4), *inner}):
                data = _decode(packed[begin:])
                if begin in inner:
                    plain = _inflate(data)
                elif _is_deflated(data):
                    plain = _inflate(data, -zlib.MAX_WBITS)
                else:
                    plain = [data]
                for piece in plain:
                    for text, size in _readings(piece):
                        first, after = positions = positions or layer.positions()
                        if piece is data:  # every byte stands at three quarters of its character's place
                            stop = np.cumsum(size)
                            low, last = begin + (stop - size) * 4 // 3, begin + (stop * 4 + 2) // 3
                            starts, ends = first[place[low]], after[place[np.minimum(last, len(packed)) - 1]]
                        else:
                            starts, ends = np.full(len(text), first[place[begin]]), np.full(len(text), after[high - 1])
                        layers.append(Layer(text, starts, ends))
    return layers


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """The secrets that stand openly in ``text``, and all including those in its encoded parts."""
    text = text or ""
    open_spans = [Span(*found) for found in scan(text)]
    spans, met, worklist = set(open_spans), {text}, [Layer(text)]
    while worklist:
        layer = worklist.pop()
        if layer.starts is not None:
            spans.update(layer.span(*found) for found in scan(layer.text))
        found = _unpacked(layer)
        found += [_replace(layer, _URL, _percent) if "%" in layer.text else None]
        found += [_replace(layer, _UNICODE, _escape) if "\\" in layer.text or "&#" in layer.text else None]
        for inner in found:
            if inner is not None and inner.text not in met:
                met.add(inner.text)
                worklist.append(inner)
    return open_spans, sorted({*open_spans, *_widest(spans.difference(open_spans))})


def _widest(spans: set[Span]) -> Iterator[Span]:
    """The ``spans`` that lie in no other of their kind: one encoded part can be read from several places on."""
    reached = [-1] * len(KINDS)
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.end > reached[span.kind]:
            reached[span.kind] = span.end
            yield span


def secret_spans(text: Column) -> Column:
    """A struct column: the ``base`` spans that stand openly in ``text`` and ``all`` spans, each ``kind, start, end``."""
    span = "array<struct<kind:string,start:long,end:long>>"

    @F.arrow_udf(f"struct<base:{span},all:{span}>")
    def find(texts: pa.Array) -> pa.Array:
        fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        columns = [find_secrets(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([[(KINDS[s.kind], s.start, s.end) for s in c[k]] for c in columns], fields) for k in (0, 1)],
            ["base", "all"],
        )

    return find(text)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by a placeholder, overlapping ones by one."""
    parts, last = [], 0
    for span in sorted(spans):
        if span.start >= last:
            parts += [text[last : span.start], REDACTED]
        last = max(last, span.end)
    return "".join([*parts, text[last:]])


def redact_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """All documents with the secrets in their texts replaced; other texts stay as they are."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        return pa.array([t if not t or not (s := find_secrets(t)[1]) else redact(t, s) for t in values], pa.string())

    return documents.withColumn(text, clean(F.col(text)))


def run_find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets: counts per kind, a digest of the open ones and the places of all."""

    found = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(counted, KINDS)
    return found.select(
        "doc_id", *counts, F.sha2(written("found.base"), 256).alias("base_sha256"), written("found.all").alias("spans")
    )
