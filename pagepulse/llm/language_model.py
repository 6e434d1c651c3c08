"""Scoring texts with an n-gram language model kept as an Elias-Fano trie.

Level 1 holds every word of the training texts by its 64-bit hash, in order.
Level k holds all word sequences of length k, each as the place of its first
k - 1 words in the level above and the place of its last word. Sorted, these pairs
are rising numbers, and a sequence is found by searching among those that begin
with its context. Texts end with an end mark,
which is also the context of their first word.

Probabilities are smoothed by absolute discounting: a sequence keeps its count
less a discount, and what remains in a context goes to the shorter one. They
are stored as logarithms in 16 bits.

Spark counts the sequences and sorts them into ranges. Each range is written to
files in a folder that all executors share and is mapped into memory by those
that search it. Null and empty texts have the end mark alone. Without training
texts every token is unknown.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.elias_fano import U64, EliasFano
from pagepulse.llm.storage import write_table
from pagepulse.session import work_dir
from pagepulse.sources.tables import read_table

ORDER = 3
DISCOUNT = 0.75
SHARD_ENTRIES = 4_000_000
CHUNK_BYTES = 4_000_000
COUNTED_TOKENS = 6_000_000  # counted in one go before they are passed on
KNOWN_WORDS = 1 << 21  # whose places a worker remembers, at most; a power of two
HELD_OUT_REMAINDER = 2
STEPS_PER_DIGIT = 4096  # of stored logarithms
END = U64(0)  # no text ends without this mark
LONG_WORD = 64  # bytes; longer words are hashed one by one
LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=U64)
IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _file_system(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path) if "://" in path else (LocalFileSystem(), path)


def _save(path: str, array: np.ndarray) -> None:
    """Write ``array`` under a passing name first, so that a repeated task leaves a whole file."""
    files, path = _file_system(path)
    files.create_dir(os.path.dirname(path), recursive=True)
    passing = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(passing) as out:
        np.lib.format.write_array(out, np.ascontiguousarray(array), allow_pickle=False)
    files.move(passing, path)


def _map(path: str) -> np.ndarray:
    """The array in ``path``, mapped into memory; from a remote store by way of a local copy without a name."""
    files, path = _file_system(path)
    if isinstance(files, LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy, files.open_input_stream(path) as data:
        while block := data.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def _pack(probability: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log10(probability) * STEPS_PER_DIGIT), 0, 65535).astype(np.uint16)


def _unpack(stored: np.ndarray) -> np.ndarray:
    return 10.0 ** (stored / -STEPS_PER_DIGIT)


@dataclass
class Ranges:
    """Where consecutive ranges of sequences begin: at the place of a context and that of the word after it.

    In a range, a sequence is one number: how many contexts it is from the first
    one, times the ``vocabulary``, plus its word. So numbers stay small however
    many sequences there are. Single words have no context; their number is the
    word's hash.
    """

    contexts: np.ndarray
    words: np.ndarray
    vocabulary: int = 0

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The range of each sequence; the first range for those before it."""
        distinct, size = np.unique(self.contexts), U64(self.vocabulary)
        at = np.maximum(np.searchsorted(distinct, context, side="right") - 1, 0)
        # After a context that begins no range comes the last word of the one before.
        last = U64(max(self.vocabulary - 1, 0))
        asked = at.astype(U64) * size + np.where(distinct[at] == context, word, last)
        begins = np.searchsorted(distinct, self.contexts).astype(U64) * size + self.words
        return np.maximum(np.searchsorted(begins, asked, side="right") - 1, 0)

    def numbers(self, which: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The numbers in range ``which``; 0 for contexts before it."""
        first = self.contexts[which]
        return np.where(context < first, U64(0), (context - first) * U64(self.vocabulary) + word)

    def context_of(self, which: int, numbers: np.ndarray) -> np.ndarray:
        return (self.contexts[which] + numbers // U64(self.vocabulary)).astype(np.int64)


def _groups(which: np.ndarray):
    """Each value in ``which``, with the places that hold it."""
    if len(which) and (which == which[0]).all():
        yield int(which[0]), np.arange(len(which))
        return
    which = which.astype(np.min_scalar_type(which.max(initial=0)))  # small numbers are sorted in one pass
    order = np.argsort(which, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(which[order])) + 1) if len(order) else []:
        yield int(which[group[0]]), group


@dataclass
class Level:
    """The sorted sequences of one length, in consecutive ranges."""

    folders: list[str]  # of each range
    begins: Ranges
    sizes: list[int]
    totals: list[int]  # the summed counts of each range
    _ranges: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_ranges": {}}

    def array(self, shard: int, name: str) -> np.ndarray:
        if (shard, name) not in self._ranges:
            self._ranges[shard, name] = _map(f"{self.folders[shard]}/{name}.npy")
        return self._ranges[shard, name]

    def coded(self, shard: int) -> EliasFano:
        return EliasFano(*(self.array(shard, name) for name in EliasFano.FIELDS))

    def _split(self, bounds: np.ndarray, asked: np.ndarray):
        """The ranges that hold ``asked``, each with whom it concerns."""
        return _groups(np.maximum(np.searchsorted(bounds, asked, side="right") - 1, 0))

    def search(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each sequence, or of the next greater one, and whether it is there."""
        context, word = context.astype(U64), word.astype(U64)
        place, found = np.zeros(len(word), dtype=np.int64), np.zeros(len(word), dtype=bool)
        for shard, group in _groups(self.begins.find(context, word)) if self.sizes else []:
            numbers, which = np.unique(self.begins.numbers(shard, context[group], word[group]), return_inverse=True)
            at, there = self.coded(shard).successor(numbers)
            place[group] = at[which] + self.offsets[shard]
            found[group] = there[which] & (context[group] >= self.begins.contexts[shard])
        return place, found

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.cumsum([0, *self.sizes])

    def values(self, name: str, place: np.ndarray) -> np.ndarray:
        """The stored ``name`` at each place."""
        result = np.zeros(len(place), dtype=np.float64)
        if len(self.sizes) == 1:
            return np.asarray(self.array(0, name))[place].astype(np.float64)
        for shard, group in self._split(self.offsets[:-1], place) if self.sizes else []:
            result[group] = self.array(shard, name)[place[group] - self.offsets[shard]]
        return result

    def counted_before(self, place: np.ndarray) -> np.ndarray:
        """The summed counts of all sequences before each place."""
        result = np.full(len(place), float(sum(self.totals)))
        inside = np.flatnonzero(place < self.offsets[-1])
        for shard, group in self._split(self.offsets[:-1], place[inside]) if self.sizes else []:
            sums = self.array(shard, "sums")
            result[inside[group]] = sums[place[inside[group]] - self.offsets[shard]].astype(np.float64) + sum(self.totals[:shard])
        return result

    def counts(self, place: np.ndarray) -> np.ndarray:
        return self.counted_before(place + 1) - self.counted_before(place)

    def reached(self, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place reached after each ``share`` of all that was counted, and the share of its own count."""
        ends = np.cumsum(self.totals)
        begins, count = ends - self.totals, share * ends[-1]
        place, inner = np.zeros(len(share), dtype=np.int64), np.zeros(len(share))
        for shard, group in self._split(begins, count):
            sums, left = self.array(shard, "sums"), count[group] - begins[shard]
            at = np.minimum(np.searchsorted(sums, left, side="right") - 1, self.sizes[shard] - 1)
            place[group] = at + self.offsets[shard]
            inner[group] = (left - sums[at]) / (sums[at + 1] - sums[at])
        return place, inner


class Chunk(NamedTuple):
    """The hashes of the tokens of several texts in a row, and how many tokens each text has."""

    tokens: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes


def _mix(x: np.ndarray) -> np.ndarray:
    """Each number as another one, in which every bit depends on all bits; different numbers stay different."""
    x = (x ^ x >> U64(30)) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> U64(27)) * U64(0x94D049BB133111EB)
    return x ^ x >> U64(31)


def _hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word in ``data``, which goes on for eight bytes after the last one."""
    windows = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))  # the eight bytes from each byte on
    hashes = _mix(sizes.astype(U64)) ^ windows[starts] & LOW_BYTES[np.minimum(sizes, 8)]
    done, longer = 8, np.flatnonzero((sizes > 8) & (sizes <= LONG_WORD))
    while len(longer):
        more = windows[starts[longer] + done] & LOW_BYTES[np.minimum(sizes[longer] - done, 8)]
        hashes[longer] = _mix(hashes[longer]) ^ more
        done += 8
        longer = longer[sizes[longer] > done]
    for k in np.flatnonzero(sizes > LONG_WORD).tolist():
        hashes[k] = xxhash.xxh64_intdigest(data[starts[k] : starts[k] + sizes[k]])
    return _mix(hashes)


def _tokens(data: bytes, bounds: np.ndarray) -> Chunk:
    """The tokens of the texts that stand between ``bounds`` in ``data``."""
    padded = np.frombuffer(data.lower() + bytes(8), dtype=np.uint8)  # bytes: only A-Z change
    inside, edge = np.r_[False, IN_WORD[padded[:-8]], False], np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    sizes = np.diff(np.searchsorted(starts, bounds)) + 1
    tokens, is_word = np.full(sizes.sum(), END), np.ones(sizes.sum(), dtype=bool)
    is_word[np.cumsum(sizes) - 1] = False
    tokens[is_word] = _hashes(padded, starts, ends - starts)
    return Chunk(tokens, sizes)


def _token_chunks(texts: pa.Array):
    """The tokens of ``texts``, about ``CHUNK_BYTES`` at a time."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    first = 0
    while first < len(texts):
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset + first : texts.offset + len(texts) + 1]
        count = max(int(np.searchsorted(bounds, bounds[0] + CHUNK_BYTES, side="right")) - 1, 1)
        part = data.slice(bounds[0], bounds[count] - bounds[0]).to_pybytes() if data else b""
        yield _tokens(part, bounds[: count + 1] - bounds[0])
        first += count


def _add_up(numbers: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``numbers``, in order, and the sum of ``n`` for each."""
    order = np.argsort(numbers)
    numbers, n = numbers[order], n[order]
    first = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]])
    return numbers[first], np.add.reduceat(n, first, dtype=np.int64)


class NgramModel:
    """A trie of ``levels``, searched by the workers that hold a copy of this object."""

    def __init__(self, levels: list[Level]):
        self.levels = levels
        self.known: tuple[np.ndarray, np.ndarray] | None = None

    def __getstate__(self):
        return {**self.__dict__, "known": None}

    @property
    def vocabulary(self) -> int:
        return sum(self.levels[0].sizes)

    @property
    def training_tokens(self) -> int:
        return sum(self.levels[0].totals)

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """The places in level 1 of ``tokens``; -1 for unknown words."""
        if self.known is None:
            # Each word has one slot, which holds the last word looked up there. No word is in a slot that is not its own.
            self.known = np.zeros(KNOWN_WORDS, dtype=U64), np.zeros(KNOWN_WORDS, dtype=np.int64)
            self.known[0][0] = 1
        words, places = self.known
        slot = (tokens & U64(KNOWN_WORDS - 1)).astype(np.int64)
        place = places[slot]
        missed = np.flatnonzero(words[slot] != tokens)
        if len(missed):
            new, which = np.unique(tokens[missed], return_inverse=True)
            at, found = self.levels[0].search(np.zeros_like(new), new)
            at = np.where(found, at, -1)
            place[missed] = at[which]
            slot = slot[missed]
            words[slot], places[slot] = tokens[missed], place[missed]
        return place

    def contexts(self, places: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """The place of the sequence of ``length`` before each word; a text's first word follows an end mark."""
        before = np.r_[-1, places[:-1]]
        before[starts] = places[-1] if length == 1 else -1  # every text ends with an end mark
        return before

    def sequences(self, words: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """Per length, the place of the sequence that ends at each word; -1 if it is not stored."""
        places = [words]
        for k in range(1, len(self.levels)):
            before = self.contexts(places[-1], starts, k)
            # A sequence that is stored ends with a shorter one that is.
            asked = np.flatnonzero((before >= 0) & (places[-1] >= 0))
            at, found = self.levels[k].search(before[asked], words[asked])
            place = np.full(len(words), -1)
            place[asked] = np.where(found, at, -1)
            places.append(place)
        return places

    def longer(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The context and the last word of all sequences in ``chunk`` for the next level."""
        words = self.places(chunk.tokens)
        ending = self.sequences(words, chunk.starts)[-1]
        before = self.contexts(ending, chunk.starts, len(self.levels))
        use = (before >= 0) & (ending >= 0)
        return before[use].astype(U64), words[use].astype(U64)

    def next_ranges(self) -> Ranges:
        """Ranges of the next level, of about ``SHARD_ENTRIES`` occurrences each.

        They follow from the counts: a context has as many sequences after it as
        it occurs, and what follows a frequent one is spread about as all words are.
        """
        ranges = 1 + sum(self.levels[-1].totals) // SHARD_ENTRIES
        context, inner = self.levels[-1].reached(np.arange(1, ranges) / ranges) if ranges > 1 else (np.zeros(0), np.zeros(0))
        word = self.levels[0].reached(inner)[0] if ranges > 1 else np.zeros(0)
        begins = np.r_[np.zeros((1, 2), dtype=U64), np.c_[context, word].astype(U64)]
        return Ranges(begins[:, 0], begins[:, 1], self.vocabulary)

    def score(self, chunk: Chunk) -> list[np.ndarray]:
        """Per text: tokens, known tokens, and its log10 probability by single words and by the model."""
        words, starts = self.places(chunk.tokens), chunk.starts
        known = words >= 0
        counts = np.zeros(len(words))
        counts[known] = self.levels[0].counts(words[known])
        single = (counts + 1) / (self.training_tokens + self.vocabulary + 1)
        probability = single.copy()
        places = self.sequences(words, starts)
        for k in range(1, len(places)):
            before = self.contexts(places[k - 1], starts, k)
            inside, stored = np.flatnonzero(before >= 0), np.flatnonzero(places[k] >= 0)
            probability[inside] *= _unpack(self.levels[k - 1].values("rest", before[inside]))
            probability[stored] += _unpack(self.levels[k].values("share", places[k][stored]))
        sums = [np.add.reduceat(x, starts) for x in (known.astype(np.int64), np.log10(single), np.log10(probability))]
        return [chunk.sizes, *sums]

    def smooth(self, length: int, shard: int) -> None:
        """Write the smoothed probabilities of one range of one level.

        ``share``: what a sequence itself gets in its context; ``rest``: what
        remains for shorter contexts after it, as a context.
        """
        level = self.levels[length - 1]
        place = np.arange(level.offsets[shard], level.offsets[shard + 1])
        counts = np.diff(level.array(shard, "sums"))
        if length > 1:
            context = level.begins.context_of(shard, level.coded(shard).decode())
            share = (counts - DISCOUNT) / self.levels[length - 2].counts(context)
            _save(f"{level.folders[shard]}/share.npy", _pack(share))
        if length < len(self.levels):
            after, edges = self.levels[length], np.r_[place, place[-1] + 1]
            first, _ = after.search(edges, np.zeros_like(edges))
            used = np.diff(after.counted_before(first)) - DISCOUNT * np.diff(first)
            _save(f"{level.folders[shard]}/rest.npy", _pack(1 - used / counts))


def _rows(numbers: np.ndarray, counts: np.ndarray):
    for start in range(0, len(numbers), 100_000):
        part = slice(start, start + 100_000)
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers[part].astype(U64).view(np.int64)), pa.array(counts[part].astype(np.int64))], ["number", "n"]
        )


def _count_words(batches):
    held, size = [], 0
    for batch in batches:
        for chunk in _token_chunks(batch.column(0)):
            held.append(np.unique(chunk.tokens, return_counts=True))
            size += len(held[-1][0])
            if size > COUNTED_TOKENS:
                yield from _rows(*_add_up(*map(np.concatenate, zip(*held))))
                held, size = [], 0
    if held:
        yield from _rows(*_add_up(*map(np.concatenate, zip(*held))))


def _block(numbers: np.ndarray, counts: np.ndarray) -> bytes:
    """Rising ``numbers`` and their ``counts`` in few bytes: steps and counts are small, so their high bytes are alike."""
    steps = np.diff(numbers, prepend=U64(0)).view(np.uint8).reshape(-1, 8)
    return pa.compress(np.r_[steps.T.ravel(), counts.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.ravel()], "zstd", asbytes=True)


def _open_block(block: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(pa.decompress(block, 12 * size, "zstd"), dtype=np.uint8)
    steps, counts = data[: 8 * size].reshape(8, -1).T, data[8 * size :].reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(U64).ravel()), np.ascontiguousarray(counts).view(np.uint32).ravel()


BLOCKS = pa.schema([("range", pa.int32()), ("size", pa.int32()), ("block", pa.binary())])


def _count_sequences(batches, model: NgramModel, ranges: Ranges):
    """The sequences of the next level and their counts, in blocks for the ranges they belong to."""

    def counted():
        context, word = (np.concatenate(part) for part in zip(*held))
        for which, group in _groups(ranges.find(context, word)):
            numbers, counts = np.unique(ranges.numbers(which, context[group], word[group]), return_counts=True)
            yield pa.RecordBatch.from_pylist([{"range": which, "size": len(numbers), "block": _block(numbers, counts)}], BLOCKS)

    held, size = [], 0
    for batch in batches:
        for chunk in _token_chunks(batch.column(0)):
            held.append(model.longer(chunk))
            size += len(held[-1][0])
            if size > COUNTED_TOKENS:
                yield from counted()
                held, size = [], 0
    if held:
        yield from counted()


def _write_range(path: str, numbers: np.ndarray, n: np.ndarray) -> tuple[str, int, int]:
    """Add up the counts ``n`` of equal ``numbers``, write one range to a folder in ``path``, and return the folder, its size and total."""
    numbers, n = _add_up(numbers, n)
    sums = np.r_[0, np.cumsum(n)]
    folder, coded = f"{path}/{TaskContext.get().partitionId()}", EliasFano.encode(numbers)
    for name in EliasFano.FIELDS:
        _save(f"{folder}/{name}.npy", getattr(coded, name))
    _save(f"{folder}/sums.npy", sums.astype(np.min_scalar_type(sums[-1])))
    return folder, len(numbers), int(sums[-1])


RANGE = "folder string, size long, total long, first long"


def _write_words(words: DataFrame, path: str) -> Level:
    """The level of single words from ``number, n``, partitioned by ranges of numbers."""

    def write(batches):
        parts = [(b.column(0).to_numpy().view(U64), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if parts:
            numbers, n = (np.concatenate(column) for column in zip(*parts))
            folder, size, total = _write_range(path, numbers, n)
            first = int(numbers.min().view(np.int64))
            yield pa.RecordBatch.from_pylist([{"folder": folder, "size": size, "total": total, "first": first}])

    rows = sorted(words.mapInArrow(write, RANGE).collect(), key=lambda row: row["first"] % (1 << 64))
    firsts = np.array([row["first"] for row in rows], dtype=np.int64).view(U64)
    return Level([row["folder"] for row in rows], Ranges(np.zeros_like(firsts), firsts), *_sizes(rows))


def _write_sequences(blocks: DataFrame, ranges: Ranges, path: str) -> Level:
    """The level of the sequences in ``blocks``, one partition for each of the ``ranges``."""

    def write(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            numbers, n = (np.concatenate(column) for column in zip(*(_open_block(row["block"], row["size"]) for row in rows)))
            folder, size, total = _write_range(path, numbers, n)
            yield pa.RecordBatch.from_pylist([{"folder": folder, "size": size, "total": total, "first": rows[0]["range"]}])

    rows = sorted(blocks.mapInArrow(write, RANGE).collect(), key=lambda row: row["first"])
    used = np.array([row["first"] for row in rows], dtype=np.int64)
    begins = Ranges(ranges.contexts[used], ranges.words[used], ranges.vocabulary)
    return Level([row["folder"] for row in rows], begins, *_sizes(rows))


def _sizes(rows) -> tuple[list[int], list[int]]:
    return [row["size"] for row in rows], [row["total"] for row in rows]


def train(documents: DataFrame, text: str = "text", order: int = ORDER) -> NgramModel:
    """The model of all texts of ``documents``, with sequences of up to ``order`` words."""
    spark = documents.sparkSession
    root, texts = work_dir(spark, "ngrams"), documents.select(text)
    counted = "number long, n long"
    # Tasks count before they pass anything on, so counting again before the shuffle would gain nothing.
    words = texts.mapInArrow(_count_words, counted).repartition("number").groupBy("number").agg(F.sum("n").alias("n"))
    words = write_table(words, f"{root}/words")
    unsigned = F.expr("number ^ (-9223372036854775807L - 1)")  # sorts as the number without its sign would
    levels = [_write_words(words.repartitionByRange(1 + words.count() // SHARD_ENTRIES, unsigned), f"{root}/1")]
    for length in range(2, order + 1):
        if not levels[-1].sizes:
            break
        model = NgramModel(list(levels))
        ranges = model.next_ranges()
        shared = spark.sparkContext.broadcast((model, ranges))  # the places of the model's files, not their content
        longer = texts.mapInArrow(lambda batches, shared=shared: _count_sequences(batches, *shared.value), "range int, size int, block binary")
        levels.append(_write_sequences(longer.repartitionById(len(ranges.contexts), "range"), ranges, f"{root}/{length}"))
        if not levels[-1].sizes:
            levels.pop()
            break
    model = NgramModel(levels)
    ranges = [(length, shard) for length, level in enumerate(levels, 1) for shard in range(len(level.sizes))]
    if ranges:

        def smooth(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    model.smooth(row["length"], row["shard"])
                yield batch

        schema = "length long, shard long"
        spark.createDataFrame(ranges, schema).repartition(len(ranges)).mapInArrow(smooth, schema).count()
    return model


def text_scores(spark: SparkSession, model: NgramModel, text: Column) -> Column:
    """A struct column: ``n_tokens, n_known``, and the log10 probability of ``text`` by single words and by the model."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double>")
    def scores(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(chunk) for chunk in _token_chunks(texts)]
        columns = [pa.array(np.concatenate(column)) for column in zip(*parts)]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "base_score", "score"])

    return scores(text)


def run_score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability under a model of the others; a seventh is held out from training."""
    documents = read_table(spark, tables_dir, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    held_out = remainder == HELD_OUT_REMAINDER
    model = train(documents.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), text_scores(spark, model, F.col("text")).alias("s"))
    return scored.select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known",
        F.lit(model.training_tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score",
    )
