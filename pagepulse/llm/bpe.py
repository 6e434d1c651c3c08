"""Byte-level BPE encoding with a tokenization automaton.

The automaton reads tokens: a state is what may follow the token just read, and
a sequence of tokens has a path exactly if BPE would produce it. It starts with
one arc per byte in every state. Each merge of ``u`` and ``v`` adds a gadget:
where ``u`` and then ``v`` could be read, an arc for the joined token takes
their place, and ``v`` may no longer follow ``u``. States and arcs made from
others are stored as their difference from them.

A word is encoded by walking a table of the tokens' bytes and following the arcs
that exist. Exactly one path spells it. Decoding joins the arcs' labels.

Texts are split into words as byte-level tokenizers do, and special tokens in a
text become their own ids. Null is encoded as an empty text, which has no ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_CHUNKS = 600_000
# The split of byte-level BPE: contractions, then words, numbers and symbols with a space before them, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|$)")
_BEFORE_WORD = re.compile(r"(?= \S)")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class MergeAutomaton:
    """The tokenization automaton of ``merges`` over the tokens ``labels`` (id to bytes)."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        self.parts: dict[int, tuple[int, int]] = {}  # a joined token's two halves
        self.made: dict[int, int] = dict.fromkeys(labels, -1)  # the merge that made a token; -1: a byte
        self.barred: dict[tuple[int, int], int] = {}  # the merge from which on the second may not follow the first
        self.arcs: dict[tuple[int, int], bool] = {}
        self.steps: dict[int, int] = {}  # table of the tokens' bytes: 256 times a node plus a byte, to the next node
        self.ends: list[int] = [-1]  # the token that ends at each node, or -1
        self.longest = max(map(len, labels.values()))
        for token, label in labels.items():
            if len(label) == 1:
                self._add_label(token, label)
        for rank, (first, second, joined) in enumerate(merges):
            if joined in self.parts:
                raise ValueError(f"two merges make the token {joined}")
            usable = self.has_arc(first, second, rank)
            self.parts[joined], self.made[joined], self.barred[first, second] = (first, second), rank, rank
            if usable:  # else no text ever holds the two side by side
                self._add_label(joined, labels[joined])

    def _add_label(self, token: int, label: bytes) -> None:
        node = 0
        for byte in label:
            node = self.steps.setdefault(node << 8 | byte, len(self.ends))
            if node == len(self.ends):
                self.ends.append(-1)
        self.ends[node] = token

    def has_arc(self, state: int, token: int, merges: int) -> bool:
        """Whether ``token`` may follow the token ``state`` once the first ``merges`` gadgets are in place."""
        while True:
            if self.barred.get((state, token), merges) < merges:
                return False
            newer = max(self.made[state], self.made[token])
            if newer < 0:
                return True
            if self.made[token] == newer:  # the arc was added where its first half had one
                token, merges = self.parts[token][0], newer + 1
            else:  # the state was copied from that of its second half
                state, merges = self.parts[state][1], newer

    def _tokens_from(self, word: bytes, start: int) -> list[tuple[int, int]]:
        """The tokens that ``word`` spells from ``start``, shortest first, each after its end."""
        found, node, step, ends, place = [], 0, self.steps.get, self.ends, start
        for byte in word[start : start + self.longest]:
            node = step(node << 8 | byte)
            if node is None:
                break
            place += 1
            if ends[node] >= 0:
                found.append((place, ends[node]))
        return found

    def encode(self, word: bytes) -> list[int]:
        """The tokens of ``word``: the one path that spells it, longest tokens tried first."""
        path, starts, choices, dead = [], [0], [self._tokens_from(word, 0)], set()
        arcs, last = self.arcs, len(self.made)
        while starts[-1] < len(word):
            options = choices[-1]
            while options:
                end, token = options.pop()
                if end in dead:
                    continue
                if path:
                    step = path[-1], token
                    if step not in arcs:
                        arcs[step] = self.has_arc(*step, last)
                    if not arcs[step]:
                        continue
                path.append(token)
                starts.append(end)
                choices.append(self._tokens_from(word, end))
                break
            else:  # only one path leads to each place, so no other can make use of it
                dead.add(starts.pop())
                choices.pop()
                path.pop()
        return path


class ByteBpe:
    """Encodes and decodes texts with the vocabulary of a ``tokenizers`` JSON file of byte-level BPE."""

    def __init__(self, definition: dict):
        model, letters = definition["model"], byte_letters()
        vocabulary: dict[str, int] = model["vocab"]
        self.labels = {token: bytes(map(letters.__getitem__, text)) for text, token in vocabulary.items()}
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self.automaton = MergeAutomaton(self.labels, [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges])
        self.special = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self.labels |= {token: text.encode() for text, token in self.special.items()}
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _encode_chunk(self, chunk: str) -> bytes:
        words, known = WORDS.findall(chunk), self.words
        for word in words:
            if word not in known:
                known[word] = array("I", self.automaton.encode(word.encode())).tobytes()
        return b"".join(map(known.__getitem__, words))

    def _encode_plain(self, text: str) -> bytes:
        """A space before a character that is not white space always begins a word, so texts are cut there."""
        if _SPACE_BEFORE_SPACE.search(text):
            chunks = _BEFORE_WORD.split(text)
        else:
            first, *rest = text.split(" ")
            chunks = [first, *map(" ".__add__, rest)]
        known = self.chunks
        for chunk in set(chunks).difference(known):
            known[chunk] = self._encode_chunk(chunk)
        ids = b"".join(map(known.__getitem__, chunks))
        if len(known) > CACHED_CHUNKS:
            for memory in (known, self.words, self.automaton.arcs):
                memory.clear()
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``."""
        if not text:
            return np.empty(0, dtype="<u4")
        parts = [text]
        if any(token in text for token in self.special):
            parts = re.split("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")", text)
        special = {part: np.array([token], dtype="<u4").tobytes() for part, token in self.special.items()}
        ids = b"".join(special[part] if part in special else self._encode_plain(part) for part in parts)
        return np.frombuffer(ids, dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text whose tokens are ``ids``."""
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


def load_tokenizer(path: str) -> ByteBpe:
    with open(path, encoding="utf-8") as file:
        return ByteBpe(json.load(file))


def default_tokenizer() -> ByteBpe:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def token_ids(spark: SparkSession, tokenizer: ByteBpe, text: Column) -> Column:
    """The ids of ``text`` as an array of integers."""
    shared = spark.sparkContext.broadcast(tokenizer)  # a vocabulary of fixed size; workers keep it between tasks

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = [shared.value.encode(text.as_py()) for text in texts]
        offsets = np.r_[0, np.cumsum([len(row) for row in ids])].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).view(np.int32)))

    return encode(text)


def encode_documents(documents: DataFrame, tokenizer: ByteBpe, text: str = "text") -> DataFrame:
    """``documents`` with ``token_ids`` in place of their texts, and of another column of that name."""
    others = [name for name in documents.columns if name != "token_ids" or name == text]
    encoded = documents.select(*[F.col(f"`{name}`") for name in others]).withColumn(text, token_ids(documents.sparkSession, tokenizer, F.col(text)))
    return encoded.withColumnRenamed(text, "token_ids")


def run_encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the text decoded from them."""
    from hashlib import sha256

    shared = spark.sparkContext.broadcast(default_tokenizer())

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def round_trip(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            ids = shared.value.encode(text.as_py())
            decoded = shared.value.decode(ids).encode()
            rows.append((len(ids), sha256(ids.tobytes()).hexdigest(), sha256(decoded).hexdigest()))
        return pa.StructArray.from_arrays([pa.array(c) for c in zip(*rows)], ["n_tokens", "ids_sha256", "decoded_sha256"])

    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", round_trip(F.col("text")).alias("encoded")).select("doc_id", "encoded.*")
