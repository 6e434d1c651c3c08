"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
three-word shingles. Documents whose fingerprints differ in at most three bits
are linked, and linked documents form groups.

Fingerprints that close agree on two of five bit blocks, so each is dealt to
one bucket for every pair of blocks. In a bucket, the distances of every
fingerprint to fixed reference fingerprints (pivots) are tabled. By the
triangle inequality two fingerprints cannot be closer than the largest
difference between their rows of that table, which discards most pairs before
their own distance is taken. A bucket that holds too many fingerprints is dealt
out again by more of their bits. Fingerprints are distinct there, so this ends,
and no pair is lost.

Null and empty texts have fingerprint zero and are linked like any other. Rows
that share an id count as one document each. An empty table gives an empty
result.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pagepulse.llm.components import connected_components
from pagepulse.llm.storage import cut_lineage
from pagepulse.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCKS = 5
BUCKET_ROWS = 4096  # fingerprints compared with each other in one bucket; larger buckets are dealt out again
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 32, dtype=np.uint64)


def fingerprint(text: str | None, words_in_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text`` as an unsigned number."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    if len(words) < words_in_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(words_in_shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    for start in range(0, len(bits), 255):  # sums of 255 bits fit a byte, which adds fastest
        ones += np.add.reduce(bits[start : start + 255], axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every row."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t.as_py()) for t in texts], dtype=np.uint64)
        return pa.array(values.view(np.int64))

    return documents.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("fingerprint"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _first_masks(max_bits: int) -> list[int]:
    """Bit masks such that fingerprints up to ``max_bits`` apart agree under one of them."""
    blocks = max(BLOCKS, max_bits + 2)
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def _finer_masks(mask: int, max_bits: int) -> list[int]:
    """``mask`` with one more part of the remaining bits: ``max_bits`` differences spare one of the parts."""
    free = [1 << k for k in range(64) if not mask >> k & 1]
    parts = [sum(part.tolist()) for part in np.array_split(np.array(free, dtype=object), max_bits + 1) if len(part)]
    return [mask | part for part in parts]


def _merge(parent: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """``parent`` (each row's smallest linked row so far) after linking ``first`` with ``second``."""
    while len(first):
        a, b = parent[first], parent[second]
        apart = a != b
        first, second = first[apart], second[apart]
        np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (parent != (above := parent[parent])).any():
            parent = above
    return parent


def link_bucketed(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of equal ``bucket``, enough to connect all that are ``max_bits`` apart."""
    tables = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((tables[:, 0], bucket))
    bucket, prints, tables = bucket[order], prints[order], tables[order]
    parent, here, step = np.arange(len(prints)), np.arange(len(prints)), 1
    while len(here):
        here = here[here + step < len(prints)]
        there = here + step
        # Sorted by the first pivot's distance: who is too far along now stays so in later steps.
        near = (bucket[here] == bucket[there]) & (tables[there, 0] - tables[here, 0] <= max_bits)
        here, there = here[near], there[near]
        left, right = here, there
        for columns in (slice(1, 8), slice(8, None)):
            close = (np.abs(tables[left, columns] - tables[right, columns]) <= max_bits).all(axis=1)
            left, right = left[close], right[close]
        linked = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        parent = _merge(parent, left[linked], right[linked])
        step += 1
    linked = parent != np.arange(len(prints))
    return prints[linked], prints[parent[linked]]


def _whole_buckets(batches):
    """The rows of ``batches``, sorted by mask and key, in parts that never split a bucket."""
    held = None
    for batch in batches:
        rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        rows = rows if held is None else np.concatenate([held, rows], axis=1)
        changes = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        cut = changes[-1] if len(changes) else 0
        if cut:
            yield rows[:, :cut]
        held = rows[:, cut:]
    if held is not None:
        yield held


def _link_partition(batches, max_bits: int):
    for masks, keys, prints in _whole_buckets(batches):
        starts = np.r_[True, (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])]
        alone = starts & np.r_[starts[1:], True]
        first, second = link_bucketed(np.cumsum(starts)[~alone], prints[~alone].view(np.uint64), max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(first.view(np.int64)), pa.array(second.view(np.int64))], ["a", "b"])


def link_near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fingerprint`` values at most ``max_bits`` apart."""
    spark = prints.sparkSession
    masks = _first_masks(max_bits)
    dealt = prints.select("fingerprint", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    links = None
    while True:
        dealt = dealt.select("mask", F.expr("fingerprint & mask").alias("key"), "fingerprint")
        sizes = dealt.groupBy("mask", "key").agg(F.count("*").alias("rows"))
        full = cut_lineage(sizes.where(F.col("rows") > BUCKET_ROWS).select("mask", "key"))
        fitting = dealt.join(full, ["mask", "key"], "left_anti")
        found = (
            fitting.repartition("mask", "key")
            .sortWithinPartitions("mask", "key")
            .mapInArrow(lambda batches: _link_partition(batches, max_bits), "a long, b long")
        )
        links = found if links is None else links.unionByName(found)
        if full.isEmpty():
            return links
        finer = {m: _finer_masks(m, max_bits) for m in masks}
        pairs = [(_signed(mask), _signed(child)) for mask, children in finer.items() for child in children]
        children = spark.createDataFrame(pairs, "mask long, finer long")
        over = dealt.join(full, ["mask", "key"], "left_semi").join(F.broadcast(children), "mask")
        dealt = cut_lineage(over.select("fingerprint", F.col("finer").alias("mask")).distinct())
        masks = sorted({child for children in finer.values() for child in children})


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    ``component_id`` is the smallest id among the documents that a chain of
    links reaches, the document itself included.
    """
    prints = cut_lineage(fingerprints(documents, doc_id, text))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(link_near_fingerprints(distinct.select("fingerprint"), max_bits))
    labelled = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("label")
    )
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    by_print = labelled.join(smallest, "label").select(F.col("fingerprint").alias("_print"), "component_id")
    joined = prints.join(by_print, F.col("fingerprint") == F.col("_print"))
    return joined.select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest id, and one row of those that are equal.

    Rows can share an id or have none, so they are told apart by id and text.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text"))
    groups = near_duplicates(documents.select(key.alias("doc_id"), "text"))
    kept = groups.select(F.col("component_id").alias("_kept")).distinct()
    rows = documents.select(F.struct("*").alias("_row"), key.alias("_key"))
    joined = rows.join(kept, F.col("_key") == F.col("_kept"), "left_semi")
    first = F.row_number().over(W.partitionBy("_key").orderBy(F.lit(0)))
    return joined.withColumn("_copy", first).where(F.col("_copy") == 1).select("_row.*")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the group of near duplicates it belongs to."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
