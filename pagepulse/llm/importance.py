"""Importance resampling: draw the documents that are most like a target corpus.

Every run of one to three words counts in one of ``BUCKETS`` buckets. A bucket
gains weight if the target texts use it more than the documents do. A
document's weight is the sum over its runs of words. Random noise is added to
the weights, and the documents with the highest sums are drawn, which draws
them without replacement in proportion to their weights.

Each text is scanned once. Its buckets, two bytes for each run of words, are
kept in a table under the session's checkpoint folder; counting and weighing
read that table. Null and empty texts have no words and the weight 0. Rows that
repeat count each time. An empty table gives an empty result. Columns other
than the id and the text are not looked at.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pagepulse.llm.fill_in_middle import drawn_numbers
from pagepulse.llm.storage import cut_lineage, write_table
from pagepulse.session import work_dir
from pagepulse.sources.tables import read_table

BUCKETS = 10_000
SEED = 42
DRAWN_PERCENT = 5
LEAST_WORDS = 20
GAIN_UNIT = 1000  # gains are whole thousandths of a natural logarithm

_SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# A word and the two after it, each with the space before it. Overlapping matches begin at every word.
_RUNS = regex.compile(rb"(?<![^ ])([^ ]++)(?:( [^ ]++)( [^ ]++)?)?")


def scan(text: str | None) -> tuple[int, array]:
    """The number of words of ``text``, and the bucket of every run of one to three words."""
    # Bytes beyond ASCII are part of words, and only A-Z change in lower case.
    words = _SEPARATORS.sub(b" ", (text or "").encode().lower()).strip(b" ")
    count, buckets = 0, array("H")
    for match in _RUNS.finditer(words, overlapped=True):
        count, checksum = count + 1, 0
        for part in match.groups():
            if part is None:
                break
            checksum = crc32(part, checksum)
            buckets.append(checksum % BUCKETS)
    return count, buckets


def _scan_column(text: str) -> Column:
    """The column ``text``, scanned: ``n_words`` and ``buckets``."""
    return F.arrow_udf(_scan_all, "struct<n_words:long,buckets:binary>")(text)


def _scan_all(texts: pa.Array) -> pa.Array:
    found = [scan(text.as_py()) for text in texts]
    columns = [pa.array([n for n, _ in found], pa.int64()), pa.array([b.tobytes() for _, b in found], pa.binary())]
    return pa.StructArray.from_arrays(columns, ["n_words", "buckets"])


def _numbers(buckets: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(buckets.to_pylist()), dtype=np.uint16)


def bucket_counts(scanned: DataFrame) -> np.ndarray:
    """How many runs of words of all rows fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch.column(0)), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(total)], ["bucket", "n"])

    counted = scanned.select("buckets").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, dtype=np.int64)
    for row in counted.collect():  # one row per bucket
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a run of words in each bucket adds to a document's weight, given the counts of both sides."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = (target + 1.0) * all_documents / ((documents + 1.0) * all_target)
    return np.array([math.floor(GAIN_UNIT * math.log(ratio)) for ratio in ratios.tolist()], dtype=np.int64)


def weigh_documents(documents: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row of ``documents``; a feature is a run of words."""
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).alias("doc_id"), _scan_column(text).alias("s")).select("doc_id", "s.*")
    stored = write_table(rows, f"{work_dir(spark, 'importance')}/buckets")
    wanted = target.select(_scan_column(target_text).alias("s")).select("s.buckets")
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(stored), bucket_counts(wanted)))

    @F.arrow_udf("long")
    def weight(buckets: pa.Array) -> pa.Array:
        sums = np.r_[0, np.cumsum(gains.value[_numbers(buckets)])]
        ends = np.cumsum([len(b.as_py()) // 2 for b in buckets], dtype=np.int64)
        return pa.array(np.diff(sums[np.r_[0, ends]]))

    features = F.octet_length("buckets").cast("long") / 2
    return stored.select("doc_id", "n_words", features.cast("long").alias("n_features"), weight("buckets").alias("weight"))


def _noise(key: Column, seed: int) -> Column:
    uniform = (drawn_numbers(key, seed, 1)[0] + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(-GAIN_UNIT * F.ln(-F.ln(uniform)))


def rank_documents(weighed: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Adds ``score`` and, for the drawn documents, ``rank`` from 1.

    Drawn are ``percent`` of the documents with at least ``least_words`` words.
    Rows are sorted into ranges, numbered within each range and moved up by the
    ranges before it, so no task holds them all.
    """
    scored = weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)).withColumn("_out", F.col("n_words") < least_words)
    order = [F.col("_out"), F.col("score").desc(), F.col("doc_id")]
    ranged = cut_lineage(scored.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_rows"), F.count_if(~F.col("_out")).alias("_open"))
    # One row per range.
    before = F.sum("_rows").over(W.orderBy("_range")) - F.col("_rows")
    drawn = F.floor(F.sum("_open").over(W.partitionBy()) * percent / 100)
    offsets = sizes.select("_range", before.alias("_before"), drawn.alias("_drawn"))
    placed = ranged.withColumn("_place", F.row_number().over(W.partitionBy("_range").orderBy(*order)))
    rank = F.col("_before") + F.col("_place")
    ranked = placed.join(F.broadcast(offsets), "_range")
    return ranked.select(*weighed.columns, "score", F.when(~F.col("_out") & (rank <= F.col("_drawn")), rank).alias("rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` that are drawn for being like the texts of ``target``."""
    ranked = rank_documents(weigh_documents(documents, target, doc_id, text), percent)
    drawn = ranked.where(F.col("rank").isNotNull()).select(F.col("doc_id").alias("_drawn"))
    return documents.join(drawn, F.col(doc_id) == F.col("_drawn"), "left_semi")


def run_resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's likeness to the benchmark items, its score, and its rank if it is drawn."""
    weighed = weigh_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return rank_documents(weighed).select("doc_id", "n_features", "weight", "score", "rank")
