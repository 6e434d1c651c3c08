"""Quality scores of texts from statistics of how they are written.

A text is described by its length, its kinds of characters, how long its words
and lines are, and how often they repeat. Boosted trees learn from labelled
documents which statistics go with good texts.

The trees are fitted on a sample of at most about ``sample_rows`` labelled
documents, picked by a hash of their ids; one task holds their statistics, not
their texts. Null and empty texts have all statistics zero and get a score like
any other. Rows without a label are not learned from. Without any labelled row
every score is 0.5.
"""

from __future__ import annotations

import pickle
import string
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.boosted_trees import BoostedTrees, fit
from pagepulse.sources.tables import read_table

SAMPLE_ROWS = 50_000
GOOD_FROM = 0.3
BLOCK_BYTES = 1 << 20  # repetition is looked for within so much text at a time
SENTENCE_MARKS = b".,;:?!\"'()-"
CHARACTER_KINDS = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    SENTENCE_MARKS,
    bytes(c for c in string.punctuation.encode() if c not in SENTENCE_MARKS),
    bytes(range(128, 256)),
]
SENTENCE_ENDS = (b".", b"?", b"!", b":", b'"')
STATISTICS = 10 + len(CHARACTER_KINDS)


def statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` numbers that describe ``text``."""
    data = (text or "").encode()
    if not data:
        return [0.0] * STATISTICS
    words = distinct = pairs = repeats = longest = 0
    lines = distinct_lines = ended = 0
    for start in range(0, len(data), BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES]
        found, rows = block.split(), [row for row in block.split(b"\n") if row]
        words += len(found)
        distinct += len(set(found))
        pairs += len(set(zip(found, found[1:])))
        repeats += sum(map(eq, found, found[1:]))
        longest = max(longest, max(map(len, found), default=0))
        lines += len(rows)
        distinct_lines += len(set(rows))
        ended += sum(row.endswith(SENTENCE_ENDS) for row in rows)
    kinds = [len(data) - len(data.translate(None, kind)) for kind in CHARACTER_KINDS]
    per_word, per_line = 1 / max(words, 1), 1 / max(lines, 1)
    return [
        float(np.log1p(len(data))), float(np.log1p(words)), float(np.log1p(longest)),
        len(data) * per_word, distinct * per_word, pairs * per_word, repeats * per_word,
        words * per_line, distinct_lines * per_line, ended * per_line,
        *(count / len(data) for count in kinds),
    ]


def _statistics_table(texts: pa.Array) -> np.ndarray:
    return np.array([statistics(text.as_py()) for text in texts], dtype=np.float64).reshape(-1, STATISTICS)


def train(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> BoostedTrees:
    """Trees for the ``label`` (0 or 1) that ``labels`` gives some of the ``documents``."""
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    share = sample_rows / max(known.count(), 1)
    pick = F.pmod(F.xxhash64(F.col(doc_id).cast("string")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = known.where(pick < share).select(F.col(doc_id).alias("_doc"), F.col(label).cast("double").alias("label"))
    # About sample_rows rows of two numbers.
    texts = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    labelled = texts.join(F.broadcast(sample), F.col("_id") == F.col("_doc"))

    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array(list(_statistics_table(texts)), pa.list_(pa.float64()))

    def fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.c_[batch.column(1).to_numpy(), np.stack(batch.column(0).to_numpy(zero_copy_only=False))] for batch in batches if batch.num_rows]
        table = np.concatenate(rows) if rows else np.zeros((0, STATISTICS + 1))
        table = table[np.lexsort(table.T)]  # the order in which rows arrive changes no sum
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit(table[:, 1:], table[:, 0]))]})

    described = labelled.select(describe("text").alias("statistics"), "label").repartition(1)
    fitted = described.mapInArrow(fit_rows, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit(np.zeros((0, STATISTICS)), np.zeros(0))


def quality_score(spark: SparkSession, model: BoostedTrees, text: Column) -> Column:
    """How likely ``text`` is to be labelled 1, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.probability(_statistics_table(texts)), pa.float64())

    return score(text)


def keep_good_documents(spark: SparkSession, documents: DataFrame, model: BoostedTrees, good_from: float = GOOD_FROM) -> DataFrame:
    """The documents that score at least ``good_from``."""
    scored = documents.withColumn("_quality", quality_score(spark, model, F.col("text")))
    return scored.where(F.col("_quality") >= good_from).select(documents.columns)


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score; a fifth of the documents is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(documents.where(~held_out), read_table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
