"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the session, the documents that the one before kept, and the
folder of tables. All but the last return documents with their columns as they
were.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm import bpe, decontaminate, language, secret_scan, simhash
from pagepulse.session import work_dir
from pagepulse.sources.tables import read_table


def known_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts in no language that the labelled documents are in."""
    models = language.train(read_table(spark, tables_dir, "documents"))
    return language.keep_known_languages(spark, documents, models)


def without_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one_of_each_group(documents)


def without_benchmark_texts(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontaminate.drop_leaking_documents(documents, read_table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces credentials in the texts and keeps all documents."""
    return secret_scan.redact_secrets(documents).withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces the texts by their token ids."""
    return bpe.encode_documents(documents, bpe.default_tokenizer())


STAGES = [
    ("language ID", known_languages),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_texts),
    ("secret scans", without_secrets),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages, each written before the next begins."""
    documents, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
