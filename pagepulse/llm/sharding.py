"""Weighted rendezvous sharding of rows by a stable key.

Every shard draws a pseudo-random distance for a key, scaled by its weight;
the nearest shard takes the row. A new shard only takes the rows it is nearest
to, so all other rows stay where they were.

Only DataFrame functions are used. A null key is a key like any other, and
rows with equal keys share a shard. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pagepulse.llm.storage import cut_lineage
from pagepulse.sources.tables import read_table

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SLOT_BUCKETS = 4096  # per shard: no task numbers more than a few thousandths of a shard's rows


def _distance(key: Column, shard: int, weight: float) -> Column:
    """The distance of ``shard`` from ``key``: exponential with rate ``weight``."""
    bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
    uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("distance"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: dict[int, float]) -> Column:
    """The shard of ``key`` among ``weights`` (shard number to positive weight)."""
    if not weights or any(w <= 0 for w in weights.values()):
        raise ValueError("every shard needs a positive weight")
    nearest = [_distance(key, shard, weight) for shard, weight in weights.items()]
    return (F.least(*nearest) if len(nearest) > 1 else nearest[0])["shard"]


def number_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add ``slot``, in place of a column of that name: the row's place in its shard, counted from 0 without gaps.

    Rows are dealt to buckets by their place in the input, numbered within each
    bucket, and moved up by the rows of the buckets before it, so neither a
    large shard nor a repeated key gathers in one task.
    """
    bucket = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(SLOT_BUCKETS)).cast("int")
    dealt = cut_lineage(rows.withColumn("_bucket", bucket))
    sizes = dealt.groupBy(F.col(shard).alias("_shard"), F.col("_bucket").alias("_group")).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(W.partitionBy("_shard").orderBy("_group")) - F.col("_rows")
    offsets = sizes.select("_shard", "_group", before.alias("_before"))
    numbered = dealt.withColumn("_place", F.row_number().over(W.partitionBy(shard, "_bucket").orderBy(F.lit(0))) - 1)
    # At most SLOT_BUCKETS rows of three numbers per shard.
    kept = [name for name in rows.columns if name != slot]
    joined = numbered.join(
        F.broadcast(offsets), (F.col(shard) == F.col("_shard")) & (F.col("_bucket") == F.col("_group"))
    )
    return joined.select(*kept, (F.col("_before") + F.col("_place")).alias(slot))


def shard_rows(rows: DataFrame, key: str, weights: dict[int, float]) -> DataFrame:
    """``rows`` with the ``shard`` of each row's ``key`` (an existing ``shard`` column is replaced)."""
    return rows.withColumn("shard", rendezvous_shard(F.col(key), weights))


def write_shards(rows: DataFrame, key: str, weights: dict[int, float], path: str) -> None:
    """Write ``rows`` as one Parquet folder per shard, splitting large shards over several files."""
    shard_rows(rows, key, weights).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def run_shard_documents(spark: SparkSession, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """Each document's size, checksum, shard, place in the shard, and shard once one more is added."""
    weights = {shard: 1.0 for shard in range(shards)}
    body = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(body) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), {**weights, shards: 1.0}).alias("grown_shard"),
    )
    numbered = number_slots(documents)
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")
