"""Approximate nearest neighbours with an inverted multi-index.

Directions are cut into two halves, and each half is quantised by its own
k-means codebook, so a pair of centroids names a cell. For a query, the pairs
are visited in the order of their summed distances, with a heap, until their
cells hold a given share of all vectors. The vectors in those cells are then
ranked by their exact cosine.

The codebooks are fitted on at most about ``SAMPLE_VECTORS`` vectors; every
vector is indexed. Of identical vectors only as many stay in the index as can
be among a query's nearest. Vectors that are null, zero, of another length than
most, or hold null or non-finite components take no part; nor do rows without an
id. Of rows that share an id, the one with the smallest vector counts.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pagepulse.llm.storage import cut_lineage
from pagepulse.sources.tables import read_table

CENTROIDS = 32  # per half
SAMPLE_VECTORS = 20_000
PROBED_SHARE = 0.6  # directions without clusters need this much for a recall above 0.95
NEIGHBOURS = 5
BLOCK_VECTORS = 50_000  # indexed vectors, or queries, that one task compares at once
QUERY_STEP = 50


def valid_vector(vector: Column) -> Column:
    """Whether ``vector`` has a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points * points).sum(1)[:, None] - 2 * points @ centres.T + (centres * centres).sum(1)[None, :]


def k_means(points: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Up to ``count`` centres of ``points``."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(7).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def visited_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Which cells a query visits, given its distances to the centroids of both halves.

    Takes pairs by increasing summed distance until their ``sizes`` reach ``wanted``.
    """
    first, second = left.argsort(kind="stable"), right.argsort(kind="stable")
    visited, found = np.zeros(sizes.shape, dtype=bool), 0
    heap = [(left[first[0]] + right[second[0]], 0, 0)]
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        visited[first[i], second[j]] = True
        found += sizes[first[i], second[j]]
        if j + 1 < len(second):
            heapq.heappush(heap, (left[first[i]] + right[second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (left[first[i + 1]] + right[second[0]], i + 1, 0))
    return visited


class Codebooks:
    """Centroids of both halves of the sampled directions."""

    def __init__(self, sample: np.ndarray):
        self.half = (sample.shape[1] + 1) // 2
        directions = _unit(sample)
        self.left = k_means(directions[:, : self.half], CENTROIDS)
        self.right = k_means(directions[:, self.half :], CENTROIDS)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        directions = _unit(vectors)
        return _distances(directions[:, : self.half], self.left), _distances(directions[:, self.half :], self.right)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _nearest_in_block(queries: pd.DataFrame, entries: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest of ``entries`` for each query, among the cells that it visits."""
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or entries.empty:
        return pd.DataFrame(columns=columns)
    ids, rights, vectors = entries["id"].to_numpy(), entries["right"].to_numpy(), _matrix(entries["vector"])
    directions, found = _unit(vectors), []
    for start in range(0, len(queries), 256):
        part = queries.iloc[start : start + 256]
        asked = _matrix(part["vector"])
        rough = _unit(asked) @ directions.T
        for row, (query, cells) in enumerate(zip(part["id"], part["cells"])):
            open_ = np.isin(rights, cells) & (ids != query)
            near = np.where(open_, rough[row], -2.0)
            if len(near) > count:
                # Rounding in the product may order near-equal ones wrongly, so all that tie with the last stay.
                near = np.where(near >= np.partition(near, -count)[-count] - 1e-9, near, -2.0)
            at = np.flatnonzero(near > -2.0)
            x, y = asked[row], vectors[at]
            score = (y * x).sum(axis=1) / (np.sqrt((x * x).sum()) * np.sqrt((y * y).sum(axis=1)))
            best = np.lexsort((ids[at], -score))[:count]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame(columns=columns)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", count: int = NEIGHBOURS
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``count`` nearest found for each query.

    ``is_query`` picks the queries by the column ``id``. Equal scores go to the
    smaller id.
    """
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score double"
    usable = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = usable.where(F.col("id").isNotNull() & valid_vector(F.col("vector")))
    rows = cut_lineage(usable.groupBy("id").agg(F.min("vector").alias("vector")))
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == length["size"])
    pick = F.pmod(F.xxhash64("id"), F.lit(length["count"])) < SAMPLE_VECTORS
    books = Codebooks(np.array([row["vector"] for row in rows.where(pick).select("vector").collect()] or [rows.first()["vector"]]))

    @F.pandas_udf("struct<left:int,right:int>")
    def cell(column: pd.Series) -> pd.DataFrame:
        left, right = books.distances(_matrix(column))
        return pd.DataFrame({"left": left.argmin(axis=1), "right": right.argmin(axis=1)})

    copies = W.partitionBy("vector").orderBy("id")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).drop("copy")
    index = cut_lineage(distinct.withColumn("cell", cell("vector")).select("id", "vector", "cell.left", "cell.right"))
    sizes = np.zeros((len(books.left), len(books.right)))
    for row in index.groupBy("left", "right").count().collect():  # one row per cell, CENTROIDS squared at most
        sizes[row["left"], row["right"]] = row["count"]
    queries = rows.where(is_query)
    query_parts = 1 + queries.count() // BLOCK_VECTORS
    parts = [1 + int(n) // BLOCK_VECTORS for n in sizes.sum(axis=1)]

    @F.pandas_udf("array<struct<left:int,part:int,cells:array<int>>>")
    def visits(column: pd.Series) -> pd.Series:
        """The blocks that hold a query's cells, each with the cells to compare there."""
        wanted = PROBED_SHARE * sizes.sum() + count
        rows = []
        for left, right in zip(*books.distances(_matrix(column))):
            visited = visited_cells(left, right, sizes, wanted)
            rows.append([
                {"left": int(k), "part": part, "cells": np.flatnonzero(visited[k]).tolist()}
                for k in np.flatnonzero(visited.any(axis=1))
                for part in range(parts[k])
            ])
        return pd.Series(rows)

    asked = queries.select("id", "vector", F.explode(visits("vector")).alias("visit")).select(
        "id", "vector", "visit.*", F.pmod(F.xxhash64("id"), F.lit(query_parts)).alias("query_part")
    )
    part_of = F.element_at(F.array(*map(F.lit, parts)), F.col("left") + 1)
    entries = index.withColumn("part", F.pmod(F.xxhash64("id"), part_of).cast("int")).withColumn(
        "query_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long")))
    )
    block = ["left", "part", "query_part"]
    found = asked.groupBy(*block).cogroup(entries.groupBy(*block)).applyInPandas(
        lambda q, e: _nearest_in_block(q, e, count), result
    )
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every fiftieth vector, among all others."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("id") % QUERY_STEP == 0)
