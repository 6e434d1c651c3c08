"""Connected components of an edge table by alternating star operations.

Each round links every node's larger neighbours to its smallest neighbour, then
every node and its smaller neighbours to the smallest of them. The edges end as
one star per component, centred on its smallest node. Edges stay distributed
throughout; only their number and checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.storage import cut_lineage


def _attach(edges: DataFrame) -> DataFrame:
    """``edges`` (node, other) with ``centre``: the smallest of a node and its neighbours."""
    smallest = edges.groupBy(F.col("node").alias("_node")).agg(F.min("other").alias("_other"))
    joined = edges.join(smallest, F.col("node") == F.col("_node"))
    return joined.select("node", "other", F.least("node", "_other").alias("centre"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    larger = _attach(both).where(F.col("other") > F.col("node"))
    return larger.select(F.col("other").alias("node"), F.col("centre").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Needs edges from larger to smaller nodes, as ``_large_star`` returns them."""
    linked = _attach(edges)
    pairs = F.explode(F.array(F.struct("other", "centre"), F.struct(F.col("node").alias("other"), "centre")))
    pair = linked.select(pairs.alias("pair")).select(F.col("pair.other").alias("node"), F.col("pair.centre").alias("other"))
    return pair.where(F.col("node") != F.col("other")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns of one sortable type).

    ``component`` is the smallest node reachable. An edge from a node to itself
    adds nothing; nodes with no other edge are absent.
    """
    first, second = edges.columns
    current = cut_lineage(
        edges.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other"))
        .where(F.col("node") != F.col("other"))
        .distinct()
    )
    seen = None
    while True:
        state = current.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node, other))").alias("sum")).first()
        if state == seen or not state["n"]:
            stars = current.select("node", F.col("other").alias("component"))
            centres = current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            return stars.unionByName(centres)
        seen = state
        current = cut_lineage(_small_star(_large_star(current)))
