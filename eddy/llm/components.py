"""Connected components of a graph whose links are rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.scratch import Scratch


def _state(pairs: DataFrame) -> tuple:
    """Number and checksum of the pairs."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, root)`` for each node of ``links(a, b)``; the root is the smallest node reachable.

    Links are turned into stars: every round ties the larger neighbours of a
    node to its smallest neighbour, then the smaller ones, until nothing
    changes (Kiveris and others, 2014). A round is two aggregations with
    partial sums and two joins that Spark can split where a node has very many
    links. Links with a null end are ignored; a node linked to itself only is
    its own root.
    """
    links = links.select("a", "b").dropna().select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = scratch.save(links.distinct())
    nodes = links.select("a").union(links.select("b")).distinct().withColumnRenamed("a", "node")
    pairs = links.filter("a != b")
    before = _state(pairs)
    while before[0]:
        # Merge joins, as broadcasts of many rounds would pile up in the driver's memory.
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        far = both.join(least.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = far.groupBy("a").agg(F.min("b").alias("m"))
        near = far.join(least.hint("merge"), "a")
        pairs = near.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct()
        pairs = scratch.save(pairs)
        now = _state(pairs)
        if now == before:
            break
        before = now
    return nodes.join(pairs, nodes["node"] == pairs["a"], "left").select("node", F.coalesce("b", "node").alias("root"))


def first_members(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] >= 0:
            continue
        root[i], edge = i, np.array([i])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & (root < 0))
            root[edge] = i
    return root
