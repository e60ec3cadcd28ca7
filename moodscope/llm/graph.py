"""Connected components by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.shared import settled


def _state(edges: DataFrame) -> tuple[int, int]:
    n, total = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return n, total


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it reaches) for every node of the links (u, v).

    Each pass points a node's larger neighbours, then its smaller ones, at the
    smallest of them, so long chains halve and the edges never grow in number.
    A node with very many links is reduced before the shuffle.
    """
    edges = settled(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        root = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(root, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(root.select("u", "m"))
        edges = settled(smaller.where("u <> v").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("node", F.col("node").alias("component")))
