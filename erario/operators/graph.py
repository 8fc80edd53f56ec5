"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``links`` (columns ``a``, ``b``).

    Alternates two rounds until the links stop changing: every node links its
    larger neighbours, then its smaller ones, to the smallest node it knows. The
    links become stars around the smallest node of each component. A round is a
    grouped minimum and an equi-join, so a node with many links is never gathered,
    and only a count and a checksum reach the driver. Returns ``node``, ``root`` with
    a row for every linked node; a component's root is among its nodes.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def rewire(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            near = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        else:
            near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = near.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = (moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(least.select("a", F.col("m").alias("b"))))
        return moved.where("a <> b").distinct()

    edges = links.where("a <> b").select("a", "b").distinct().checkpoint()
    state = None
    while True:
        edges = rewire(rewire(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
