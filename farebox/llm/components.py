"""Connected components of a link table, by Spark joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Every node tells its larger neighbours its smallest neighbour (or itself)."""
    both = links.union(links.select(F.col("b"), F.col("a"))).toDF("node", "near")
    low = F.least("node", F.min("near").over(Window.partitionBy("node")))
    return (both.select("node", "near", low.alias("low"))
            .where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every node tells itself and its smaller neighbours the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    low = down.select("node", "near", F.min("near").over(Window.partitionBy("node")).alias("low"))
    return (low.select(F.explode(F.array("node", "near")).alias("a"), F.col("low").alias("b"))
            .where("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) for every node of ``links`` (columns a, b) but the roots.

    Two nodes are connected exactly if they have the same root, their component's
    smallest node. The two steps alternate until the links are stars around the
    roots, which takes about the logarithm of the longest path in rounds. Each
    round's links are written to the shared folder. Loops and nulls are ignored.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links = stored(links.select("a", "b").where("a <> b"), "links")
    before = None
    while before != (now := state(links)):
        before = now
        links = stored(_small_star(_large_star(links)), "links")
    return links.toDF("node", "root")
