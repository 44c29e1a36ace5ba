"""Connected groups of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.sources.tables import cut_lineage


def connected_groups(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``), the root being the
    smallest node of its group.

    Each round, a node takes the smallest root among its neighbours, then the
    root of that root, so long chains shorten by half; rounds end when no root
    changes. Rounds are stored, so a lost executor repeats one round at most.
    """
    both = cut_lineage(edges.select("a", "b").unionAll(edges.select("b", "a")).where("a <> b").distinct(), "links")
    roots = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots")
    while True:
        near = (
            both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
            .withColumnRenamed("a", "node")
        )
        lower = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        up = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        stepped = cut_lineage(lower.join(up, "next", "left").select(
            "node", F.least("next", "above").alias("root"), (F.least("next", "above") < F.col("root")).alias("moved")), "roots")
        roots = stepped.select("node", "root")
        if stepped.where("moved").isEmpty():
            return roots
