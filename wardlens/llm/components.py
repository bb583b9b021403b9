"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.sources.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each node can reach, from links ``a`` and ``b``.

    Returns ``node`` and ``component`` for all linked nodes except the least of
    each component.  Every pass hangs a node's neighbours under its least
    neighbour, first the larger ones, then the smaller ones (alternating stars),
    so a path of any length shrinks in a logarithmic number of passes.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    while True:
        both = stars.union(stars.select("component", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (
            both.join(least, "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("component"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node")
        moved = small.where("component > least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        stars = cut_lineage(least.toDF("node", "component").union(moved).distinct())
        # Links never lead out of a component, so stars that don't touch are whole components.
        touching = stars.select(F.col("node").alias("seen"), F.lit(1).alias("below")).union(stars.select("component", F.lit(0)).distinct())
        if touching.groupBy("seen").agg(F.count("*").alias("times")).where("times > 1").isEmpty():
            return stars
