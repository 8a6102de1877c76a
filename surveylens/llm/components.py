"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of node ids, each link once in either direction.
    Returns ``node`` and ``component``. Every round each node takes the smallest
    label among its neighbours and then that label's own label, so the rounds
    grow with the logarithm of the longest chain. Each round's labels are
    checkpointed, which cuts the lineage and survives lost executors.
    """
    checkpoint_root(links.sparkSession)
    one, other = links.columns
    pairs = links.select(F.col(one).alias("node"), F.col(other).alias("near"))
    both = pairs.union(pairs.select("near", "node")).where("node <> near").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("near")).alias("component")).checkpoint()
    while True:
        near = labels.select(F.col("node").alias("near"), F.col("component").alias("offered"))
        best = both.join(near, "near").groupBy("node").agg(F.min("offered").alias("offered"))
        lower = labels.join(best, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "offered").alias("label")
        )
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("onward"))
        new = (
            lower.join(jump, "label", "left")
            .select("node", "before", F.least("label", "onward").alias("component"))
            .checkpoint()
        )
        changed = new.where("component <> before").limit(1).count()
        labels = new.drop("before")
        if not changed:
            return labels
