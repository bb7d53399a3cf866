"""Connected components of an undirected graph given as pairs of long node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.storage import written


def own_shuffle(column: str) -> F.Column:
    """The same long key as another expression.

    A join side that an aggregate has already partitioned by the key gets a
    shuffle of its own this way, and adaptive execution can split a hot key.
    """
    return F.col(column).bitwiseOR(F.lit(0))


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, root) for every node in ``pairs`` (a, b); root is the smallest node reachable.

    Each round a node takes the smallest label among its neighbours and then
    its label's own label (pointer jumping), so long chains shrink quickly.
    Labels are written to shared storage each round.
    """
    edges = written(
        pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "edges",
    )
    labels = written(edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "labels")
    while True:
        seen = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(seen, F.col("node") == F.col("a")).select(
            "node", F.least("root", "near").alias("root"), (F.col("near") < F.col("root")).alias("moved")
        )
        lower = written(lower, "lower")
        hop = lower.select(own_shuffle("node").alias("via"), F.col("root").alias("next"))
        labels = written(
            lower.join(hop, F.col("root") == F.col("via")).select(
                "node", F.col("next").alias("root"), (F.col("moved") | (F.col("next") < F.col("root"))).alias("moved")
            ),
            "labels",
        )
        if labels.where("moved").limit(1).count() == 0:
            return labels.select("node", "root")
        labels = labels.select("node", "root")
