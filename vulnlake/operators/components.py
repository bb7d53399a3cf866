"""Connected components of a bipartite graph, by distributed min-label propagation.

Nodes are items (here advisories) linked through shared attributes (here
reference URLs). Every item starts labelled with its own id; each round
passes the smallest label from items to attributes and back (two grouped
minimums, partially aggregated, and skew-splittable joins back to the
edges, so a very popular attribute or a very large component does not pile
up in one reducer). Rounds continue until no label changes; each round
checkpoints the labels so the plan stays short however many rounds run.
Each round also applies pointer jumping (an item adopts its label's own
label), so long chains converge in far fewer rounds. The final label of a
component is its smallest item id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.skew import skew_join
from vulnlake.session import checkpoint_dir


def item_components(edges: DataFrame, item: str, attribute: str) -> DataFrame:
    """(item, component label, component size) for items linked to another item.

    ``edges`` holds (item, attribute) pairs. Attributes carried by a single
    item cannot link anything and are dropped first; items left without an
    edge are not linked to any other item and produce no row.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    pairs = edges.select(F.col(item).alias("i"), F.col(attribute).alias("a")).where(
        F.col("i").isNotNull() & F.col("a").isNotNull()
    )
    shared = pairs.groupBy("a").agg(F.min("i").alias("hub"), F.max("i").alias("last")).where(F.col("hub") < F.col("last"))
    # The smallest item of an attribute stands for it: it links the same items, and attributes
    # that have it in common become one.
    links = skew_join(pairs, shared.select("a", "hub"), "a").select("i", F.col("hub").alias("a")).distinct().checkpoint(eager=True)

    labels = links.select("i").distinct().select("i", F.col("i").alias("label")).checkpoint(eager=True)
    while True:
        by_attr = links.join(labels, ["i"]).groupBy("a").agg(F.min("label").alias("label"))
        proposed = skew_join(links, by_attr, "a", "inner").groupBy("i").agg(F.min("label").alias("proposed"))
        stepped = labels.join(proposed, ["i"], "left").select(
            "i",
            F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label"),
            (F.coalesce(F.col("proposed"), F.col("label")) < F.col("label")).alias("_changed"),
        )
        # Pointer jumping: an item's label is an item of the same component,
        # so adopting that item's label is safe and halves long chains.
        hop = stepped.select(F.col("i").alias("label"), F.col("label").alias("_hop"))
        updated = skew_join(stepped, hop, "label", "left").select(
            "i",
            F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"),
            (F.col("_changed") | F.coalesce(F.col("_hop") < F.col("label"), F.lit(False))).alias("_changed"),
        ).checkpoint(eager=True)
        changed = updated.where("_changed").limit(1).count()
        labels = updated.select("i", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, ["label"]).select(
        F.col("i").alias(item), F.col("label").alias("component"), "component_size"
    )
