"""Connected components of entities linked through shared attributes.

Entities (e.g. establishments) are linked when they share an attribute value
(e.g. an e-mail address).  The graph is kept bipartite, entity -- attribute,
so a value shared by a million entities is a million edges, never the
10^12 pairs a pairwise edge list would need.

Components are found by min-label propagation with pointer jumping:

1. every attribute takes the least label of its entities;
2. every entity takes the least label of its attributes;
3. every entity replaces its label by its label's label.

Labels only decrease and are always members of the component, so at the
fixed point every entity carries the least entity of its component.  Step 3
halves the distance to the root each round, so large chains converge in
logarithmically many rounds.  Each round is a few shuffles whose aggregates
combine map-side.  What a join takes from an earlier step is written to the
checkpoint folder first: adaptive execution then splits a hot attribute or
label, and a lost executor costs one step, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdata import runtime


def connected_components(spark: SparkSession, memberships: DataFrame, node: str = "node", key: str = "key",
                         max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node of ``memberships``, the component being its least node.

    ``memberships`` holds ``(node, key)`` pairs: a node belongs to a key.
    Nodes sharing a key, directly or through a chain, form one component.
    """
    edges = memberships.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct()
    edges = runtime.cut_lineage(edges, spark, "components/edges")
    labels = runtime.cut_lineage(edges.select("n").distinct().withColumn("l", F.col("n")), spark, "components/labels")
    for _ in range(max_rounds):
        key_label = runtime.cut_lineage(edges.join(labels, "n").groupBy("k").agg(F.min("l").alias("kl")), spark,
                                        "components/keys")
        candidate = edges.join(key_label, "k").groupBy("n").agg(F.min("kl").alias("c"))
        stepped = labels.join(candidate, "n", "left").select("n", F.least("l", F.coalesce("c", "l")).alias("l"))
        stepped = runtime.cut_lineage(stepped, spark, "components/stepped")
        parent = stepped.select(F.col("n").alias("p"), F.col("l").alias("pl"))
        jumped = (stepped.join(parent, stepped["l"] == parent["p"], "left")
                  .select("n", F.least("l", F.coalesce("pl", "l")).alias("l")))
        jumped = runtime.cut_lineage(jumped, spark, "components/labels")
        changed = jumped.join(labels.withColumnRenamed("l", "old"), "n").filter(F.col("l") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return labels.select(F.col("n").alias(node), F.col("l").alias("component"))
