"""Connected components of a link table, without gathering links or components anywhere.

Alternating star contractions (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): every node's larger neighbours are hung on its
smallest neighbour, then its smaller ones are, until each component is one
star around its smallest node.  Each step is an aggregate that combines
map-side and a join of two stored tables, so adaptive execution can split a
node that has a large share of the links.  Every step's links are stored under
the checkpoint folder, and a lost executor repeats one step only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdata import runtime

runtime.ship_by_value(__name__)


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of ``left[i]`` and ``right[i]``; ``labels[x]`` is the smallest member of x's set."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels = jumped


def components(spark: SparkSession, links: DataFrame, max_steps: int = 100) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)`` but the roots; the root is the component's smallest node.

    Links with a null end and links of a node to itself say nothing and are ignored.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars = runtime.cut_lineage(pairs.distinct(), spark, "components/links")
    seen = None
    for _ in range(max_steps):
        both = stars.unionAll(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = runtime.cut_lineage(both.groupBy("node").agg(F.min("root").alias("low")), spark, "components/low")
        hung = both.join(nearest, "node").filter("root > node").select(
            F.col("root").alias("node"), F.least("node", "low").alias("root"))
        hung = runtime.cut_lineage(hung.distinct(), spark, "components/hung")
        nearest = runtime.cut_lineage(hung.groupBy("node").agg(F.min("root").alias("low")), spark, "components/low")
        rest = hung.join(nearest, "node").filter("root > low").select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        stars = runtime.cut_lineage(rest.unionAll(nearest.toDF("node", "root")).distinct(), spark, "components/links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars
        seen = state
    raise RuntimeError(f"components did not settle in {max_steps} steps")
