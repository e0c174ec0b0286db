"""A Merkle manifest of a dataset: one digest for all rows, and for every row a proof that it is part of it.

Rows are leaves.  Within each group they stand in id order, and every eight
consecutive nodes become one node above them until one is left; the groups'
top nodes are joined in the same way.  A row's proof holds, from the leaf to
the root, what stands left and right of its node in each run.

The tree is built by a nested rollup.  A leaf's rank is written in base 8, and
its last digits are grouped away one after the other, each step nesting the
children in a struct of their parent.  This is done in *blocks* of 512
consecutive leaves, so no row grows beyond a block.  One shuffle brings the
leaves of a block together and serves all three steps.  Unfolding the nested
struct then yields the proofs, without a join of the leaves.  The blocks' top
nodes are the leaves of the next, 512 times smaller tier, whose proofs are
handed down to the blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicdata import runtime

FAN_OUT_BITS, STEPS = 3, 3
BLOCK_BITS = FAN_OUT_BITS * STEPS
NO_STEPS = "array<struct<before:string,after:string>>"


def joined_digest(digests: Column) -> Column:
    """Digest of an array of hexadecimal digests, joined as text."""
    return F.sha2(F.array_join(digests, ""), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values, each as ``<UTF-8 bytes>:<value>``, or ``-`` for null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
                             for c in text)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that ``digest`` leads to by ``proof``."""
    return F.aggregate(proof, digest, lambda at, step: F.sha2(F.concat(step["before"], at, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf's run to the root's, left to right."""
    return joined_digest(F.transform(proof, lambda step: F.concat(step["before"], step["after"])))


def ranked(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``rank`` within ``grp`` by ``id`` and the group's number of ``nodes``.

    Leaves are sorted over all tasks.  Only one row per task and group is
    ranked by a window: how many leaves the tasks before hold.
    """
    order = ["grp", "id", "digest"]
    rows = runtime.cut_lineage(
        leaves.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id()), spark, "manifest/sorted")
    task = F.shiftright("at", 33)
    parts = rows.groupBy("grp", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("grp")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = runtime.cut_lineage(
        parts.select(F.col("grp").alias("part_grp"), F.col("task").alias("part"),
                     (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("n").over(whole).alias("nodes")), spark, "manifest/parts")
    return rows.join(parts, F.col("grp").eqNullSafe(F.col("part_grp")) & (task == F.col("part"))).select(
        *leaves.columns, (F.col("at") + F.col("shift")).alias("rank"), "nodes")


def nested_blocks(nodes: DataFrame, payload: list[str]) -> DataFrame:
    """``(grp, rank, nodes, digest, children)``: one row per block, its nodes nested ``STEPS`` deep.

    ``rank`` and ``nodes`` count blocks.  A node that is the last of its group is not hashed again.
    """
    digits = [f"digit{i}" for i in range(STEPS)]
    rows = nodes.withColumns({
        **{d: F.shiftright("rank", FAN_OUT_BITS * i).bitwiseAND((1 << FAN_OUT_BITS) - 1).cast("int")
           for i, d in enumerate(digits)},
        "rank": F.shiftright("rank", BLOCK_BITS)}).repartition("grp", "rank")
    held = ["digest", *payload]
    for i, digit in enumerate(digits):
        kept = ["grp", "rank", "nodes", *digits[i + 1:]]
        run = F.array_sort(F.collect_list(F.struct(digit, *held)))
        rows = rows.groupBy(*kept).agg(run.alias("children"))
        digests = F.transform("children", lambda child: child["digest"])
        alone = F.col("nodes") == 1
        rows = rows.withColumns({"digest": F.when(alone, digests[0]).otherwise(joined_digest(digests)),
                                 "nodes": F.ceil(F.col("nodes") / (1 << FAN_OUT_BITS)), "hashed": ~alone})
        held = ["digest", "hashed", "children"]
    return rows


def with_proofs(node: Column, proof: Column) -> Column:
    """The children of ``node``, each with the way from it to the root: one step longer than the node's ``proof``."""
    digests = F.transform(node["children"], lambda child: child["digest"])

    def below(child: Column, place: Column) -> Column:
        step = F.struct(F.array_join(F.slice(digests, F.lit(1), place), "").alias("before"),
                        F.array_join(F.slice(digests, place + 2, F.size(digests)), "").alias("after"))
        own = F.when(node["hashed"], F.array(step)).otherwise(F.array().cast(NO_STEPS))
        return F.struct(child.alias("node"), F.concat(own, proof).alias("proof"))

    return F.transform(node["children"], below)


def climb(spark: SparkSession, nodes: DataFrame, payload: list[str]) -> DataFrame:
    """Nested blocks of ranked nodes with the ``rest`` of the way from the block's node to the group's ``top``."""
    blocks = runtime.cut_lineage(nested_blocks(nodes, payload), spark, "manifest/blocks")
    if blocks.filter("nodes > 1").isEmpty():
        return blocks.select("*", F.array().cast(NO_STEPS).alias("rest"), F.col("digest").alias("top"))
    above = climb(spark, blocks.select("grp", "rank", "nodes", "digest", F.col("rank").alias("block")), ["block"])
    above = runtime.cut_lineage(
        unfold(above, ["block"]).select(F.col("grp").alias("top_grp"), "block", F.col("proof").alias("rest"), "top"),
        spark, "manifest/tops")
    return blocks.join(above, F.col("grp").eqNullSafe(F.col("top_grp")) & (F.col("rank") == F.col("block")))


def unfold(blocks: DataFrame, payload: list[str], *carried: str) -> DataFrame:
    """``(grp, top, <carried>, <payload>, digest, proof)`` for every node of the blocks."""
    kept = ["grp", "top", *carried]
    rows = blocks.select(*kept, F.struct("hashed", "children").alias("node"), F.col("rest").alias("proof"))
    for _ in range(STEPS):
        rows = rows.select(*kept, F.explode(with_proofs(F.col("node"), F.col("proof"))).alias("below"))
        rows = rows.select(*kept, "below.*")
    return rows.select(*kept, *(f"node.{c}" for c in [*payload, "digest"]), "proof")


def merkle_manifest(spark: SparkSession, leaves: DataFrame, id_col: str, group_col: str,
                    digest_col: str = "leaf") -> DataFrame:
    """``leaves`` with ``proof``, ``subroot`` (of the row's group) and ``root``.

    ``digest_col`` holds each row's digest as hexadecimal text; other columns are
    carried along.  Groups stand in ascending order, null first.  Rows that
    repeat an id are leaves of their own, in the order of their digests, and a
    null id comes first.  An empty table gives an empty result.
    """
    rows = leaves.select(F.col(group_col).alias("grp"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"),
                         F.struct("*").alias("row"))
    rows = runtime.cut_lineage(rows, spark, "manifest/leaves")
    blocks = climb(spark, ranked(spark, rows), ["row"])
    # The groups' top nodes are the leaves of one more tree.
    tops = runtime.cut_lineage(blocks.select(F.lit(0).alias("grp"), F.struct("grp").alias("id"),
                                             F.col("top").alias("digest")).distinct(), spark, "manifest/subroots")
    roots = unfold(climb(spark, ranked(spark, tops), ["id"]), ["id"])
    roots = runtime.cut_lineage(roots.select(F.col("id.grp").alias("name"), F.col("proof").alias("upper"),
                                             F.col("top").alias("root")), spark, "manifest/roots")
    blocks = blocks.join(roots, F.col("grp").eqNullSafe(F.col("name"))).withColumn("rest", F.concat("rest", "upper"))
    return unfold(blocks, ["row"], "root").select("row.*", "proof", F.col("top").alias("subroot"), "root")
