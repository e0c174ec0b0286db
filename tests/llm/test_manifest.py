"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from civicdata.llm.manifest import fold, merkle_manifest, proof_digest, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The top node and, for each of ``nodes``, what stands before and after it in every run up to the top."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 8 * 8: place // 8 * 8 + 8]
            proofs[i].append(("".join(run[:place % 8]), "".join(run[place % 8 + 1:])))
            at[i] = place // 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


# 1, 8, 9 and 512 leaves end a level exactly or leave a run of one; 4,700 need a second and third tier of blocks.
@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 8, "b": 9, "á": 1}, {"a": 512, "b": 513, None: 65}, {"hot": 4700, "x": 3}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 10_007 if i else None, name, digest(str(name), str(i)), "carried")
            for name, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "id long, grp string, leaf string, rank string")
    found = {r["leaf"]: r for r in merkle_manifest(spark, leaves, "id", "grp").withColumns({
        "folded": fold(F.col("leaf"), F.col("proof")), "digest": proof_digest(F.col("proof"))}).collect()}
    groups = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    ordered = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0)) for g in groups}
    trees = {g: plain_tree([r[2] for r in ordered[g]]) for g in groups}
    root, upper = plain_tree([trees[g][0] for g in groups])
    assert len(found) == len(rows)
    for g, above in zip(groups, upper):
        for row, below in zip(ordered[g], trees[g][1]):
            got = found[row[2]]
            assert (got["subroot"], got["root"], got["folded"], got["rank"]) == (trees[g][0], root, root, "carried")
            assert [tuple(step) for step in got["proof"]] == below + above
            assert got["digest"] == digest(*(part for step in below + above for part in step))


def test_odd_leaves(spark):
    leaves = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, "y")], "id long, grp string, leaf string")
    found = merkle_manifest(spark, leaves, "id", "grp").select("root", fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 3 and all(root == folded for root, folded in found)
    assert merkle_manifest(spark, leaves.limit(0), "id", "grp").count() == 0


def test_row_digest_tells_null_from_empty(spark):
    df = spark.createDataFrame([(12, None, ""), (1, "2", "é" * 100_000)], "a int, b string, c string")
    found = [r[0] for r in df.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [digest("2:12", "-", "0:"), digest("1:1", "1:2", "200000:", "é" * 100_000)]
