"""SimHash near-duplicates found with BK-trees.

A text's fingerprint has 64 bits; bit ``i`` is set if more than half of its
word shingles have it set in their XXH64.  Texts whose fingerprints differ in
at most ``radius`` bits are linked, and linked texts form groups.

**Search.**  Two fingerprints that differ in ``radius`` bits agree on at least
``blocks - radius`` of ``blocks`` bit blocks.  For every choice of that many
blocks, fingerprints are dealt to shards by their bits there, so every linked
pair meets in some shard.  A shard's fingerprints are sent to the task that
holds its probes and form a BK-tree: each child hangs on its parent by their
Hamming distance, and a probe at distance ``d`` from a node follows only edges
``d - radius`` to ``d + radius``.  All trees of a batch are built and searched
level by level in numpy.  A shard too large for one task is dealt out as
several trees, each met by all of the shard's probes (see ``cells``).

Only distinct fingerprints are searched, so copies cost nothing, and a shard
reports a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from civicdata import runtime
from civicdata.llm.cells import INDEXED, PROBING, deal_cells, whole_cells
from civicdata.llm.components import components, join_labels
from civicdata.llm.words import in_small_batches

runtime.ship_by_value(__name__)

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
VISITS_AT_ONCE = 1 << 21


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of UTF-8 text; ASCII letters are lower-cased, words end at ASCII white space.

    Fewer words than a shingle count as one shingle; a text without words (or null) has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last], ends[last:] - 1
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at: at + SHINGLES_AT_ONCE].tolist(), ends[at: at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fp)`` of every row."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return in_small_batches(docs).select(F.col(id_col).alias("id"), of(F.col(text_col).cast("binary")).alias("fp"))


def blocks_for(distinct: int, radius: int, shard: int = 64) -> int:
    """Number of bit blocks with which unrelated fingerprints make shards of about ``shard`` items at most."""
    blocks = radius + 2
    while blocks < radius + 4 and distinct >> (64 * (blocks - radius) // blocks) > shard:
        blocks += 1
    return blocks


def shards(groups: DataFrame, radius: int, blocks: int) -> DataFrame:
    """``(table, bucket, fp)``: every fingerprint once for each choice of ``blocks - radius`` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for chosen in combinations(range(blocks), blocks - radius):
        bucket = F.lit(0).cast("long")
        for b in chosen:
            width = edges[b + 1] - edges[b]
            bits = F.shiftrightunsigned("fp", edges[b]).bitwiseAND(F.lit((1 << width) - 1))
            bucket = F.shiftleft(bucket, width).bitwiseOR(bits)
        keys.append(bucket.bitwiseAND(F.lit((1 << 32) - 1)))
    return groups.select("fp", F.posexplode(F.array(*keys)).alias("table", "bucket"))


def build_trees(fps: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees of distinct fingerprints, one per cell (sorted): root of each item, edge keys and their children.

    An edge key is ``parent * 65 + distance``; keys are sorted.
    """
    first = np.searchsorted(cells, cells)
    at, open_items = first.copy(), np.flatnonzero(first != np.arange(len(fps)))
    keys, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(open_items):
        edge = at[open_items] * 65 + np.bitwise_count(fps[open_items] ^ fps[at[open_items]])
        made, chosen, below = np.unique(edge, return_index=True, return_inverse=True)
        keys.append(made)
        children.append(open_items[chosen])
        at[open_items] = open_items[chosen][below]
        open_items = np.delete(open_items, chosen)
    edges, nodes = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(edges)
    return first, edges[order], nodes[order]


def search_trees(fps: np.ndarray, edges: np.ndarray, nodes: np.ndarray, probes: np.ndarray, roots: np.ndarray,
                 radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(probe, item)`` within ``radius``; ``probes`` are fingerprints, ``roots`` the trees they start in."""
    waiting = [(np.arange(len(probes)), roots)]
    while waiting:
        probe, node = waiting.pop()
        if len(probe) > VISITS_AT_ONCE:
            half = len(probe) // 2
            waiting += [(probe[:half], node[:half]), (probe[half:], node[half:])]
            continue
        distance = np.bitwise_count(probes[probe] ^ fps[node]).astype(np.int64)
        near = distance <= radius
        yield probe[near], node[near]
        low = np.searchsorted(edges, node * 65 + np.maximum(distance - radius, 0))
        fan = np.searchsorted(edges, node * 65 + np.minimum(distance + radius, 64), side="right") - low
        total = int(fan.sum())
        if total:
            within = np.arange(total) - np.repeat(np.cumsum(fan) - fan, fan)
            waiting.append((np.repeat(probe, fan), nodes[np.repeat(low, fan) + within]))


def links(spark: SparkSession, groups: DataFrame, radius: int, blocks: int, part_size: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``groups.fp`` that connect whatever lies within ``radius``."""

    def connect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_cells(frames):
            fps, cells, role = (frame[c].to_numpy() for c in ("fp", "cell", "role"))
            fps = fps.view(np.uint64)
            tree, probe = np.flatnonzero(role != PROBING), np.flatnonzero(role != INDEXED)
            # Probes whose cell has no indexed item have nothing to meet.
            start = np.searchsorted(cells[tree], cells[probe])
            met = start < len(tree)
            met[met] = cells[tree][start[met]] == cells[probe][met]
            probe, start = probe[met], start[met]
            _, edges, nodes = build_trees(fps[tree], cells[tree])
            labels = np.arange(len(fps))
            for i, j in search_trees(fps[tree], edges, nodes, fps[probe], start, radius):
                labels = join_labels(labels, probe[i], tree[j])
            moved = np.flatnonzero(labels != np.arange(len(fps)))
            yield pd.DataFrame({"a": fps[moved].view(np.int64), "b": fps[labels[moved]].view(np.int64)})

    dealt = deal_cells(spark, shards(groups, radius, blocks), "fp", part_size)
    return dealt.select("fp", "cell", "role").mapInPandas(connect, "a long, b long")


def simhash_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 4, radius: int = 4, part_size: int = 8192) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)`` per row: near-duplicate groups named by their smallest id.

    Null and wordless texts share fingerprint 0 and are linked like any other.
    A row with a null id joins its group and takes the group's smallest id
    (null if no member has one).  Rows that repeat an id each keep their own
    fingerprint.  An empty table gives an empty result; other columns are not read.
    """
    rows = runtime.cut_lineage(fingerprints(docs, id_col, text_col, shingle_words), spark, "simhash/rows")
    groups = runtime.cut_lineage(rows.groupBy("fp").agg(F.min("id").alias("least"), F.count("*").alias("n")),
                                 spark, "simhash/groups")
    stars = components(spark, links(spark, groups, radius, blocks_for(groups.count(), radius), part_size))
    members = stars.unionAll(stars.select("root", "root").toDF("node", "root").distinct())
    linked = runtime.cut_lineage(members.join(groups, F.col("node") == F.col("fp")).select("fp", "root", "least"),
                                 spark, "simhash/linked")
    named = linked.groupBy("root").agg(F.min("least").alias("component"))
    alone = groups.filter("n > 1").join(linked.select("fp"), "fp", "left_anti").select(
        "fp", F.col("least").alias("component"))
    names = runtime.cut_lineage(linked.join(named, "root").select("fp", "component").unionAll(alone),
                                spark, "simhash/names")
    return rows.join(names, "fp", "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.coalesce("component", "id").alias("component_id"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       **options) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id; columns are unchanged.

    Rows with a null id stay.  Rows that repeat an id stay or go together.
    """
    groups = simhash_groups(spark, docs, id_col, text_col, **options)
    copies = runtime.cut_lineage(groups.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct(),
                                 spark, "simhash/copies")
    return docs.join(copies, id_col, "left_anti").select(*docs.columns)
