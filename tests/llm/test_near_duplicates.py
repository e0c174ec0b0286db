"""SimHash and embedding groups against brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from civicdata.llm.cells import deal_cells
from civicdata.llm.components import components
from civicdata.llm.embeddings import embedding_groups, plan_tables
from civicdata.llm.simhash import blocks_for, build_trees, keep_one_per_group, search_trees, simhash_groups


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [" ".join(rng.choice("aé bé cat Dog ÉL x1 yy zz k").strip() or "w" for _ in range(rng.randint(1, 80)))
            for _ in range(12)]
    rows = [None, "", "  \n ", "one", "ONE", "one two three"]
    for text in base:
        rows += [text, text]
        for _ in range(6):
            words = text.split(" ")
            words[rng.randrange(len(words))] = "changed"
            rows.append(" ".join(words))
    return rows + ["word " * 30000]


def test_simhash_matches_brute_force(spark, texts):
    docs = spark.createDataFrame([(i + 10, t, "clash", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fp string, cell int")
    prints = {i + 10: plain_fingerprint(t) for i, t in enumerate(texts)}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    label = smallest_reachable(prints, linked)
    assert len(set(label.values())) < len(texts)
    for part_size in (8192, 3):
        rows = simhash_groups(spark, docs, part_size=part_size).collect()
        assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
            i: (f"{prints[i]:016x}", label[i]) for i in prints}
    kept = keep_one_per_group(spark, docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(label.values())


def test_simhash_odd_rows(spark):
    schema = "doc_id long, text string"
    assert simhash_groups(spark, spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (3, "other words here"), (None, "lonely text")]
    found = sorted(((r["doc_id"], r["component_id"]) for r in
                    simhash_groups(spark, spark.createDataFrame(rows, schema)).collect()), key=str)
    assert found == sorted([(None, 7), (7, 7), (7, 7), (3, 3), (None, None)], key=str)


def test_trees_find_all_within_radius():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 62, 5, dtype=np.uint64)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 4, dtype=np.uint64)) for _ in range(300)])
    fps = np.unique(np.concatenate([centre[rng.integers(0, 5, 300)] ^ flips, rng.integers(0, 1 << 62, 200, dtype=np.uint64)]))
    cells = np.repeat([1, 2], [len(fps) // 2, len(fps) - len(fps) // 2])
    roots, edges, nodes = build_trees(fps, cells)
    found = {(int(i), int(j)) for a, b in search_trees(fps, edges, nodes, fps, roots, 4) for i, j in zip(a, b)}
    near = np.bitwise_count(fps[:, None] ^ fps) <= 4
    assert found == {(int(i), int(j)) for i, j in zip(*np.nonzero(near & (cells[:, None] == cells)))}


def test_more_fingerprints_use_finer_shards():
    assert [blocks_for(n, 4) for n in (0, 10 ** 6, 10 ** 9, 10 ** 12)] == [6, 6, 7, 8]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    found = components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}}
    assert components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_pair_of_a_large_bucket_meets_once(spark):
    items = spark.range(50).selectExpr("id", "3 AS table", "9 AS bucket")
    rows = deal_cells(spark, items, "id", 8).collect()
    cells = {}
    for r in rows:
        cells.setdefault(r["cell"], []).append((r["id"], r["role"]))
    met = [tuple(sorted((a, b))) for rs in cells.values() for a, x in rs for b, y in rs
           if a != b and x in (1, 3) and y in (2, 3) and (x != 3 or a < b)]
    assert sorted(met) == [(a, b) for a in range(50) for b in range(a + 1, 50)]


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((15, 16))
    vectors = [b + rng.standard_normal(16) * s for b in base for s in (0, 0, .05, .15, .25, .3)]
    vectors += [vectors[0] * 1000] * 3
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    x = np.array([v for _, v in rows[:len(vectors)]])
    cosine = (x @ x.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    linked = [(i, j) for i in range(len(x)) for j in range(i) if cosine[i, j] >= 0.95]
    label = smallest_reachable([i for i, _ in rows], linked)
    links = {i: sum(i in pair for pair in linked) for i, _ in rows}
    assert linked
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, n string")
    for part_size in (2048, 5):
        found = embedding_groups(spark, df, part_size=part_size).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
            i: (links[i], label[i], label[i] == i) for i, _ in rows}
    assert embedding_groups(spark, df.limit(0)).count() == 0


def test_tables_keep_the_miss_small():
    for n in (10, 10 ** 5, 10 ** 8):
        bits, tables = plan_tables(n, 0.95, 1e-7)
        assert (1 - (1 - np.arccos(0.95) / np.pi) ** bits) ** tables <= 1e-7 and tables < 128
