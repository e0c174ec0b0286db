"""Connected components against a brute-force union-find, including a hot shared attribute."""

from __future__ import annotations

import pytest

from civicdata.operators.components import connected_components
from civicdata.plans import registry


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        find(node)
        by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_chain_and_hot_key(spark):
    # Made-up memberships: a long chain (n_i shares k_i with n_{i+1}) and one key shared by 200 nodes.
    chain = [(f"a{i:03d}", f"k{i}") for i in range(60)] + [(f"a{i + 1:03d}", f"k{i}") for i in range(60)]
    hot = [(f"h{i:03d}", "shared") for i in range(200)] + [("h000", "bridge"), ("z999", "bridge")]
    lonely = [("solo", "own")]
    pairs = chain + hot + lonely
    df = spark.createDataFrame(pairs, "node string, key string")
    got = {r["node"]: r["component"] for r in connected_components(spark, df).collect()}
    assert got == union_find(pairs)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_contact_clusters_match_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    est = spark.read.parquet(f"{root}/estabelecimento_rfb.parquet")
    pairs = [(r["CNPJ_COMPLETO"], r["key"]) for r in registry.contact_memberships(est).collect()]
    comp = union_find(pairs)
    sizes = {}
    for root_id in comp.values():
        sizes[root_id] = sizes.get(root_id, 0) + 1
    want = {(n, g, sizes[g]) for n, g in comp.items() if sizes[g] > 1}
    got = {(r["CNPJ_COMPLETO"], r["grupo"], r["tamanho"]) for r in registry.contact_clusters(spark, est).collect()}
    assert got == want
    assert len(got) > 0
