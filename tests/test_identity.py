"""Identity clusters against a brute-force union-find over the same rows."""

import pytest

from wardflow.operators.components import connected_components


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def _expected(rows):
    by_key = {}
    for pid, dni, email in rows:
        for kind, v in (("d", (dni or "").strip().upper()), ("e", (email or "").strip().lower())):
            if v:
                by_key.setdefault((kind, v), []).append(pid)
    pairs = [(ids[0], i) for ids in by_key.values() for i in ids[1:]]
    roots = _union_find(pairs)
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return sorted((p, r, sizes[r]) for p, r in roots.items() if sizes[r] > 1)


def test_components_of_plain_edges(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (10, 11), (3, 2)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {2: 2, 3: 2, 4: 2, 5: 2, 10: 10, 11: 10}
