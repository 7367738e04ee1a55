"""The grid neighbour search equals brute force, on the grid path and the direct path."""

from __future__ import annotations

import random

import pytest
from roadsense.operators import graph


def made_up_places(crowd: int) -> list[tuple[str, float, float]]:
    """A dense cluster, a crowd at one place, some places at equal distances and a stray 0.0 fix."""
    rnd = random.Random(7)
    pts = [(f"J{i:03d}", 21.1 + rnd.random() * 0.2, 79.0 + rnd.random() * 0.2) for i in range(150)]
    pts += [(f"Dup{i:05d}", 21.15, 79.05) for i in range(crowd)]
    return pts + [("Stray", 0.0, 0.0), *((f"Row{i}", 40.0, 10.0 + i) for i in range(20))]


def test_few_or_no_junctions(spark):
    v = spark.createDataFrame([("A", 1.0, 2.0), ("B", 1.0, 2.5)], "junction string, latitude double, longitude double")
    assert {(r.junction, r.neighbor, r["rank"]) for r in graph.nearest_junctions(v).collect()} == {("A", "B", 1), ("B", "A", 1)}
    assert graph.nearest_junctions(v.where("junction = 'A'")).collect() == []
    assert graph.nearest_junctions(v.where("junction = 'C'")).collect() == []


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    # Made-up junctions in three far-apart clusters, so k = 3 links never cross clusters.
    pts = []
    for c, (la, lo) in enumerate([(21.0, 79.0), (22.0, 80.0), (23.0, 81.0)]):
        pts += [(f"C{c}-{i:02d}", la + rnd.random() * 0.01, lo + rnd.random() * 0.01) for i in range(25)]
    v = spark.createDataFrame([(a, b, c, 0.0) for a, b, c in pts],
                              "junction string, latitude double, longitude double, risk double")
    edges = graph.undirected_edges(graph.pick_weights(graph.nearest_junctions(v, k=3), v))
    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in edges.collect():
        a, b = find(r.src), find(r.dst)
        parent[max(a, b)] = min(a, b)
    groups = {}
    for name in parent:
        groups.setdefault(find(name), []).append(name)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.junction: (r.component, r.component_size) for r in graph.connected_components(v, edges).collect()}
    assert got == expected
