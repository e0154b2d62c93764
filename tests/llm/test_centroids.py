"""Clusters of vectors against plain sums over all pairs of vectors and centroids."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from marquee.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds):
    """Vectors, cluster numbers and centroids by the same steps without any dictionary."""
    rows = [(i, [int(np.floor(64 * float(np.float32(x)))) for x in v]) for i, v in rows]
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    marks = [v for _, v in first]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for step in range(rounds + 1):
        of = [min(range(len(marks)), key=lambda c: (apart(v, marks[c]), c)) for _, v in rows]
        if step < rounds:
            for c in range(len(marks)):
                own = [v for (_, v), o in zip(rows, of, strict=True) if o == c]
                marks[c] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else marks[c]
    return [(i, c, apart(v, marks[c])) for (i, v), c in zip(rows, of, strict=True)], marks


@pytest.mark.parametrize("chunk", [7, 1 << 14])
def test_clusters_equal_plain_sums(spark, monkeypatch, chunk):
    monkeypatch.setattr(centroids, "CHUNK", chunk)
    rng = np.random.default_rng(3)
    good = [(i, (rng.normal(size=64) / 8 + (i % 3)).tolist()) for i in range(80)]
    good += [good[4]] * 60 + [(None, good[5][1]), (None, [0.0] * 64), (900, [-1000.0, 2e5] * 32)]  # one vector is a large part
    bad = [(901, None), (902, []), (903, [1.0] * 63), (904, [1.0] * 63 + [None]), (905, [float("nan")] * 64), (906, [float("-inf")] * 64), (907, [1e30] * 64)]
    table = spark.createDataFrame([(*r, "own") for r in good + bad], SCHEMA).repartition(3)
    expected, marks = plain_clusters(good, 5, 2)
    found = centroids.cluster_vectors(table, clusters=5, rounds=2).collect()
    assert sorted(map(repr, expected)) == sorted(repr((r["vec_id"], r["cluster"], r["distance"])) for r in found)
    for r in found:
        own = [d for _, c, d in expected if c == r["cluster"]]
        assert (r["cluster_inertia"], r["inertia"]) == (sum(own), sum(d for _, _, d in expected))
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, marks[r["cluster"]])).encode()).hexdigest()


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64, "")] * 3, SCHEMA)
    found = centroids.cluster_vectors(table).collect()
    assert [(r["vec_id"], r["cluster"], r["distance"], r["inertia"]) for r in found] == [(1, 0, 0, 0)] * 3
    nothing = centroids.cluster_vectors(table.limit(0))
    assert nothing.count() == 0 and "centroid_sha256" in nothing.columns
