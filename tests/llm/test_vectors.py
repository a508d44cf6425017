import math

import numpy as np
from plain import components

from stridelab.llm import vectors
from stridelab.llm.vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, copies string"


def plain_links(rows, cosine):
    """By comparing every vector with every other one."""
    ok = [(i, np.array(v, "f4").astype("f8"), label) for i, v, label, _ in rows
          if v and label is not None and None not in v and all(map(math.isfinite, v)) and any(v)]
    return [(a, b) for i, (a, x, k) in enumerate(ok) for b, y, m in ok[i + 1:]
            if k == m and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine]


def check(spark, rows, cosine=0.98):
    links = plain_links(rows, cosine)
    reach = components([r[0] for r in rows], links)
    count = dict.fromkeys(reach, 0)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    got = near_vectors(spark.createDataFrame(rows, SCHEMA), cosine).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (count[i], reach[i], reach[i] == i) for i in reach}
    assert len(got) == len(rows)
    return links


def test_clusters_chains_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 60)
    r = np.random.default_rng(3)
    rows = []
    for c in range(25):
        center = r.normal(size=16)
        spread = r.choice([0.001, 0.03, 0.06, 0.1])
        rows += [(center + spread * r.normal(size=16), c % 2) for _ in range(int(r.integers(1, 40)))]
    step = [np.array([math.cos(a), math.sin(a)] + [0.0] * 14) for a in np.arange(0, 3, 0.15)]
    rows += [(v, 0) for v in step] + [(rows[0][0], 0)] * 30 + [(rows[0][0] * 3, 0), (rows[0][0], 5)]
    rows = [(i, v.tolist(), label, "x") for i, (v, label) in enumerate(rows)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] + [0.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [1.0, 2.0]]
    rows += [(5000 + i, v, 0, None) for i, v in enumerate(odd)] + [(6000, rows[0][1], None, None), (6001, None, None, None)]
    assert len(check(spark, rows)) > 500


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA), 0.98).count() == 0
