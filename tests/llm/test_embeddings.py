import random

import numpy as np

from riskframe.llm import common, embeddings


def brute_force(rows, least=0.93):
    def sound(v, label):
        return label is not None and v and None not in v and np.isfinite(v).all() and any(v)

    links, low = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    pairs = []
    for n, (i, a, la) in enumerate(rows):
        for j, b, lb in rows[:n]:
            if la == lb and sound(a, la) and sound(b, lb) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                links[i] += 1
                links[j] += 1
                pairs.append((i, j))
    for _ in rows:
        for i, j in pairs:
            low[i] = low[j] = min(low[i], low[j])
    return {i: (links[i], low[i], low[i] == i) for i in links}


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(common.in_blocks, "__defaults__", (8,))
    rng = np.random.default_rng(6)
    rows = []
    for label in (0, 1, None):
        for _ in range(12):
            centre = rng.normal(size=24)
            for _ in range(rng.choice([1, 2, 15])):
                near = centre + rng.normal(size=24) * rng.choice([0, 0.05, 0.2])
                rows.append((near * rng.choice([1, 3])).tolist() and (len(rows), (near * 2).tolist(), label))
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(df).collect()}
    assert got == brute_force(rows)
    assert embeddings.near_duplicate_vectors(df.filter("false")).count() == 0


def test_recall_at_the_threshold():
    """Pairs just above the least cosine are the hardest to find."""
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    b = 0.932 * a + np.sqrt(1 - 0.932**2) * b
    met = (embeddings.bucket_codes(a)[:, :, None] == embeddings.bucket_codes(b)[:, None, :]).any(axis=(1, 2))
    assert met.mean() > 0.99
