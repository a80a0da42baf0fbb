import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riskframe.llm import common, simhash


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in range(max(1, len(words) - width + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, linked):
    """Smallest key reachable from each key of ``values`` over pairs that ``linked`` accepts."""
    low = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if low[b] < low[a] and linked(values[a], values[b]):
                    low[a], changed = low[b], True
    return low


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, odd white space, upper case, empty, null and very long ones."""
    rng = random.Random(1)
    words = [f"w{i}é" for i in range(300)]
    out = {}
    for i in range(40):
        t = [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 50, 400]))]
        out[i * 3] = " ".join(t)
        t[len(t) // 2] = "Changed"
        out[i * 3 + 1] = "\n".join(t)
    out |= {200: None, 201: "", 202: " \t\n", 203: "A b\x0bC\x1cd", 204: "a B\x0cc\x1cD", 205: "x " * 30_000}
    return out


def test_documents_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, fp string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {k: plain_fingerprint(v) for k, v in texts.items()}
    groups = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert got == {k: (prints[k], groups[k]) for k in texts}
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_large_groups_in_blocks_lose_no_link(spark, monkeypatch):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) for _ in range(400)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    monkeypatch.setattr(common.in_blocks, "__defaults__", (16,))
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "v long")).collect()
    low = plain_components({v: v for v in signed}, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    place = {v: i for i, v in enumerate(sorted(signed))}
    ends = np.array([[place[r.a], place[r.b]] for r in links])
    got = common.smallest_reachable(len(signed), ends[:, 0], ends[:, 1])
    assert all(((r.a ^ r.b) & (2**64 - 1)) for r in links)
    assert {v: got[i] for v, i in place.items()} == {v: place[low[v]] for v in signed}


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (None, "q r s t u"), (4, "q r s t u")],
                                 "doc_id long, text string")
    assert sorted(simhash.drop_near_duplicates(docs).select(F.coalesce("doc_id", F.lit(-1)).alias("i")).toPandas().i) == [-1, 4]
