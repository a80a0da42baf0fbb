import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.llm import mixing, resample


def test_kth_largest_matches_sorting(spark):
    rng = random.Random(3)
    values = [rng.choice([rng.randrange(-(2**55), 2**55), rng.randrange(5)]) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v long").cache()
    for k in (1, 2, 250, 499, 500):
        assert resample.kth_largest(df, "v", k, bins=64) == sorted(values, reverse=True)[k - 1]
    assert resample.kth_largest(df.filter("false"), "v", 1) is None


def test_sampler_separates_held_out_junk(spark):
    """Made-up prose and symbol noise; half of each is labelled, the other half is held out."""
    rng = random.Random(4)
    good = [" ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat", "and"]) for _ in range(30)) for _ in range(160)]
    bad = [" ".join(rng.choice(["$$", "buy", "!!", "now", "%%"]) for _ in range(30)) for _ in range(40)]
    rows = list(enumerate(good + bad))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string").withColumn("good", F.lit(1))
    labels = spark.createDataFrame([(i, int(i < 160), 0) for i, _ in rows if i % 2], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in resample.sampled(docs, labels).collect()}
    assert len(kept) == round(202 * 0.8)
    assert len(kept & set(range(160))) >= 155
    stage = resample.drawn_documents(docs, labels)
    assert stage.columns == docs.columns and {r.doc_id for r in stage.collect()} == kept


def test_toxic_documents_go_and_short_clean_ones_stay(spark):
    """Made-up texts: long and short clean ones, and well-written ones labelled toxic; half of each is held out."""
    rng = random.Random(6)

    def text(words, n):
        return " ".join(rng.choice(words.split()) for _ in range(n))

    clean = [text("the cat sat on a mat and", 30 if i < 100 else 8) for i in range(140)]
    toxic = [text("you vile rotten lot should all go away", 30) for _ in range(60)]
    rows = list(enumerate(clean + toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i >= 140)) for i, _ in rows if i % 2], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in resample.sampled(docs, labels).collect()}
    assert len(kept) == 140
    assert len(kept & set(range(100, 140, 2))) >= 18 and len(kept & set(range(140, 200, 2))) <= 3


def test_sampler_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert resample.sampled(docs, labels).count() == 3
    assert resample.sampled(docs.filter("false"), labels).count() == 0


def fair_targets(sizes, weights):
    """Share the sum of sizes by weight, stopping each source at 3 times its size."""
    capped, total = {}, sum(sizes.values())
    while True:
        left = total - sum(capped.values())
        rest = {s: w for s, w in weights.items() if s not in capped}
        share = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: 3.0 * sizes[s] for s in rest if share[s] > 3 * sizes[s]}
        if not over:
            return capped | share
        capped |= over


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_meets_its_targets(spark, seed):
    rng = random.Random(seed)
    rows = []
    for source, n in ((None, 40), ("b", 900), ("a", 30), ("é", 200), ("Z", 60), ("only empty", 2)):
        for _ in range(n):
            words = 0 if source == "only empty" else rng.choice([0, 1, 5, 20, 100])
            rows.append((len(rows), " x\t" * words, source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.withColumns({name: F.lit("other") for name in ("size", "time", "_time", "_copies", "key", "row")})
    sized = mixing.sized_documents(docs)
    got = mixing.mixed(sized, mixing.repeating_weights(sized)).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 3
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    expected = fair_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for r in got:
        assert math.isclose(r.target, expected[r.source], abs_tol=1e-6) and r.source_size == sizes[r.source]
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= 50
    stage = mixing.mixed_documents(docs)
    assert stage.columns == docs.columns and stage.count() == sum(r.copies for r in got)


@pytest.mark.parametrize("waiting", [7, 256])
def test_long_document_at_the_cut_leaves_no_gap(spark, monkeypatch, waiting):
    """A source of short documents has a long one where its target ends."""
    monkeypatch.setattr(mixing, "WAITING", waiting)
    sizes = [10] * 250 + [3000] + [10] * 150
    rows = [(i, "a", n, (i - 200) * 2**54) for i, n in enumerate(sizes)] + [(1000, "b", 1000, 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, shuffle long")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    got = [r for r in mixing.mixed(sized, weights).collect() if r.source == "a"]
    assert len(got) == len(sizes) and got[0].target == 5000
    assert sum(r["size"] * r.copies for r in got) == 5000 and max(r.copies for r in got) <= 3


def test_repeated_rows_are_taken_one_by_one(spark):
    """Every row occurs three times, also those that fill what is left of the target."""
    rows = [(i, "a", 70 + i % 50, (i - 60) * 2**56) for i in range(120) for _ in range(3)] + [(1000, "b", 10_001, 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, shuffle long")
    weights = spark.createDataFrame([("a", 2.5), ("b", 1.0)], "source string, weight double")
    got = [r for r in mixing.mixed(sized, weights).collect() if r.source == "a"]
    assert len(got) == 360 and max(r.copies for r in got) <= 3
    taken = sum(r["size"] * r.copies for r in got)
    assert got[0].target - 70 < taken <= got[0].target


def test_mix_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "a b", "s"), (1, "a b", "s")], "doc_id long, text string, source string")
    assert sum(r.doc_id == 1 for r in mixing.mixed_documents(docs).collect()) == 2
    assert mixing.mixed_documents(docs.filter("false")).count() == 0
