import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskframe.llm import kneser_ney


def tokens(text):
    return (text or "").encode().lower().split() + [b"\n"]


def plain_model(texts):
    """The same formulas over dictionaries."""
    triples = Counter(t for text in texts for own in [["", None, *tokens(text)]] for t in zip(own, own[1:], own[2:]))
    # A pair counts once for each different word before it; at the start of a text, each time.
    pairs = Counter()
    for (a, b, c), n in triples.items():
        pairs[b, c] += n if b is None else 1
    before = Counter(b for _, b in pairs)
    follow = defaultdict(list)
    for (a, _), n in pairs.items():
        follow[a].append(n)
    high = kneser_ney.discounts(Counter(pairs.values()))
    low = kneser_ney.discounts(Counter(before.values()))
    unseen = sum(low[min(n, 3)] for n in before.values()) / len(pairs) / (len(before) + 1)

    def after_one(a, b):
        lower = max(before[b] - low[min(before[b], 3)], 0) / len(pairs) + unseen
        if a not in follow:
            return lower
        n, total = pairs[a, b], sum(follow[a])
        return (n - high[min(n, 3)] + sum(high[min(n, 3)] for n in follow[a]) * lower) / total

    triples = Counter({t: n for t, n in triples.items() if t[1] is not None})
    after = defaultdict(list)
    for (a, b, _), n in triples.items():
        after[a, b].append(n)
    top = kneser_ney.discounts(Counter(triples.values()))

    def probability(a, b, c):
        """Of ``c`` after ``a`` and ``b``; a text's first word has ("", None) before it."""
        if (a, b) not in after:
            return after_one(b, c)
        n, counts = triples[a, b, c], after[a, b]
        return (n - top[min(n, 3)] + sum(top[min(n, 3)] for n in counts) * after_one(b, c)) / sum(counts)

    return probability


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    made = {i: " ".join(rng.choice(words[: rng.choice([3, 20, 60])]) for _ in range(rng.randrange(30))) for i in range(200)}
    return made | {900: None, 901: "", 902: "Never seen before", 903: "W1 " * 20_000}


def test_scores_match_plain_formulas(spark, texts, monkeypatch):
    monkeypatch.setattr(kneser_ney, "CHUNK_BYTES", 3000)
    docs = spark.createDataFrame([(k, v, "s") for k, v in texts.items()], "doc_id long, text string, score string")
    training = [t for k, t in texts.items() if zlib.crc32(str(k).encode()) % 10]
    counts = Counter(w for t in training for w in tokens(t))
    size, probability = sum(counts.values()), plain_model(training)
    got = {r.doc_id: r for r in kneser_ney.scored_documents(docs).collect()}
    assert sorted(got) == sorted(texts)
    for k, text in texts.items():
        own, r = tokens(text), got[k]
        assert r.held_out == (zlib.crc32(str(k).encode()) % 10 == 0)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), size)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / (size + 0.1 * (len(counts) + 1))) for w in own), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(probability(*t)) for t in zip(["", None, *own], [None, *own], own)), rel_tol=1e-9)


def test_probabilities_add_up_to_one(texts):
    training = [t for t in texts.values() if t]
    words = {w for t in training for w in tokens(t)}
    probability = plain_model(training)
    for a in (None, b"w1", b"w50", b"unheard"):
        for before in ("", None, b"w1", b"w2"):
            assert math.isclose(sum(probability(before, a, w) for w in [*words, b"unheard"]), 1.0)


def test_held_out_text_is_more_likely_than_by_words_alone(spark):
    """Made-up sentences in which each word settles the next."""
    rng = random.Random(9)
    docs = [(i, " ".join(f"w{(s + j * 7) % 50}" for j in range(20))) for i in range(300) for s in [rng.randrange(50)]]
    rows = kneser_ney.scored_documents(spark.createDataFrame(docs, "doc_id long, text string")).toPandas()
    held = rows[rows.held_out]
    assert len(held) and np.mean(held.score) > np.mean(held.base_score) * 0.5


def test_two_words_before_count(spark):
    """Made-up sentences in which two words settle the next and one word does not."""
    rng = random.Random(10)
    docs = []
    for i in range(400):
        own = [rng.randrange(15), rng.randrange(15)]
        while len(own) < 30:
            own.append((own[-1] + own[-2]) % 15)
        docs.append((i, " ".join(f"w{n}" for n in own)))
    rows = kneser_ney.scored_documents(spark.createDataFrame(docs, "doc_id long, text string")).toPandas()
    held = rows[rows.held_out]
    assert len(held) and np.mean(held.score) > np.mean(held.base_score) * 0.4


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    row = kneser_ney.scored_documents(docs).first()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens, row.score) == (True, 3, 0, 0, 0.0)
    assert kneser_ney.scored_documents(docs.filter("false")).count() == 0
