import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskframe.llm import phrases


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_collocations(rows, least, covered, top):
    """The same result, counted with one dictionary."""
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts.update((lang, tuple(w[i : i + k])) for k in range(1, 5) for i in range(len(w) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    dropped = set()
    for (lang, w), a in frequent.items():
        for k in range(2, len(w)):
            for i in range(len(w) - k + 1):
                if 100 * a >= covered * frequent[lang, w[i : i + k]]:
                    dropped.add((lang, w[i : i + k]))
    out = []
    for lang in words:
        best = []
        for (at, w), a in frequent.items():
            if at == lang and (at, w) not in dropped:
                cuts = [(counts[at, w[:k]], counts[at, w[k:]]) for k in range(1, len(w))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
                best.append((-score, -a, " ".join(w).encode(), l, r))
        for i, (score, a, phrase, l, r) in enumerate(sorted(best)[:top]):
            out.append((lang, i + 1, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def made_up(rng, n):
    vocabulary = ["the", "The", "of", "new", "york", "é\U0001f600", "x", "city", "in", "\x00"]
    ends = [" ", "  ", "\t", " ", " ", " ", ", ", ".", "\n", " . "]
    rows = []
    for _ in range(n):
        text = "".join(rng.choice(["new york city hall ", rng.choice(vocabulary) + rng.choice(ends)]) for _ in range(rng.choice([0, 3, 60])))
        rows.append((rng.choice(["en", "en", "en", "de", None]), text))
    return rows + [("en", None), (None, ""), ("fr", "no. phrases, here"), ("en", "solid new york " * 30)]


def test_equal_to_plain_counting(spark):
    rows = made_up(random.Random(2), 400)
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"phrase": F.lit(1), "count": F.lit("x")})
    for least, covered, top in ((30, 80, 2000), (3, 50, 7)):
        got = phrases.collocations(docs.repartition(3), least, 4, covered, top).collect()
        assert sorted(map(tuple, got)) == plain_collocations(rows, least, covered, top)
    assert phrases.collocations(docs.filter("false")).count() == 0


def batch(rows):
    return pd.DataFrame({"lang": [lang or "und" for lang, _ in rows], "text": [(text or "").encode() for _, text in rows]})


def test_colliding_fingerprints_do_not_change_counts(monkeypatch):
    """With only four different fingerprints, phrases are still counted by their text."""
    every = np.full(1 << (phrases.FILTER_BITS - 6), 2**64 - 1, np.uint64)

    def counts():
        found = pd.concat(phrases.read_phrases(iter([batch(made_up(random.Random(4), 60))]), 3, every))
        return found.fillna({"phrase": ""}).groupby(["lang", "words", "phrase"])["count"].sum().to_dict()

    exact = counts()
    mixed = phrases.mixed
    monkeypatch.setattr(phrases, "mixed", lambda values: mixed(values) & np.uint64(3))
    assert len(exact) > 100 and counts() == exact


def test_batches_do_not_matter(monkeypatch):
    frame = batch(made_up(random.Random(6), 50))

    def prints():
        found = Counter()
        for words, _, seeds in phrases.batches(iter([frame])):
            found.update(words.fingerprints(words.whole(3), 3, seeds).tolist())
        return found

    whole = prints()
    monkeypatch.setattr(phrases, "BATCH_BYTES", 100)
    assert prints() == whole
