"""All addresses and numbers here are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from riskframe.llm import personal


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def number_of(match):
    return re.sub(r"[^0-9]", "", match)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(number_of(m)) <= 19 and luhn(number_of(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number_of(m)) <= 15),
]


def plain_spans(text):
    found = [(m.start(), i, m.end()) for i, (_, p, check) in enumerate(PLAIN) for m in re.finditer(p, text) if check(m[0])]
    return sorted(found)


def card(rng):
    head = "".join(rng.choices("0123456789", k=15))
    return next(head + d for d in "0123456789" if luhn(head + d))


def shown(spans):
    return ",".join(f"{PLAIN[i][0]}:{a}:{b}" for a, i, b in spans)


def test_strict_spans_equal_plain_matching(spark, tmp_path):
    rng = random.Random(8)
    parts = ["a@b.c", "@", ".", "%", "x.y", "1.2.3.4", "256", "0255", ".", "7", "+", "(", ")", "-", " ", "é\U0001f600", "\n",
             "4111111111111111", "12345678", "+49 30 1234567", "a", "12", "--", "  "]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 4, 12, 50]))) for _ in range(1500)]
    texts += ["", None, "7" * 3000, "a" * 3000, "a@b.cd " * 30_000, "1 " * 3000, "+1" * 3000, "1." * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"row": F.lit(1), "hit": F.lit("x")})
    docs.union(docs.limit(2)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = personal.document_personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        strict = plain_spans(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(shown(strict).encode()).hexdigest(), texts[r.doc_id][:200]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == i for s in strict) for i in range(4)]
        assert set(shown(strict).split(",")) - {""} <= set(r.spans.split(","))


def test_trees_find_what_the_strict_patterns_miss(spark):
    """Cards run together or with dots are found; numbers without a valid checksum, and clean texts, are left alone."""
    rng = random.Random(1)
    word = lambda: rng.choice(["see", "the", "note", "of", "May", "and"])
    texts = {}
    for i in range(600):
        number = card(rng) if i % 2 else str(int(card(rng)) + 1).zfill(16)
        texts[i] = f"{word()} {word()} {number} {word()}."
    one = card(rng)
    dotted = ".".join(one[i : i + 4] for i in range(0, 16, 4))
    texts |= {1000: f"see {one} {one} of", 1001: f"the {dotted} and", 1002: "the note of May 12, page 7", 1003: None}
    wrong = str(int(one) + 1).zfill(16)
    texts[1004] = f"see {wrong} {wrong} of"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.strict, [(s.start, personal.KINDS[s.place], s.end) for s in r.spans])
           for r in personal.personal_spans(docs).collect()}
    assert got[1000] == ([], [(4, "card", 20), (21, "card", 37)])
    assert (4, "card", 23) in got[1001][1]
    assert got[1002] == got[1003] == got[1004] == ([], [])
    assert all(bool(got[i][1]) == bool(i % 2) for i in range(600))


def test_long_runs_take_linear_time(spark):
    texts = ["7" * 1_000_000, "a" * 1_000_000, "1 " * 500_000, "a.b@" * 200_000, "+1" * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert personal.personal_spans(docs).count() == len(texts)


def test_empty_and_clean_tables(spark):
    docs = spark.createDataFrame([(1, "clean"), (2, None), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id, len(r.spans)) for r in personal.personal_spans(docs).collect()) == [(1, 0), (2, 0), (2, 0)]
    assert personal.personal_spans(docs.filter("false")).count() == 0


def test_thresholds_come_from_all_proposals(spark, monkeypatch):
    """Every one of 30,000 made-up numbers is an example, for the trees or for the thresholds."""
    rng, learned = random.Random(2), []
    texts = [" and ".join(card(rng) if i % 2 else str(int(card(rng)) + 1).zfill(16) for i in range(100)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stage = personal.staged

    def counted(df, name):
        rows = stage(df, name)
        learned.append((name, rows.count()))
        return rows

    monkeypatch.setattr(personal, "staged", counted)
    personal.personal_spans(docs)
    assert dict(learned)["personal-examples"] >= 30_000
