import hashlib
import zlib

import numpy as np

from riskframe.llm import spotsigs


def test_signatures_follow_prose():
    a = "The committee met on Monday and agreed to the new budget of the city."
    assert spotsigs.likeness(*map(spotsigs.signatures, (a.encode(), a.upper().encode()))) == 1.0
    assert spotsigs.likeness(spotsigs.signatures(a.encode()), spotsigs.signatures((a + " Home Contact").encode())) >= 0.6
    assert spotsigs.likeness(spotsigs.signatures(a.encode()), spotsigs.signatures(b"One for all")) == 0.0
    assert len(spotsigs.signatures(b"")) == 0 and len(spotsigs.signatures(b"!!")) == 1 and len(spotsigs.signatures(b"the of")) > 0


def test_texts_without_common_words_count_whole():
    """Made-up word tables that begin alike."""
    a, b = (" ".join(["red", "green", *(f"{c}{i}" for i in range(100))]).encode() for c in "xy")
    assert spotsigs.likeness(*map(spotsigs.signatures, (a, b))) < 0.05
    assert spotsigs.likeness(*map(spotsigs.signatures, (a, b"the end of " + b))) < 0.05
    assert spotsigs.likeness(*map(spotsigs.signatures, (a, a + b" the end"))) > 0.9


def test_sizes_rule_out_a_likeness():
    a, b = np.arange(10, dtype=np.uint32), np.arange(4, dtype=np.uint32)
    assert spotsigs.likeness(a, b) == 0.4 and spotsigs.likeness(a, b, least=0.5) == 0.0


def test_edited_texts_match_plain_editing(spark, monkeypatch):
    monkeypatch.setattr(spotsigs, "RANGES", 7)
    texts = {i * i: f"é{i} the word{i % 9} is of number {i}\U0001f600 " * (i % 5) for i in range(60)} | {7: None, 8: "x" * 30_000}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, range int")
    got = {r.doc_id: r for r in spotsigs.edited_fingerprints(docs).collect()}
    anchors = spotsigs.common_words(docs)
    assert {zlib.crc32(w) for w in (b"is", b"of", b"number")} <= anchors
    order = sorted(texts, reverse=True)
    assert sorted(got) == sorted(texts)
    for i, k in enumerate(order):
        own, after = texts[k] or "", texts[order[(i + 1) % len(order)]] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert got[k].n_chars == len(own)
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[k].fingerprint == spotsigs.printed(spotsigs.signatures(own.encode(), anchors=anchors))
        assert got[k].edited_fingerprint == spotsigs.printed(spotsigs.signatures(edited.encode(), anchors=anchors))
        assert 0 <= got[k].near_next <= 1 and 0 <= got[k].near_edited <= 1


def test_one_document_none_and_repeats(spark):
    docs = spark.createDataFrame([(5, "abcd")], "doc_id long, text string")
    assert spotsigs.edited_fingerprints(docs).first().edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    assert spotsigs.edited_fingerprints(docs.filter("false")).count() == 0
    odd = spark.createDataFrame([(5, "abcd"), (5, "abcd"), (None, "x")], "doc_id long, text string")
    assert spotsigs.edited_fingerprints(odd).count() == 3
