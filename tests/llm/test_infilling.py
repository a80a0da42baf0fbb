import hashlib
import random
import re

from pyspark.sql import functions as F

from riskframe.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def example(doc_id, text):
    """The same cuts and order, worked out one text at a time."""
    units = UNIT.findall(text)
    digest = sha(f"42:{doc_id}")
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_cutting_and_can_be_undone(spark, tmp_path):
    rng = random.Random(3)
    parts = ["a", "word", "é\U0001f600", " ", "  ", "\n", "\t", "\x0b", " ", "<", "<S", "<P>", "P>", "\x00", "<M"]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 2, 5, 40]))) for _ in range(600)]
    texts += ["", None, " ", "one", "long text " * 200_000, "x" * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("output", F.lit(1))
    docs.union(docs.limit(3)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = infilling.infilling_examples(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        text = texts[r.doc_id] or ""
        n, form, prefix, middle, output = example(r.doc_id, text)
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, sha(output), sha(text))
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


def test_slices_hold_bounded_bytes():
    """Texts are cut in slices, which cover every row once, also with empty texts."""
    import pyarrow as pa

    texts = pa.array([b"", b"abcd", b"", b"x" * 25, b"", b"yy"], pa.large_binary())
    slices = [(int(a), int(n)) for a, n in infilling.byte_slices(texts, 10)]
    assert sum(n for _, n in slices) == len(texts) and slices[0][0] == 0
    assert all(a + n == b for (a, n), (b, _) in zip(slices, slices[1:]))


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    assert infilling.fill_in_middle(docs).first().n == 3
    assert infilling.fill_in_middle(docs.filter("false")).count() == 0
