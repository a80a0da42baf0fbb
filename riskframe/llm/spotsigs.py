"""Document fingerprints by SpotSigs.

Wherever a common word (an anchor) stands, the content words that follow it are chained into a
signature.  The anchors are the corpus's own most common words, whatever its languages.  Where a text has
none for a while, every word starts a signature, so the whole text counts.  A fingerprint is the set of a text's signatures.  Two sets are compared by their Jaccard likeness;
sets whose sizes alone rule out a given likeness are not compared.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import table

#: Checksums of common words of English, German, French and Spanish, for texts that are compared without a corpus.
ANCHORS = frozenset(
    zlib.crc32(word) for word in b"a an and are be for in is of on or that the this to was with der die das und ist im mit von "
    b"le la les de des et est une dans que el los las del y en es por con".split()
)
#: A corpus has at most so many anchors, each in at least so many documents.
MAX_ANCHORS = 64
MIN_ANCHOR_DOCS = 10
#: After so many words without an anchor, every word starts a signature.
STRETCH = 16
#: Distinct words counted in memory before they are sent on.
HELD_WORDS = 1_000_000
CHAIN_WORDS = 2
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Ranges into which documents are dealt by id, and the rows for which one more is added.
RANGES = 1024
ROWS_PER_RANGE = 5_000


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(None, PUNCTUATION).lower().split() or text.split()


def common_words(docs: DataFrame) -> frozenset[int]:
    """Checksums of the words that occur in the most texts of ``docs`` (text)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(map(zlib.crc32, set(plain_words(text or b""))))
                if len(found) >= HELD_WORDS:
                    yield pd.DataFrame({"word": list(found.keys()), "docs": list(found.values())})
                    found = Counter()
        yield pd.DataFrame({"word": list(found.keys()), "docs": list(found.values())}, dtype="int64")

    words = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word long, docs long")
    often = words.groupBy("word").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= MIN_ANCHOR_DOCS)
    return frozenset(r.word for r in often.orderBy(F.desc("docs"), "word").limit(MAX_ANCHORS).collect())


def signatures(text: bytes, chain_words: int = CHAIN_WORDS, anchors: frozenset[int] = ANCHORS) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the text's anchors with the content words that follow them.

    Words before the first anchor, or ``STRETCH`` or more behind the last one, count as anchors and as content.
    The start of the text is an anchor too.
    """
    words = plain_words(text)
    if not words:
        return np.zeros(0, dtype=np.uint32)
    codes = list(map(zlib.crc32, words))
    hashes = np.array(codes, np.uint64)
    anchor = np.fromiter(map(anchors.__contains__, codes), bool, len(codes))
    content = np.concatenate([hashes[~anchor], np.zeros(chain_words, np.uint64)])
    turn = np.arange(len(codes))
    last = np.maximum.accumulate(np.where(anchor, turn, -STRETCH))
    place = np.flatnonzero(anchor | ((turn - last >= STRETCH) & (turn > 0)))
    follow = np.concatenate([[0], np.cumsum(~anchor)[place]])  # content words up to each place
    chain = np.concatenate([[np.uint64(len(content) == chain_words) * hashes[0]], hashes[place]])
    for i in range(chain_words):
        chain = (chain * np.uint64(0x9E3779B97F4A7C15) ^ content[follow + i]) * np.uint64(0xC2B2AE3D27D4EB4F)
        chain ^= chain >> np.uint64(31)
    return np.unique((chain >> np.uint64(32)).astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets; 0 without comparing them if their sizes keep it below ``least``.

    Two empty sets are alike.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if not small or small < least * large:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (small + large - both)


def printed(marks: np.ndarray) -> str:
    return marks.astype(">u4").tobytes().hex()


def next_in_order(docs: DataFrame) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into ranges by descending id, each followed by the first row of the next.

    Adds ``range`` and ``guest`` (true for that extra row); the first document follows the last.
    The result is partitioned by range and sorted.  Rows without an id come last.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"))
    ranges = RANGES + ids.count() // ROWS_PER_RANGE
    cuts = ids.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    bounds = np.unique(np.array(cuts or [], dtype=np.int64))

    @F.pandas_udf("int")
    def range_of(id_: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, id_.to_numpy()).astype(np.int32))

    firsts = sorted(ids.groupBy(range_of("id").alias("range")).agg(F.max("id")).collect())  # one row per range
    asked_by = {first: firsts[(i + 1) % len(firsts)][0] for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def ranges_of(id_: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, id_.to_numpy())
        return pd.Series([[r, asked_by[i]] if i in asked_by else [r] for r, i in zip(own.tolist(), id_.tolist())])

    key = F.coalesce("doc_id", F.lit(-(2**63)))
    dealt = docs.select("doc_id", "text", F.posexplode(ranges_of(key)).alias("guest", "range"))
    return dealt.repartition("range").sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"))


def edited_fingerprints(docs: DataFrame, chain_words: int = CHAIN_WORDS) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) and its edited form.

    The edited text has the last half (rounded down) of its code points replaced by the first as many of the next
    document, by descending id, or by all of that if it is shorter.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint (hexadecimal signatures in order), near_edited and near_next.
    A null text is empty.
    """
    anchors = common_words(docs)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for id_, text, guest, range_ in zip(batch["doc_id"], batch["text"], batch["guest"], batch["range"]):
                text = text or ""
                marks = signatures(text.encode(), chain_words, anchors)
                if last is not None and last[0] == range_:
                    _, of, own, own_marks = last
                    half = len(own) // 2
                    edited = (own[: len(own) - half] + text[:half]).encode()
                    edited_marks = signatures(edited, chain_words, anchors)
                    rows.append((
                        of, len(own), hashlib.sha256(edited).hexdigest(), printed(own_marks), printed(edited_marks),
                        likeness(own_marks, edited_marks), likeness(own_marks, marks),
                    ))
                last = None if guest else (range_, id_, text, marks)
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    # Ids travel as text: pandas would round large ones beside a null.
    rows = next_in_order(docs).withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        compare,
        "doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
    return rows.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited form and to an unrelated text."""
    return edited_fingerprints(table(spark, folder, "documents"))
