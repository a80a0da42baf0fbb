"""Phrase mining: word sequences that occur together far more often than apart.

Rabin-Karp fingerprints count the phrases.  In each batch of texts the words are written one after
the other, and one prefix polynomial over these bytes yields the fingerprint of every word
sequence at once.  Spark adds up the fingerprints' counts.  The frequent ones become a filter of
fixed size, with which a last scan reads the phrases themselves:

1. count the fingerprints of all words and pairs;
2. count those of longer sequences whose pairs are all frequent (others cannot be frequent);
3. for sequences with a frequent fingerprint, follow its pointer to an occurrence, compare every
   other occurrence with that text word by word, and count by text.

Two phrases with one fingerprint, or two fingerprints with one place in the filter, can only make the
last scan read more; they never change a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import staged, table
from riskframe.session import shuffles_dropped

MIN_COUNT = 30
MAX_WORDS = 4
#: A phrase is dropped if a longer one that holds it occurs at least so often, in per cent of its own count.
COVERED = 80
TOP = 2000
RANKED_PARTS = 64
UNKNOWN_LANGUAGE = "und"
#: Bits of the filter of frequent fingerprints (16 MB): its size is fixed, only its precision depends on the corpus.
FILTER_BITS = 27
#: Bytes of text handled at once; a single longer text is handled by itself.
BATCH_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of a batch of texts, lower-cased, each followed by one space."""

    data: np.ndarray  # their bytes
    starts: np.ndarray  # where each word starts, and the end of the last
    piece: np.ndarray  # number of the piece between breaks in which each word stands
    language: np.ndarray  # each word's language, as a number
    prefix: np.ndarray  # prefix polynomial of ``data``
    inverse: np.ndarray  # inverse powers of its base

    @classmethod
    def read(cls, texts: list[bytes], languages: np.ndarray) -> Words:
        joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        kind = _KIND[joined]
        word = kind == 0
        ends = np.zeros(len(word), bool)
        ends[1:] = word[:-1] & ~word[1:]
        begins = np.flatnonzero(np.diff(word, prepend=False) & word)
        data = np.where(ends, np.uint8(0x20), _LOWER[joined])[word | ends]
        starts = np.append(0, np.flatnonzero(data == 0x20) + 1)
        piece = np.cumsum(kind == _BREAK)[begins]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        language = languages[np.searchsorted(text_ends, begins, side="right")]
        with np.errstate(over="ignore"):
            power = np.cumprod(np.full(len(data) + 1, _BASE)) * _inverse(_BASE)
            inverse = np.cumprod(np.full(len(data) + 1, _inverse(_BASE))) * _BASE
            prefix = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * power[:-1]))
        return cls(data, starts, piece, language, prefix, inverse)

    def whole(self, size: int) -> np.ndarray:
        """First words of all sequences of ``size`` words that no break cuts."""
        last = len(self.piece) - size + 1
        return np.flatnonzero(self.piece[: max(last, 0)] == self.piece[size - 1 :])

    def fingerprints(self, first: np.ndarray, size: int, seeds: np.ndarray) -> np.ndarray:
        """Fingerprints of the sequences of ``size`` words from the words ``first``, by language."""
        begin, end = self.starts[first], self.starts[first + size]
        with np.errstate(over="ignore"):
            return mixed((self.prefix[end] - self.prefix[begin]) * self.inverse[begin] ^ seeds[self.language[first]])


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


def in_filter(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    place = fingerprints >> np.uint64(64 - FILTER_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """(words, language names, language seeds) of groups of texts that hold about BATCH_BYTES each."""
    for frame in frames:
        codes, names = pd.factorize(frame["lang"])
        seeds = pd.util.hash_array(names.to_numpy(dtype=object), categorize=False)
        place = np.cumsum(frame["text"].str.len().to_numpy(np.int64)) // BATCH_BYTES
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(frame))):
            yield Words.read(frame["text"].iloc[start:end].tolist(), codes[start:end]), names.to_numpy(), seeds


def frequent_fingerprints(docs: DataFrame, sizes: range, min_count: int, pairs: Broadcast | None = None) -> DataFrame:
    """Fingerprints of the sequences of ``sizes`` words that occur at least ``min_count`` times.

    With the filter ``pairs``, only sequences of which every pair passes it are counted.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, _, seeds in batches(frames):
            passing = None
            if pairs is not None:
                first = words.whole(2)
                passing = np.zeros(len(words.piece), np.int64)
                passing[first] = in_filter(pairs.value, words.fingerprints(first, 2, seeds))
                passing = np.append(0, np.cumsum(passing))
            for size in sizes:
                first = words.whole(size)
                if passing is not None:
                    first = first[passing[first + size - 1] - passing[first] == size - 1]
                found, counts = np.unique(words.fingerprints(first, size, seeds), return_counts=True)
                yield pd.DataFrame({"fingerprint": found.view(np.int64), "count": counts})

    counted = docs.mapInPandas(count, "fingerprint long, count long")
    return counted.groupBy("fingerprint").agg(F.sum("count").alias("count")).filter(F.col("count") >= min_count)


def filter_bits(fingerprints: DataFrame) -> np.ndarray:
    """The fixed-size filter of a table of fingerprints, as 64-bit words."""
    place = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63 as int))")
    with shuffles_dropped(fingerprints.sparkSession):
        words = fingerprints.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def read_phrases(frames: Iterator[pd.DataFrame], max_words: int, bits: np.ndarray) -> Iterator[pd.DataFrame]:
    """Partial rows of :func:`phrase_counts` for batches of (lang, text)."""
    for words, names, seeds in batches(frames):
        total = np.bincount(words.language, minlength=len(names))
        yield pd.DataFrame({"lang": names, "words": 0, "phrase": None, "count": total})
        column = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(words.piece), [None, pa.py_buffer(words.starts), pa.py_buffer(words.data)])
        ids = column.dictionary_encode().indices.to_numpy()
        text = words.data.tobytes()
        for size in range(1, max_words + 1):
            first = words.whole(size)
            prints = words.fingerprints(first, size, seeds)
            passing = in_filter(bits, prints)
            first = first[passing]
            _, pointer, group = np.unique(prints[passing], return_index=True, return_inverse=True)
            at = first[pointer][group]
            same = words.language[first] == words.language[at]
            for i in range(size):
                same &= ids[first + i] == ids[at + i]
            counts = np.append(np.bincount(group[same], minlength=len(pointer)), np.ones((~same).sum(), np.int64))
            shown = np.append(first[pointer], first[~same])
            begin, end = words.starts[shown], words.starts[shown + size] - 1
            phrases = [text[b:e].decode() for b, e in zip(begin.tolist(), end.tolist())]
            yield pd.DataFrame({"lang": names[words.language[shown]], "words": size, "phrase": phrases, "count": counts})


def phrase_counts(docs: DataFrame, max_words: int, frequent: Broadcast) -> DataFrame:
    """(lang, words, phrase, count) of sequences whose fingerprint passes the filter, counted by text.

    One more row per language, with ``words`` 0 and no phrase, counts all its words.
    """
    read = lambda frames: read_phrases(frames, max_words, frequent.value)
    found = docs.mapInPandas(read, "lang string, words int, phrase string, count long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """(lang, words, phrase, count): sequences of 1 to ``max_words`` words that occur ``min_count`` times or more.

    Words are lower-cased (A-Z) and separated by spaces and tabs; no phrase crosses punctuation or
    a line end.  A row with ``words`` 0 holds the number of all words of the language.  Null texts
    are empty, a null language is ``und``, and bytes that are not valid UTF-8 become U+FFFD.
    """
    send = docs.sparkSession.sparkContext.broadcast
    rows = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).cast("binary").alias("text"),
    )
    bits = filter_bits(frequent_fingerprints(rows, range(1, min(max_words, 2) + 1), min_count))
    if max_words > 2:
        bits |= filter_bits(frequent_fingerprints(rows, range(3, max_words + 1), min_count, send(bits)))
    return phrase_counts(rows, max_words, send(bits)).filter((F.col("count") >= min_count) | (F.col("words") == 0))


def _exact(c: Column) -> Column:
    return c.cast("decimal(28,0)")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 covered: int = COVERED, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two or more words, by how rarely their parts occur apart.

    A phrase of count ``a`` can be cut after any word; with ``l`` and ``r`` occurrences of the two
    parts, the cut scores ``floor(2,000,000 a / (l + r))``, and the weakest cut counts (of equal ones
    the first).  Phrases that occur mostly inside one longer frequent phrase are dropped.
    """
    with shuffles_dropped(docs.sparkSession):
        counts = staged(frequent_phrases(docs, min_count, max_words), "phrases")
    known = counts.filter("words > 0").drop("words")
    phrases = counts.filter("words > 1").select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("w"))
    joined = lambda start, length: F.array_join(F.slice("w", start, length), " ")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("w") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("left"),
                       joined(F.col("cut") + 1, F.size("w") - F.col("cut")).alias("right"))
    part = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("dividend", _exact(F.col("a")) * 2_000_000).withColumn("divisor", _exact(F.col("l")) + F.col("r"))
    weakest = F.min(F.struct(F.expr("dividend div divisor").alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)

    inner = phrases.filter(F.size("w") > 2).withColumn("length", F.explode(F.sequence(F.lit(2), F.size("w") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)))
    inner = inner.groupBy("lang", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (_exact(F.col("longer")) * 100 < _exact(F.col("a")) * covered))

    # A language's phrases are ranked in parts first, so that one task sorts at most the best of each part.
    best = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    words = counts.filter("words = 0").select("lang", F.col("count").alias("n"))
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language of the documents."""
    return collocations(table(spark, folder, "documents"))
