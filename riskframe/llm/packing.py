"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Documents and gaps are matched in bulk, one length after the other from the longest.  All
pieces of a length go to the smallest gap that holds them, the lowest ranks first, and the gaps
shrink for the next round.  Pieces of equal length are interchangeable, and so are sequences
with equal gaps, so a round works on counts and ranges: its state has at most ``capacity`` lengths
and gaps, whatever the number of documents.  Ranking the pieces and placing them by rank run on all rows in Spark.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import staged, table
from riskframe.llm.tokens import vocabulary, worker_tokenizer

CAPACITY = 4096
END_ID = 1
#: Parts into which the pieces of one length are dealt for ranking, and the rows for which one more is added.
RANK_PARTS = 256
ROWS_PER_PART = 100_000


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, piece, start, length, ids_crc32.

    A document is its text's ids and one end id, so a null or empty text is one piece of length 1.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer))
    end, size = np.array([END_ID], dtype="<u4").tobytes(), capacity * 4

    @F.pandas_udf("n long, crcs array<long>")
    def cut(texts: pd.Series) -> pd.DataFrame:
        lengths, crcs = np.zeros(len(texts), dtype=np.int64), [[] for _ in range(len(texts))]
        rest: dict[int, bytes] = {}  # of the text being read

        def finish() -> None:
            for i, ids in rest.items():
                add(i, ids + end)
                if rest[i]:
                    crcs[i].append(zlib.crc32(rest[i]))

        def add(i: int, ids: bytes) -> None:
            lengths[i] += (len(ids) - len(rest[i])) // 4
            full = len(ids) - len(ids) % size
            crcs[i] += [zlib.crc32(ids[at : at + size]) for at in range(0, full, size)]
            rest[i] = ids[full:]

        for i, ids in worker_tokenizer(sent.value).ids(texts):
            if i not in rest:
                finish()
                rest.clear()
                rest[i] = b""
            add(i, rest[i] + ids.tobytes())
        finish()
        return pd.DataFrame({"n": lengths, "crcs": crcs})

    cuts = docs.select("doc_id", cut(F.col("text").cast("binary")).alias("_cut"))
    pieces = cuts.select("doc_id", F.col("_cut.n").alias("_n"), F.posexplode("_cut.crcs").alias("piece", "ids_crc32"))
    start = F.col("piece").cast("long") * capacity
    return pieces.select("doc_id", "piece", start.alias("start"), F.least(F.lit(capacity), F.col("_n") - start).alias("length"), "ids_crc32")


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go, as rows of
    (length, first rank, first sequence, pieces per sequence, offset of the first).

    ``counts`` has the number of pieces per length.  From a row's first rank on, each of its sequences takes
    as many consecutive ranks as stated.
    """
    gaps: list[int] = []  # sorted; each has ranges of sequences
    ranges: dict[int, list[tuple[int, int]]] = {}
    placed, opened = [], 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in ranges:
                insort(gaps, gap)
            ranges.setdefault(gap, []).append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fit = bisect_left(gaps, length)
            if fit < len(gaps):
                gap = gaps[fit]
                first, count = ranges[gap].pop()
                if not ranges[gap]:
                    del ranges[gap], gaps[fit]
            else:
                gap, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = gap // length
            used = min(count, left // each)
            if not used:  # fewer pieces than one sequence could take
                each, used = left, 1
            placed.append((length, rank, first, each, capacity - gap))
            leave(gap - each * length, first, used)
            leave(gap, first + used, count - used)
            rank, left = rank + each * used, left - each * used
    return np.array(placed, dtype=np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which is read several times and should be stored."""
    parts = RANK_PARTS + pieces.count() // ROWS_PER_PART
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    counts = dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("_within", F.row_number().over(order) - 1).join(before, ["length", "_part"])
    totals = dict(pieces.groupBy("length").count().collect())  # at most ``capacity`` rows
    plan = pieces.sparkSession.sparkContext.broadcast(best_fit(totals, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = plan.value
        keys = (capacity - rows[:, 0]) * (1 << 48) + rows[:, 1]  # as placed: longest first, then by rank
        at = np.searchsorted(keys, (capacity - length) * (1 << 48) + rank, side="right") - 1
        _, first_rank, first, each, offset = rows[at].T
        turn = rank.to_numpy() - first_rank
        return pd.DataFrame({"sequence_id": first + turn // each, "offset": offset + turn % each * length.to_numpy()})

    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_within")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack every piece; repeated rows are packed as often as they occur."""
    return packed(staged(token_pieces(docs, capacity, tokenizer), "pieces"), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packed_documents(table(spark, folder, "documents"))
