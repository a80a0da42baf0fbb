"""Near-duplicate documents by SimHash, joined through a binary trie.

A fingerprint's bits are the majority over the hashes of a text's word shingles, so
texts that share most shingles differ in few bits.  Two fingerprints within
``max_bits`` bits agree on at least one of ``max_bits + 1`` blocks of bits.  For each
block, the fingerprints are rotated to begin with it: those that agree lie under one
node of the binary trie over the rotated values.  From there the trie is joined with
itself: pairs of nodes descend together, add up the bits in which they differ, and
are dropped once these exceed the limit.

Equal fingerprints are one trie entry, whatever the number of documents.  A node with
many entries is split into blocks.  A task returns a spanning forest of the links it
found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import in_blocks, smallest_reachable, staged, table, whole_groups
from riskframe.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Shingles hashed at once, which bounds memory on very long texts.
CHUNK = 200_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8) * 256


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text: a bit is set if it is set in over half the shingle hashes; 0 without words.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last], ends[last:]
    votes = np.zeros((8, 8), dtype=np.int64)
    for i in range(0, len(starts), CHUNK):
        cuts = map(slice, starts[i : i + CHUNK].tolist(), ends[i : i + CHUNK].tolist())
        shingles = map(line.__getitem__, cuts)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        places = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
        votes += np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(votes.ravel() * 2 > len(starts), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a 64-bit integer (see :func:`fingerprint`)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def trie_pairs(values: np.ndarray, nodes: np.ndarray, depth: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``max_bits`` differing bits below the given pairs of trie nodes.

    ``values`` are unsigned and sorted inside each node.  ``nodes`` has a row (first start,
    first end, second start, second end) per pair of nodes that agree in their first
    ``depth`` bits; equal ranges stand for a node and itself.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    a0, a1, b0, b1 = nodes.T.astype(np.int32)
    bits = np.zeros(len(a0), dtype=np.int8)
    for bit in range(63 - depth, -1, -1):
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1))]).astype(np.int32)
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0  # a node and itself: its two halves meet once
        a0, a1, b0, b1, bits = (
            np.concatenate(x)
            for x in (
                (a0, a_mid, a0, a_mid[other]),
                (a_mid, a1, a_mid, a1[other]),
                (b0, b_mid, b_mid, b0[other]),
                (b_mid, b1, b1, b_mid[other]),
                (bits, bits, bits + 1, bits[other] + 1),
            )
        )
        keep = (a1 > a0) & (b1 > b0) & (bits <= max_bits) & ((a0 != b0) | (a1 - a0 > 1))
        single = keep & (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            i, j = a0[single], b0[single]
            close = np.bitwise_count(values[i] ^ values[j]) <= max_bits
            found.append((i[close], j[close]))
            keep &= ~single
        a0, a1, b0, b1, bits = (x[keep] for x in (a0, a1, b0, b1, bits))
        if not len(a0):
            break
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``: links that connect all distinct fingerprints within ``max_bits`` bits, transitively.

    ``fingerprints`` has one column of distinct 64-bit integers.
    """
    width = 64 // (max_bits + 1)
    value = F.col("fp")
    turned = [value] + [
        F.shiftleft(value, i * width).bitwiseOR(F.shiftrightunsigned(value, 64 - i * width))
        for i in range(1, max_bits + 1)
    ]
    rows = (
        fingerprints.toDF("fp")
        .select("fp", F.posexplode(F.array(*turned)).alias("turn", "turned"))
        .withColumn("prefix", F.shiftrightunsigned("turned", 64 - width))
    )

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in whole_groups(batches, ["turn", "prefix", "low", "high"]):
            group = np.zeros(len(frame), dtype=np.int64)
            group[starts[1:]] = 1
            group = np.cumsum(group)
            values = frame["turned"].to_numpy().view(np.uint64)
            order = np.lexsort((values, frame["block"].to_numpy(), group))
            values, block, group = values[order], frame["block"].to_numpy()[order], group[order]
            ends = np.append(starts[1:], len(frame))
            second = (np.diff(block, prepend=block[:1]) != 0) & (np.diff(group, prepend=-1) == 0)
            middle = starts.copy()
            middle[group[second]] = np.flatnonzero(second)
            split = middle > starts
            alone = frame["low"].to_numpy()[starts] == frame["high"].to_numpy()[starts]
            nodes = np.concatenate(
                [
                    np.stack([starts, ends, starts, ends], axis=1)[alone],
                    np.stack([starts, middle, middle, ends], axis=1)[split & ~alone],
                ]
            )
            i, j = trie_pairs(values, nodes, width, max_bits)
            fps = frame["fp"].to_numpy()[order]
            low = smallest_reachable(len(fps), i, j)
            linked = np.flatnonzero(low != np.arange(len(fps)))
            yield pd.DataFrame({"a": fps[linked], "b": fps[low[linked]]})

    return in_blocks(rows, ["turn", "prefix"], F.col("fp")).mapInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id reachable over links, the document's own included.
    A null or empty text has fingerprint zero and links like any other.  Repeated rows give
    repeated rows; a component of documents without ids has a null component_id.
    """
    prints = staged(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")), "simhash")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(first.select("fp"), max_bits))
    named = first.join(groups, F.col("fp") == F.col("id"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.join(lowest, "component").select("fp", "component_id")
    return prints.join(ids, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest doc_id.

    Of repeated rows of that document one stays; a group without ids keeps one row.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    with_id = docs.join(kept.select("doc_id").dropna().distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    without = docs.filter("doc_id IS NULL").withColumn("_fp", fingerprint_column(F.col("text"), shingle_words))
    lone = kept.filter("doc_id IS NULL").select(F.conv("fingerprint", 16, -10).cast("long").alias("_fp")).distinct()
    without = without.join(lone, "_fp", "left_semi").dropDuplicates(["_fp"]).drop("_fp")
    return with_id.select(*docs.columns).unionByName(without.select(*docs.columns))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents, by 3-word shingles and at most 3 differing bits."""
    return near_duplicates(table(spark, folder, "documents"))
