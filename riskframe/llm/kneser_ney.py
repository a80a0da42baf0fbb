"""Scoring texts by an interpolated modified Kneser-Ney model of word triples.

Each word is predicted from the two before it, backing off to the model of word pairs, in which a
pair counts once for each different word before it.
Spark counts words, pairs and triples over the training texts.  The model is stored as sorted hash
arrays in files of the shared folder, cut into shards by hash.  A key's high bits follow from its
place, so that only its low bytes are stored.  Workers map these files into
memory and read only the pages that their texts touch, so a model may exceed a worker's memory.
The shared folder must be mounted on all machines under the same path.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import staged, table
from riskframe.session import shuffles_dropped, work_dir

#: Shards of each table, a power of two, and the tokens for each further doubling.
SHARDS = 256
TOKENS_PER_DOUBLING = 1 << 30
#: Bytes of text read at once, and hashes added up before they are sent on.
CHUNK_BYTES = 8_000_000
HELD_KEYS = 6_000_000
#: Stands for the end of a text; no word contains a line break.
END = b"\n"
#: Keys of pairs are multiplied by an odd number before they are sorted, which spreads them evenly and can be undone.
MIX = 0x9E3779B97F4A7C15
UNMIX = pow(MIX, -1, 2**64)
COUNTS = "shard int, keys binary, counts binary, lower binary, sums array<long>"
#: Per word: total of the pairs it begins, those counted once, twice and more often, and distinct words before it.
STATS = ("total", "ones", "twos", "more", "before")


class Table(NamedTuple):
    """A stored table of keys: each shard's first key, the bits of a key behind that, and the number of its first entry."""

    folder: str
    edges: np.ndarray
    bits: int
    starts: np.ndarray


class Model(NamedTuple):
    """The stored tables, and the numbers that hold for the whole model."""

    folder: str
    words: Table
    tokens: int
    distinct: int
    pairs: Table | None = None
    triples: Table | None = None
    contexts: int = 0
    top: tuple[float, ...] = ()
    high: tuple[float, ...] = ()
    low: tuple[float, ...] = ()
    unseen: float = 1.0


def local_path(uri: str) -> str:
    """The mounted path of a folder given as a path or file URI."""
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the model needs a shared folder that workers can map into memory, not {uri}")
    return unquote(parts.path)


def token_chunks(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the texts' tokens, and the number of tokens per text, for many texts at once."""
    words: list[bytes] = []
    lengths: list[int] = []
    size = 0
    for text in texts:
        own = (text or b"").lower().split()
        words += own
        words.append(END)
        lengths.append(len(own) + 1)
        size += len(text or b"")
        if size >= CHUNK_BYTES:
            yield np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), np.array(lengths)
            words, lengths, size = [], [], 0
    if lengths:
        yield np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), np.array(lengths)


def pair_keys(words: np.ndarray, lengths: np.ndarray, start: int, bits: int) -> np.ndarray:
    """Each word's number, of ``bits`` bits, behind that of the word before it; ``start`` stands before a text."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[np.cumsum(lengths) - lengths] = start
    return (before.astype(np.uint64) << np.uint64(bits)) | words.astype(np.uint64)


def after_first(lengths: np.ndarray) -> np.ndarray:
    """Places of all tokens but the texts' first, which have only the start before them."""
    later = np.ones(lengths.sum(), dtype=bool)
    later[np.cumsum(lengths) - lengths] = False
    return np.flatnonzero(later)


def mixed(keys: np.ndarray, bits: int, factor: int = MIX) -> np.ndarray:
    """Keys of ``bits`` bits spread over their range; ``UNMIX`` as the factor gives them back."""
    return (keys * np.uint64(factor)) & np.uint64(2**bits - 1)


def even_edges(bits: int, shards: int) -> tuple[np.ndarray, int]:
    """First keys of equally wide shards of keys of ``bits`` bits, and the bits left in a shard."""
    own = bits - shards.bit_length() + 1
    return np.arange(shards, dtype=np.uint64) << np.uint64(own), own


def packed(values: np.ndarray) -> bytes:
    """How many bytes the numbers need, then all lowest bytes, all next ones and so on."""
    used = max(1, -(-int(values.max()).bit_length() // 8))
    return bytes([used]) + values.view(np.uint8).reshape(len(values), -1).T[:used].tobytes()


def unpacked(blob: bytes) -> np.ndarray:
    columns = np.frombuffer(blob, np.uint8, offset=1).reshape(blob[0], -1)
    return joined(columns, np.arange(columns.shape[1]))


def joined(columns: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The numbers at the given places, of which each column has one byte, the lowest first."""
    value = np.zeros(len(at), np.uint64)
    for i, column in enumerate(columns):
        value |= column[at].astype(np.uint64) << np.uint64(8 * i)
    return value


def counted(keys: Iterable[tuple[np.ndarray, np.ndarray | None]], edges: np.ndarray) -> Iterator[pd.DataFrame]:
    """Add up keys; each row has one shard's distinct keys, sorted, as steps from its first possible key, and their counts.

    With the keys may come a number that each of them determines; it is sent as ``lower``.
    """
    held: list[tuple[np.ndarray, np.ndarray | None]] = []

    def counts() -> pd.DataFrame:
        every, sent, lower = np.concatenate([k for k, _ in held]), [v for _, v in held], None
        held.clear()
        if sent[0] is None:
            distinct, n = np.unique(every, return_counts=True)
        else:
            distinct, first, n = np.unique(every, return_index=True, return_counts=True)
            lower = np.concatenate(sent)[first]
        n = n.astype(np.uint32)
        cuts = np.append(np.searchsorted(distinct, edges), len(distinct))
        full = np.flatnonzero(np.diff(cuts))
        parts = [slice(cuts[s], cuts[s + 1]) for s in full]
        return pd.DataFrame({
            "shard": full.astype(np.int32), "keys": [packed(np.diff(distinct[p], prepend=edges[s])) for s, p in zip(full, parts)],
            "counts": [packed(n[p]) for p in parts], "lower": [None if lower is None else packed(lower[p]) for p in parts],
            "sums": None,
        })

    for some in keys:
        held.append(some)
        if sum(len(k) for k, _ in held) >= HELD_KEYS:
            yield counts()
    if sum(len(k) for k, _ in held):
        yield counts()


def dealt(counts: DataFrame, shards: int) -> DataFrame:
    """Rows of :func:`counted` by shard, with one without keys for each, so that every shard gets written."""
    each = counts.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    return counts.unionByName(each, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard")


def by_shard(batches: Iterator[pd.DataFrame], column: str = "shard") -> Iterator[tuple[int, pd.DataFrame]]:
    """The rows of each shard together, from batches sorted by shard."""
    shard, held = None, []
    for batch in batches:
        for number, rows in batch.groupby(column, sort=True):
            if held and number != shard:
                yield shard, pd.concat(held)
                held = []
            shard = int(number)
            held.append(rows)
    if held:
        yield shard, pd.concat(held)


def added_up(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One shard's distinct keys, sorted and less its first possible one, with their total counts and the numbers sent along."""
    rows = rows[rows["keys"].notna()]
    if not len(rows):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    keys = np.concatenate([np.cumsum(unpacked(k)) for k in rows["keys"]])
    counts = np.concatenate([unpacked(n) for n in rows["counts"]])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    lower = [unpacked(n) for n in rows["lower"].dropna()]
    return keys[first], np.add.reduceat(counts, first), np.concatenate(lower)[order[first]] if lower else keys[:0]


def write_array(path: str, values: np.ndarray) -> None:
    """Save an array whole or not at all, so that a repeated task does no harm."""
    part = f"{path}.{os.getpid()}-{os.urandom(4).hex()}.part"
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, path)


def write_values(path: str, values: np.ndarray) -> None:
    """Store whole numbers in a byte each.  The few above 254 follow with their places, then the length."""
    large = np.flatnonzero(values > 254)
    rest = np.concatenate([large, values[large], [len(values)]]).astype(np.int64)
    write_array(path, np.concatenate([np.minimum(values, 255).astype(np.uint8), rest.view(np.uint8)]))


def write_table(folder: str, shard: int, keys: np.ndarray, bits: int, counts: np.ndarray) -> None:
    """Store one shard's sorted keys, of ``bits`` bits each.

    Their high bits select a bucket of about eight keys, of which the first one's place is stored; of the keys
    themselves only the low bytes are.
    """
    high = min(bits, (len(keys) // 8).bit_length())
    low = np.uint64(bits - high)
    places = np.append(np.searchsorted(keys, np.arange(1 << high, dtype=np.uint64) << low), len(keys))
    write_array(f"{folder}/buckets-{shard}.npy", places.astype(np.uint32))
    columns = keys.view(np.uint8).reshape(-1, 8).T[: -(-int(low) // 8)]
    if low % 8:
        columns = np.vstack([columns[:-1], columns[-1:] & np.uint8(2 ** int(low % 8) - 1)])
    write_array(f"{folder}/keys-{shard}.npy", np.ascontiguousarray(columns))
    write_values(f"{folder}/counts-{shard}.npy", counts)


@lru_cache(maxsize=4096)
def mapped(path: str) -> np.ndarray:
    """A stored array.  A missing file is an error: every shard is written, also an empty one."""
    return np.asarray(np.load(path, mmap_mode="r"))


def values_at(path: str, at: np.ndarray) -> np.ndarray:
    """Numbers stored by :func:`write_values`."""
    stored = mapped(path)
    found = stored[at].astype(np.int64)
    large = np.flatnonzero(found == 255)
    if len(large):
        places, values = stored[int(stored[-8:].view(np.int64)[0]) : -8].view(np.int64).reshape(2, -1)
        found[large] = values[np.searchsorted(places, at[large])]
    return found


def stored_keys(table: Table, shard: int) -> np.ndarray:
    """All keys of a shard, sorted."""
    places = mapped(f"{table.folder}/buckets-{shard}.npy")
    low = np.uint64(table.bits - (len(places) - 1).bit_length() + 1)
    high = np.repeat(np.arange(len(places) - 1, dtype=np.uint64), np.diff(places))
    return table.edges[shard] + ((high << low) | joined(mapped(f"{table.folder}/keys-{shard}.npy"), np.arange(len(high))))


def find_in_shard(table: Table, shard: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in a shard, and which of them are there."""
    places, columns = mapped(f"{table.folder}/buckets-{shard}.npy"), mapped(f"{table.folder}/keys-{shard}.npy")
    if not places[-1]:
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    keys = keys - table.edges[shard]
    low = np.uint64(table.bits - (len(places) - 1).bit_length() + 1)
    bucket, keys = (keys >> low).astype(np.int64), keys & ((np.uint64(1) << low) - np.uint64(1))
    at, stop = places[bucket].astype(np.int64), places[bucket + 1].astype(np.int64)
    end, last = stop.copy(), int(places[-1]) - 1
    open_ = np.flatnonzero(at < stop)
    while len(open_):  # halve what is left of each key's bucket
        middle = (at[open_] + stop[open_]) >> 1
        less = joined(columns, middle) < keys[open_]
        at[open_[less]] = middle[less] + 1
        stop[open_[~less]] = middle[~less]
        open_ = open_[at[open_] < stop[open_]]
    inside = at < end
    at = np.minimum(at, last)
    return at, inside & (joined(columns, at) == keys)


def find(table: Table, keys: np.ndarray, *names: str) -> list[np.ndarray]:
    """Each key's number over all shards (-1 if absent), and what is stored of it under each name (0 if absent)."""
    order = np.argsort(keys)
    keys = keys[order]
    cuts = np.append(np.searchsorted(keys, table.edges), len(keys))
    found = [np.full(len(keys), -1), *(np.zeros(len(keys), np.int64) for _ in names)]
    for shard in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[shard], cuts[shard + 1])
        at, hit = find_in_shard(table, shard, keys[part])
        here, at = order[part][hit], at[hit]
        found[0][here] = at + table.starts[shard]
        for values, name in zip(found[1:], names):
            values[here] = values_at(f"{table.folder}/{name}-{shard}.npy", at)
    return found


def discounts(n: dict[int, int]) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more.

    ``n`` has the numbers of entries counted 1, 2, 3 and 4 times.  With too little text to estimate
    them, fixed ones are used.
    """
    if not all(n.get(i) for i in (1, 2, 3)):
        return (0.0, 0.5, 0.75, 0.9)
    y = n[1] / (n[1] + 2 * n[2])
    found = [i - (i + 1) * y * n.get(i + 1, 0) / n[i] for i in (1, 2, 3)]
    return (0.0, *(float(np.clip(d, 0.1, i - 0.05)) for i, d in enumerate(found, 1)))


def train(texts: DataFrame, shards: int = SHARDS) -> Model:
    """Count and store a model of ``texts`` (one column, text).

    A triple's key takes 64 bits, which the numbers of distinct words and pairs share; more of them are an error.
    Each pass over the texts deletes its shuffle files when it ends.
    """
    folder = local_path(work_dir(texts.sparkSession, "ngrams"))
    for part in ("words", "pairs", "triples", "stats"):
        os.makedirs(f"{folder}/{part}")
    raw = texts.select(F.col("text").cast("binary").alias("text"))
    with shuffles_dropped(texts.sparkSession):
        words, tokens = count_words(raw, f"{folder}/words", shards)
        distinct = int(words.starts[-1])
        if not tokens:
            return Model(folder, words, 0, 0)
        pairs = count_pairs(raw, f"{folder}/pairs", words, shards << (tokens // TOKENS_PER_DOUBLING).bit_length())
        triples, sums, before = count_triples(raw, folder, words, pairs)
    low = discounts(dict(enumerate(before.tolist())))
    freed = before[1] * low[1] + before[2] * low[2] + before[3:].sum() * low[3]
    contexts = int(pairs.starts[-1])
    top, high = (discounts(dict(enumerate(part.tolist(), 1))) for part in (sums[:4], sums[4:]))
    return Model(folder, words, tokens, distinct, pairs, triples, contexts, top, high, low, float(freed) / contexts / (distinct + 1))


def texts_in(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return token_chunks(text for batch in batches for text in batch["text"])


def numbered(folder: str, edges: np.ndarray, bits: int, counts: DataFrame) -> tuple[Table, int]:
    """Store the counts of keys by shard; returns the table and the sum of its counts."""

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard, rows in by_shard(batches):
            keys, n, _ = added_up(rows)
            write_table(folder, shard, keys, bits, n)
            yield pd.DataFrame({"shard": [shard], "entries": [len(keys)], "total": [n.sum()]})

    found = dealt(counts, len(edges)).mapInPandas(store, "shard int, entries long, total long").toPandas()  # a row per shard
    sizes = found.sort_values("shard")["entries"].to_numpy()
    return Table(folder, edges, bits, np.append(0, np.cumsum(sizes))), int(found["total"].sum())


def count_words(raw: DataFrame, folder: str, shards: int) -> tuple[Table, int]:
    edges, bits = even_edges(64, shards)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from counted(((keys, None) for keys, _ in texts_in(batches)), edges)

    return numbered(folder, edges, bits, raw.mapInPandas(count, COUNTS))


def word_bits(words: Table) -> int:
    """Bits of a word's number; the number after the last stands for the start of a text."""
    return int(words.starts[-1]).bit_length()


def pair_bits(words: Table, shards: int) -> int:
    return max(2 * word_bits(words), shards.bit_length() - 1)


def count_pairs(raw: DataFrame, folder: str, words: Table, shards: int) -> Table:
    width, whole = word_bits(words), pair_bits(words, shards)
    if whole > 64:
        raise ValueError("too many distinct words for 64-bit keys")
    edges, bits = even_edges(whole, shards)

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, None]]:
        for keys, lengths in texts_in(batches):
            unique, turn = np.unique(keys, return_inverse=True)
            yield mixed(pair_keys(find(words, unique)[0][turn], lengths, words.starts[-1], width), whole), None

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from counted(pairs(batches), edges)

    return numbered(folder, edges, bits, raw.mapInPandas(count, COUNTS))[0]


def count_triples(raw: DataFrame, folder: str, words: Table, pairs: Table) -> tuple[Table, np.ndarray, np.ndarray]:
    """Store the triples, sorted by their first pair and in its shard, and what follows from them for pairs and words.

    For each pair: how many words follow it once, twice and more often, and before how many different words it
    stands (``wider``; at the start of a text, how often).  For each word: see ``STATS``.  Returns the table, the numbers of
    triples and of pairs counted 1 to 4 times, and the number of words by distinct words before them, up to 5.
    """
    distinct, width, shards = int(words.starts[-1]), word_bits(words), len(pairs.edges)
    whole, block = pair_bits(words, shards), distinct // len(words.edges) + 1
    if int(pairs.starts[-1]).bit_length() + width > 64:
        raise ValueError("too many distinct words and pairs for 64-bit keys")
    firsts = pairs.starts[:-1].astype(np.uint64)
    bits = int(np.diff(pairs.starts).max()).bit_length() + width
    table = Table(f"{folder}/triples", firsts << np.uint64(width), bits, np.zeros(shards, np.int64))

    def triples(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for keys, lengths in texts_in(batches):
            unique, turn = np.unique(keys, return_inverse=True)
            own = find(words, unique)[0][turn]
            unique, turn = np.unique(pair_keys(own, lengths, distinct, width), return_inverse=True)
            place, here = find(pairs, mixed(unique, whole))[0][turn].astype(np.uint64), after_first(lengths)
            yield (place[here - 1] << np.uint64(width)) | own[here].astype(np.uint64), place[here]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from counted(triples(batches), table.edges)

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send each distinct triple's last pair on to that pair's shard."""
        sums = np.zeros(4, np.int64)

        def last_pairs() -> Iterator[tuple[np.ndarray, None]]:
            for shard, rows in by_shard(batches):
                keys, counts, last = added_up(rows)
                write_table(table.folder, shard, keys, bits, counts)
                pair = (keys >> np.uint64(width)).astype(np.int64)
                size = int(pairs.starts[shard + 1] - pairs.starts[shard])
                for name, n in (("ones", 1), ("twos", 2), ("more", 3)):
                    write_values(f"{pairs.folder}/{name}-{shard}.npy", np.bincount(pair[np.minimum(counts, 3) == n], minlength=size))
                sums[:] += np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
                yield last, None

        yield from counted(last_pairs(), firsts)
        yield pd.DataFrame({"shard": np.int32(0), "keys": None, "counts": None, "lower": None, "sums": [sums]})

    def store_wider(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Also send each word's statistics from this shard to the word's block."""
        for shard, rows in by_shard(batches):
            numbers, times, _ = added_up(rows)
            keys = mixed(stored_keys(pairs, shard), whole, UNMIX)
            first, second = keys >> np.uint64(width), keys & np.uint64(2**width - 1)
            wider = np.where(first == distinct, values_at(f"{pairs.folder}/counts-{shard}.npy", np.arange(len(keys))), 0)
            wider[numbers.astype(np.int64)] += times
            write_values(f"{pairs.folder}/wider-{shard}.npy", wider)
            own, turn = np.unique(np.concatenate([first, second]), return_inverse=True)
            first, second = turn[: len(keys)], turn[len(keys) :]
            stats = [np.bincount(first, wider, len(own))]
            stats += [np.bincount(first[np.minimum(wider, 3) == n], minlength=len(own)) for n in (1, 2, 3)]
            stats += [np.bincount(second, minlength=len(own))]
            blocks, starts, sizes = np.unique(own // np.uint64(block), return_index=True, return_counts=True)
            step = np.diff(own, prepend=np.uint64(0))
            step[starts] = own[starts] - blocks * np.uint64(block)
            columns = np.stack([step, *stats]).astype(np.uint64)
            sums = [*sum(rows["sums"].dropna(), np.zeros(4, np.int64)), *np.bincount(np.minimum(wider, 5), minlength=6)[1:5]]
            yield pd.DataFrame({
                "block": [0, *blocks.astype(np.int64)], "sums": [sums, *[None] * len(blocks)],
                "stats": [None, *(packed(columns[:, a:b].ravel()) for a, b in zip(starts, starts + sizes))],
            })

    def store_stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, rows in by_shard(batches, "block"):
            total = np.zeros((block, len(STATS)), dtype=np.int64)
            for blob in rows["stats"].dropna():
                step, *stats = unpacked(blob).reshape(len(STATS) + 1, -1).astype(np.int64)
                total[np.cumsum(step)] += np.stack(stats, axis=1)
            write_values(f"{folder}/stats/rows-{number}.npy", total.ravel())
            before = np.bincount(np.minimum(total[:, 4], 5), minlength=6)
            yield pd.DataFrame({"sums": [sum(rows["sums"].dropna(), np.zeros(8, np.int64))], "before": [before]})

    # Written, so that the triples' shuffle files can go before the next shuffle.
    last = staged(dealt(raw.mapInPandas(count, COUNTS), shards).mapInPandas(store, COUNTS), "last-pairs")
    sides = dealt(last, shards).mapInPandas(store_wider, "block long, stats binary, sums array<long>")
    blocks = sides.repartition("block").sortWithinPartitions("block")
    found = blocks.mapInPandas(store_stats, "sums array<long>, before array<long>").collect()  # a row per block
    return table, np.sum([r.sums for r in found], axis=0), np.sum([r.before for r in found], axis=0)


def word_stats(model: Model, numbers: np.ndarray) -> np.ndarray:
    """The stored statistics of each word number; zeros for -1."""
    block = model.distinct // len(model.words.edges) + 1
    out = np.zeros((len(numbers), len(STATS)))
    order = np.argsort(numbers)
    order = order[np.searchsorted(numbers[order], 0) :]
    blocks, starts = np.unique(numbers[order] // block, return_index=True)
    for number, here in zip(blocks, np.split(order, starts[1:])):
        at = (numbers[here] - number * block)[:, None] * len(STATS) + np.arange(len(STATS))
        out[here] = values_at(f"{model.folder}/stats/rows-{number}.npy", at.ravel()).reshape(at.shape)
    return out


def token_scores(model: Model, turn: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Each token's log10 probability; ``turn`` gives its word, and ``numbers`` are the words' stored numbers."""
    width, numbers = word_bits(model.words), np.append(numbers, model.distinct)  # the start of a text comes last
    total, *followers, before = word_stats(model, numbers).T
    mass = np.where(total > 0, np.array(model.high[1:]) @ followers / np.maximum(total, 1), 1.0)
    single = (before - np.array(model.low)[np.minimum(before, 3).astype(int)]) / model.contexts + model.unseen

    pairs, back = np.unique(pair_keys(turn, lengths, len(numbers) - 1, 32), return_inverse=True)
    first, second = (pairs >> np.uint64(32)).astype(int), (pairs & np.uint64(2**32 - 1)).astype(int)
    known = np.flatnonzero((numbers[first] >= 0) & (numbers[second] >= 0))
    keys = (numbers[first[known]].astype(np.uint64) << np.uint64(width)) | numbers[second[known]].astype(np.uint64)
    stored = np.zeros((6, len(pairs)), np.int64)
    stored[0] = -1
    stored[:, known] = find(model.pairs, mixed(keys, pair_bits(model.words, len(model.pairs.edges))), "counts", "wider", "ones", "twos", "more")
    places, seen, wider, *followers = stored
    double = (wider - np.array(model.high)[np.minimum(wider, 3)]) / np.maximum(total[first], 1) + mass[first] * single[second]
    score = np.log10(double)[back]

    here = after_first(lengths)
    here = here[places[back[here - 1]] >= 0]
    triples, example, again = np.unique(
        back[here - 1].astype(np.int64) * len(numbers) + turn[here], return_index=True, return_inverse=True
    )
    example = here[example]
    pair, word = back[example - 1], numbers[turn[example]]
    counts = np.zeros(len(triples), dtype=np.int64)
    known = np.flatnonzero(word >= 0)
    keys = (places[pair[known]].astype(np.uint64) << np.uint64(width)) | word[known].astype(np.uint64)
    counts[known] = find(model.triples, keys, "counts")[1]
    # Every pair but those that end a text is followed by one word each time.
    upper = counts - np.array(model.top)[np.minimum(counts, 3)]
    freed = np.array(model.top[1:]) @ np.stack(followers)[:, pair]
    score[here] = np.log10((upper + freed * double[back[example]]) / seen[pair])[again]
    return score


def scores(model: Model, keys: np.ndarray, lengths: np.ndarray) -> pd.DataFrame:
    """Tokens, known tokens, and the two log10 probabilities of each text."""
    unique, turn = np.unique(keys, return_inverse=True)
    numbers, counts = find(model.words, unique, "counts")
    base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
    score = token_scores(model, turn, lengths, numbers) if model.tokens else np.zeros(len(turn))
    starts = np.cumsum(lengths) - lengths
    return pd.DataFrame({
        "n_tokens": lengths,
        "n_known": np.add.reduceat((counts > 0)[turn].astype(np.int64), starts),
        "base_score": np.add.reduceat(base[turn], starts),
        "score": np.add.reduceat(score, starts),
    })


def text_scores(text: Column, model: Model) -> Column:
    """n_tokens, n_known, base_score and score of each text; null is an empty text, which has its end alone."""

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([scores(model, *chunk) for chunk in token_chunks(texts)], ignore_index=True)

    return of(text.cast("binary"))


def held_out(doc_id: Column) -> Column:
    """One document in ten is kept from training, by a checksum of its id; those without an id are too."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(True))


def scored_documents(docs: DataFrame) -> DataFrame:
    """Learn from nine tenths of ``docs`` (doc_id, text) and score them all.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words by themselves)
    and score (the model), both log10 probabilities of the whole text.
    """
    model = train(docs.filter(~held_out(F.col("doc_id"))).select("text"))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), text_scores(F.col("text"), model).alias("s"))
    return found.select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "s.base_score", "s.score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return scored_documents(table(spark, folder, "documents"))
