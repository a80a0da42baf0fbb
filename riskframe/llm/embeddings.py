"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (three rounds of random signs and a fast Hadamard
transform) and hashed to the nearest corner of the cross-polytope, that is, to its largest
coordinate and its sign.  Two such hashes name a bucket of one table.  Each vector goes to its ``probes`` nearest buckets
of every table, so that neighbours just across a border still meet.  Vectors that meet are
compared exactly; equal vectors are one entry, and large buckets are split into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import in_blocks, smallest_reachable, staged, table, whole_groups
from riskframe.operators.graph import connected_components

LEAST_COSINE = 0.93
TABLES = 8
PROBES = 4
SEED = 17


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the length is a power of two."""
    n, size = rows.shape
    step = 1
    while step < size:
        pairs = rows.reshape(n, size // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        step *= 2
    return rows / np.sqrt(size)


def bucket_codes(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, seed: int = SEED) -> np.ndarray:
    """The ``probes`` nearest buckets of each unit vector in each table, as ``tables * probes`` integers."""
    n, size = vectors.shape
    padded = np.zeros((n, 1 << max(2, (size - 1).bit_length())))
    padded[:, :size] = vectors
    rng = np.random.default_rng(seed)
    codes = []
    for number in range(tables):
        corners, losses = [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], padded.shape[1]))
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
            height = np.take_along_axis(turned, near, axis=1)
            corners.append(near * 2 + (height < 0))
            losses.append((np.abs(height[:, :1]) - np.abs(height)) ** 2)
        both = (corners[0][:, :, None] * (2 * padded.shape[1]) + corners[1][:, None, :]).reshape(n, -1)
        order = np.argsort((losses[0][:, :, None] + losses[1][:, None, :]).reshape(n, -1), axis=1, kind="stable")
        codes.append(np.take_along_axis(both, order[:, :probes], axis=1) * tables + number)
    return np.concatenate(codes, axis=1)


def close_pairs(vectors: np.ndarray, codes: np.ndarray, code: int, middle: int, least: float) -> tuple[np.ndarray, ...]:
    """Pairs of one cell with a cosine of ``least`` or more that meet in no earlier bucket.

    With ``middle`` rows in the first of two blocks, only pairs across them count.
    """
    a, b = (vectors[:middle], vectors[middle:]) if middle else (vectors, vectors)
    i, j = np.nonzero(a @ b.T >= least)
    j = j + middle
    i, j = i[i < j], j[i < j]
    first = np.ones(len(i), dtype=bool)
    for start in range(0, len(i), 50_000):
        part = slice(start, start + 50_000)
        shared = codes[i[part], :, None] == codes[j[part], None, :]
        first[part] = np.where(shared.any(axis=2), codes[i[part]], np.iinfo(np.int64).max).min(axis=1) == code
    return i[first], j[first]


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links of equal labels and high cosine over ``vectors`` (vec_id, embedding, label).

    Returns one row per vector: vec_id, n_links, component_id (the smallest vec_id reachable) and kept.
    Vectors without a label, and those that are null, empty, zero or hold null or non-finite
    components, link with nothing.  A repeated row links with its copies.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0), F.lit(False)
    )
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), value.alias("vector"), sound.alias("sound"))
    rows = rows.withColumns({"k1": F.xxhash64("label", "vector"), "k2": F.xxhash64(F.lit(SEED), "vector", "label")})
    distinct = rows.filter("sound").groupBy("k1", "k2", "label", "vector").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    distinct = staged(distinct.withColumn("entry", F.xxhash64("k1", "k2")), "vectors")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):  # lengths may differ
                unit = np.stack(same["vector"].to_numpy())
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                yield pd.DataFrame({
                    "entry": same["entry"], "label": same["label"], "copies": same["copies"],
                    "unit": list(unit), "codes": list(bucket_codes(unit)),
                })

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in whole_groups(batches, ["label", "size", "code", "low", "high"]):
            out = []
            for start, end in zip(starts, [*starts[1:], len(frame)]):
                cell = frame.iloc[start:end]
                blocks = cell["block"].to_numpy()
                across = cell["low"].iat[0] != cell["high"].iat[0]
                middle = int(np.searchsorted(blocks, blocks[0], side="right")) if across else 0
                if end - start < 2 or middle == end - start:
                    continue
                unit, codes = np.stack(cell["unit"].to_numpy()), np.stack(cell["codes"].to_numpy())
                i, j = close_pairs(unit, codes, cell["code"].iat[0], middle, least_cosine)
                copies, entry = cell["copies"].to_numpy(), cell["entry"].to_numpy()
                links = np.bincount(i, copies[j], len(cell)) + np.bincount(j, copies[i], len(cell))
                root = smallest_reachable(len(cell), i, j)
                met = np.flatnonzero(links)
                out.append(pd.DataFrame({"a": entry[met], "b": entry[root[met]], "links": links[met].astype(np.int64)}))
            if out:
                yield pd.concat(out)

    coded = distinct.select("entry", "label", "copies", "vector").mapInPandas(
        hashed, "entry long, label string, copies long, unit array<double>, codes array<long>"
    )
    placed = coded.select("*", F.size("unit").alias("size"), F.explode("codes").alias("code"))
    found = staged(
        in_blocks(placed, ["label", "size", "code"], F.col("entry")).mapInPandas(compared, "a long, b long, links long"),
        "vector-links",
    )
    groups = connected_components(found.filter("a <> b").select("a", "b"))
    links = found.groupBy(F.col("a").alias("entry")).agg(F.sum("links").alias("links"))
    named = distinct.select("k1", "k2", "first", "copies", "entry").join(links, "entry", "left")
    named = named.join(groups, F.col("entry") == F.col("id"), "left").withColumn("group", F.coalesce("component", "entry"))
    lowest = named.groupBy("group").agg(F.min("first").alias("lowest"))
    named = named.join(lowest, "group").select(
        "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "lowest"
    )
    sound_rows = rows.filter("sound").select("vec_id", "k1", "k2").join(named, ["k1", "k2"])
    alone = rows.filter("NOT sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("lowest"))
    return sound_rows.select("vec_id", "n_links", "lowest").union(alone).select(
        "vec_id", "n_links", F.col("lowest").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("lowest"), F.lit(False)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all embeddings with the same label."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
