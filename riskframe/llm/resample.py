"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs, one of the target text (labelled
good documents) and one of the whole raw corpus, give each document the log ratio of
its probabilities.  Adding Gumbel noise to that weight and keeping the ``k`` largest sums
draws ``k`` documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import staged, table

#: Hash buckets shared by words and word pairs.
BUCKETS = 10_000
#: At most so many labelled documents, chosen by hash, describe the target text.
MAX_TARGET_DOCS = 50_000
SEED = 11
#: Labels of the target text.
TARGET = "quality = 1 AND coalesce(toxic, 0) = 0"
#: Fixed-point steps per unit of priority, so that the cut is exact.
STEPS = 1 << 20
#: Words hashed at once, which bounds memory on very long texts.
CHUNK = 1_000_000


def hashed_ngrams(text: bytes | None, buckets: int = BUCKETS) -> np.ndarray:
    """Counts of the text's words and neighbouring pairs per hash bucket."""
    words = (text or b"").split()
    counts = np.zeros(buckets, dtype=np.int64)
    for i in range(0, len(words), CHUNK):
        part = words[i : i + CHUNK + 1]
        one = np.fromiter(map(zlib.crc32, part), np.uint64, len(part))
        two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(40)
        grams = np.concatenate([one[:CHUNK], two]) % np.uint64(buckets)
        counts += np.bincount(grams.astype(np.int64), minlength=buckets)
    return counts


def log_ratios(docs: DataFrame, target_ids: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, the log of its probability in the target documents over that in all of ``docs``.

    ``target_ids`` (doc_id) is bounded by its caller and is broadcast.  Without target
    documents every ratio is 0.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, buckets), dtype=np.int64)
        for batch in batches:
            for text, good in zip(batch["text"], batch["good"]):
                grams = hashed_ngrams(text, buckets)
                totals[0] += grams
                if good:
                    totals[1] += grams
        yield pd.DataFrame({"bucket": np.arange(buckets), "raw": totals[0], "target": totals[1]})

    good = F.broadcast(target_ids.select("doc_id").dropna().distinct().withColumn("hit", F.lit(True)))
    marked = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(good, "doc_id", "left")
    rows = (
        marked.select("text", F.col("hit").isNotNull().alias("good"))
        .mapInPandas(count, "bucket int, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
        .sort_values("bucket")
    )
    if not rows["target"].sum():
        return np.zeros(buckets)
    raw, target = (rows[c].to_numpy() + 1.0 for c in ("raw", "target"))
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> int | None:
    """The ``k``-th largest value of an integer column, by narrowing histograms of at most ``bins`` rows."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return None
    while low < high:
        width = (high - low) // bins + 1
        place = F.expr(f"(`{column}` - {low}L) div {width}L").alias("place")
        counts = df.filter(F.col(column).between(low, high)).groupBy(place).count().collect()
        for place, n in sorted(counts, reverse=True):
            if k <= n:
                break
            k -= n
        low, high = low + place * width, min(high, low + (place + 1) * width - 1)
    return low


def sampled(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = SEED) -> DataFrame:
    """The documents drawn from ``docs`` (doc_id, text): doc_id, log_weight, priority.

    ``labels`` has doc_id, quality and toxic (0 or 1); good, non-toxic documents are the target.
    ``share`` of all rows is drawn, by default the share of target documents among the
    labelled ones, or everything if none is labelled.  Null and empty texts weigh 0.  Rows that
    tie at the cut, such as repeated rows, all stay.
    """
    target = labels.filter(TARGET).select("doc_id").distinct()
    target = target.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(MAX_TARGET_DOCS)
    ratios = log_ratios(docs, target)

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        return pd.Series([float(hashed_ngrams(t, len(ratios)) @ ratios) for t in texts], dtype="float64")

    uniform = (F.xxhash64(F.lit(seed), "doc_id") / F.lit(2.0**64) + 0.5) * (1 - 2.0**-40) + 2.0**-41
    scored = docs.select("doc_id", weight(F.col("text").cast("binary")).alias("log_weight")).withColumn(
        "step", F.round((F.col("log_weight") - F.log(-F.log(uniform))) * STEPS).cast("long")
    )
    scored = staged(scored, "importance")
    if share is None:
        share = labels.agg(F.avg(F.expr(TARGET).cast("int"))).first()[0]
    rows = scored.count()
    cut = kth_largest(scored, "step", max(1, round(rows * (1.0 if share is None else share))))
    return scored.filter(F.col("step") >= F.lit(cut)).select(
        "doc_id", "log_weight", (F.col("step") / STEPS).alias("priority")
    )


def drawn_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the sampler draws, with all their columns; rows without an id are not drawn."""
    return docs.join(sampled(docs, labels).select("doc_id").dropna().distinct(), "doc_id", "left_semi").select(
        *docs.columns
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn from the whole corpus to resemble those labelled as good."""
    return sampled(table(spark, folder, "documents"), table(spark, folder, "labels"))
