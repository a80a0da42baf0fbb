"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import work_dir

#: Largest group that one comparison takes on one side; larger groups are split into blocks of this size.
BLOCK_ROWS = 512


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: one computation for several readers, and no lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_blocks(rows: DataFrame, group: list[str], member: Column, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal the rows of each group into cells in which every two rows of the group meet at least once.

    A small group is one cell.  A group above ``block_rows`` is split into blocks by a
    hash of ``member``, and each row goes to the cells of its block with every other, so no
    task holds a large group.  Adds ``low`` and ``high`` (the cell's two blocks) and
    ``block`` (the row's own); the result is partitioned and sorted by cell.
    """
    large = rows.groupBy(*group).count().filter(F.col("count") > block_rows)
    large = large.select(*group, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    dealt = rows.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    cell = [*group, "low", "high"]
    return dealt.drop("blocks", "other").repartition(*cell).sortWithinPartitions(*cell, "block")


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup sorted batches so that none ends inside a group; with each, the row numbers at which groups start."""
    rest = None
    for batch in batches:
        frame = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        starts = group_starts(frame, keys)
        rest = frame.iloc[starts[-1] :].reset_index(drop=True) if len(frame) else None
        if len(starts) > 1:
            yield frame.iloc[: starts[-1]], starts[:-1]
    if rest is not None and len(rest):
        yield rest, np.zeros(1, dtype=np.int64)


def group_starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    if not len(frame):
        return np.zeros(0, dtype=np.int64)
    new = np.ones(len(frame), dtype=bool)
    new[1:] = False
    for k in keys:
        v = frame[k].to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest position reachable over the links ``a[i] - b[i]``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (a, b, label[a], label[b]):
            np.minimum.at(new, ends, low)
        while (jumped := new[new]).tobytes() != new.tobytes():
            new = jumped
        if (new == label).all():
            break
        label = new
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label
