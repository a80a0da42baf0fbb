"""Records of comma-separated files of any size, whose quoted fields may span lines.

Spark reads a large file in byte ranges, and whether a line break ends a record depends on all text before it.
It does if the number of quotes before it is even.  So each range counts its quotes, and a running sum over the ranges
tells how each of them begins.  Every range then joins the lines of its own records where it reads them.  Only the
first record of a range and its unfinished last one are shuffled, to be joined with those of the ranges beside it.
Where a file is cut does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.sources.uploads import parse_fields

#: ``edge`` is 0 for a record that lies inside its range, 1 for the range's first piece and 2 for its unfinished last one.
_PIECES = "part long, edge int, begins boolean, text string"


def _joined(lines: pa.Array, ends: np.ndarray) -> pa.Array:
    """The lines up to each of ``ends``, joined by line breaks."""
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each range, from its lines in order; ``open`` tells that a range begins inside quotes."""
    part, begins, inside, edge, held = None, True, False, 1, []

    def piece(texts: pa.Array, edge: int, begins: bool) -> pa.RecordBatch:
        n = len(texts)
        columns = [pa.array(np.full(n, part)), pa.array(np.full(n, edge, np.int32)), pa.array(np.full(n, begins)), texts.cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["part", "edge", "begins", "text"])

    def whole(lines: list[pa.Array]) -> pa.Array:
        lines = pa.concat_arrays(lines)
        return _joined(lines, np.array([len(lines)]))

    for batch in batches:
        parts = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if parts[a] != part:
                if held:
                    yield piece(whole(held), edge, begins)
                part, inside, edge, held = parts[a], batch.column("open")[a].as_py(), 1, []
                begins = not inside
            lines = batch.column("value").slice(a, b - a)
            odd = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside) % 2 == 1
            inside = bool(odd[-1])
            ends = np.flatnonzero(~odd) + 1
            if len(ends):
                yield piece(whole([*held, lines.slice(0, ends[0])]), 1 if edge == 1 else 0, begins)
                if len(ends) > 1:
                    yield piece(_joined(lines.slice(ends[0], ends[-1] - ends[0]), ends[1:] - ends[0]), 0, True)
                begins, edge, held = True, 2, []
                lines = lines.slice(ends[-1])
            if len(lines):
                held.append(lines)
    if held:
        yield piece(whole(held), edge, begins)


def csv_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(file, header) and (file, record): the text of each file's first record and of all others, line breaks included.

    A quote that is never closed makes the rest of its file one record.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so numbering them all in one task is cheap.
    ranges = lines.groupBy("file", "range").agg(F.sum(quotes).alias("total")).select(
        "file", "range", (F.coalesce(F.sum("total").over(earlier), F.lit(0)) % 2 == 1).alias("open"),
        F.row_number().over(Window.orderBy("file", "range")).cast("long").alias("part"))
    # A broadcast leaves the lines where and in the order they are read.
    pieces = lines.join(F.broadcast(ranges), ["file", "range"]).select("part", "open", "value").mapInArrow(_pieces, _PIECES)
    files = F.broadcast(ranges.select("part", "file"))

    so_far = Window.partitionBy("file").orderBy("part", "edge")
    edges = pieces.filter("edge > 0").join(files, "part").withColumn("record", F.count_if(F.col("begins")).over(so_far))
    texts = F.array_sort(F.collect_list(F.struct("part", "edge", "text")))
    edges = edges.groupBy("file", "record").agg(F.array_join(F.transform(texts, lambda p: p["text"]), "\n").alias("text"))
    inner = pieces.filter("edge = 0").join(files, "part").select("file", F.col("text").alias("record"))
    others = edges.filter("record > 1").select("file", F.col("text").alias("record"))
    return edges.filter("record = 1").select("file", F.col("text").alias("header")), inner.unionByName(others)


def csv_fields(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The text of the named columns, found by each file's own header; absent columns and fields are null.

    Blank records are skipped, as are those with broken quoting.
    """
    headers, records = csv_records(spark, path)
    headers = headers.select("file", F.transform(parse_fields(F.col("header")), lambda name: F.trim(name)).alias("header"))
    rows = records.filter(~F.col("record").rlike(r"^\s*$")).join(F.broadcast(headers), "file")
    rows = rows.withColumn("fields", parse_fields(F.col("record")))
    return rows.select(*[F.get("fields", F.array_position("header", name).cast("int") - 1).alias(name) for name in names])
