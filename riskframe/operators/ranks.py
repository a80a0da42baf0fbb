"""Row numbers in a total order, worked out by many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import stored


def in_ranges(df: DataFrame, order: list[Column], group: str | None = None) -> DataFrame:
    """``df`` with ``_group`` and ``_range``: later ranges of a group hold later rows.

    Spark cuts the rows over all of ``order``, so a tie in its first column spreads over tasks like any
    other rows.  The result is stored, as ranges drawn anew after the loss of an executor could end elsewhere.
    """
    rows = df.withColumn("_group", F.lit(0) if group is None else F.col(group)).repartitionByRange("_group", *order)
    return stored(rows.withColumn("_range", F.spark_partition_id()), "ranges")


def ranked(df: DataFrame, order: list[Column], group: str | None = None) -> DataFrame:
    """``df`` with ``rank``: each row's place in ``order``, from 1, within its ``group`` if one is named.

    Rows are numbered inside their range and moved up by the sizes of the earlier ranges, a table of one
    row per range and group.
    """
    rows = in_ranges(df, order, group)
    place = F.row_number().over(Window.partitionBy("_group", "_range").orderBy(*order))
    earlier = Window.partitionBy("_g").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(F.col("_group").alias("_g"), F.col("_range").alias("_r")).agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_g", "_r", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    same = F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_r"))
    return rows.withColumn("_place", place).join(starts, same).select(*df.columns, (F.col("_start") + F.col("_place")).alias("rank"))
