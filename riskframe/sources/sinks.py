"""Writers for predictions, importance tables, review files and case batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.operators.ranks import ranked

CASE_BATCH_SIZE = 80


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated with a header row; quotes as needed.

    A sorted ``df`` gives part files whose name order is the row order; a small one gives a single part.
    """
    df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """The submission file: ``id_user,is_fraud``, one row per scored user."""
    write_csv(predictions.select("id_user", F.col("is_fraud").cast("int")), path)


def write_importance(importance: DataFrame, path: str) -> None:
    """``feature,gain_importance`` sorted by gain, highest first."""
    write_csv(importance.select("feature", "gain_importance").orderBy(F.desc("gain_importance"), "feature"), path)


def write_review(review: DataFrame, path: str) -> None:
    """The false-positive review, already ordered, for investigators to read part by part."""
    write_csv(review, path)


def _case_value(c: str, t: str):
    col = F.col(c)
    bad = col.isNull() | (col == -1)
    if t in ("double", "float"):
        bad = bad | F.isnan(col)
    return F.when(bad, F.lit(None)).otherwise(col).alias(c)


def case_json(flagged: DataFrame, fields=schemas.CASE_FIELDS) -> DataFrame:
    """(id_user, case_json): compact JSON with id_user as text first, then the case fields.

    Null, NaN and -1 fields are left out (``to_json`` drops nulls); counts
    stay integers and non-ASCII text is written as it is.
    """
    types = dict((f.name, f.dataType.typeName()) for f in flagged.schema)
    body = F.struct(
        F.col("id_user").cast("string").alias("id_user"),
        *[_case_value(c, types[c]) for c in fields],
    )
    return flagged.select("id_user", F.to_json(body).alias("case_json"))


def assign_batches(flagged: DataFrame, size: int = CASE_BATCH_SIZE) -> DataFrame:
    """``file_num`` = (rank by id_user - 1) div size + 1."""
    return ranked(flagged, [F.col("id_user")]).withColumn("file_num", (F.floor((F.col("rank") - 1) / size) + 1).cast("int")).drop("rank")


def case_batches(flagged: DataFrame, size: int = CASE_BATCH_SIZE) -> DataFrame:
    """(file_num, id_user, case_json) for every flagged user."""
    cases = case_json(flagged)
    return assign_batches(cases, size).select("file_num", "id_user", "case_json")


def write_case_batches(batches: DataFrame, path: str) -> None:
    """One JSON-lines file per ``file_num`` (folder ``file_num=N``), lines sorted by id_user."""
    (
        batches.repartition("file_num")
        .sortWithinPartitions("file_num", "id_user")
        .select("file_num", "case_json")
        .write.mode("errorifexists")
        .partitionBy("file_num")
        .text(path)
    )
