"""Batch loading of raw CSV uploads into typed tables, each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import ensure_utc, work_dir
from riskframe.sources import uploads as U
from riskframe.sources.tables import load_users, table_path


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "csv_uploads"))


def ingest(spark: SparkSession, uploads: DataFrame, feed: str, target: str) -> DataFrame:
    """Load new files of ``feed`` into ``target`` and return all committed typed rows."""
    ensure_utc(spark)
    U.load_new_files(uploads, feed, target)
    return U.committed_table(spark, target, "rows", U.typed_schema(feed))


def ingest_transaction_uploads(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed transaction rows from the CSV uploads; malformed lines go to quarantine."""
    target = target or work_dir(spark, "transaction_uploads")
    return ingest(spark, read_uploads(spark, data_dir), "transactions", target)


def ingest_user_uploads(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed user rows from the CSV uploads, also upserted into a copy of the user table."""
    target = target or work_dir(spark, "user_uploads")
    rows = ingest(spark, read_uploads(spark, data_dir), "users", target)
    merged = U.upsert_users(load_users(spark, data_dir), rows)
    merged.write.mode("overwrite").parquet(f"{target}/user_table")
    return rows
