"""Row-level jobs: cleaned tables, deduplicated log, enriched log, timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import clean, sequences
from riskframe.operators import features as FE
from riskframe.session import ensure_utc, work_dir
from riskframe.sources.tables import load_transactions, load_users


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row cleaned: normalised text and holder, coerced amount, error group, outcome flags."""
    ensure_utc(spark)
    return clean.clean_transactions(load_transactions(spark, data_dir))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table with normalised profile text, e-mail domain and organic flag."""
    ensure_utc(spark)
    return clean.clean_users(load_users(spark, data_dir))


def write_deduplicated(tx: DataFrame, path: str) -> DataFrame:
    """Write the log with one row per tx_id as a parquet table and read it back."""
    clean.dedupe_transactions(tx).write.mode("errorifexists").parquet(path)
    return tx.sparkSession.read.parquet(path)


def dedupe_transactions(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The log with redelivered copies collapsed, written as a table."""
    ensure_utc(spark)
    path = output_path or work_dir(spark, "payment_tx_dedup")
    return write_deduplicated(load_transactions(spark, data_dir), path)


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions with order, gap, registration age and country-match flags."""
    ensure_utc(spark)
    tx = FE.prepare_transactions(load_transactions(spark, data_dir))
    users = FE.prepare_users(load_users(spark, data_dir))
    return sequences.enrich_transactions(tx, users)


def transaction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's transactions in order with the previous time and minutes since it."""
    ensure_utc(spark)
    return sequences.transaction_timeline(load_transactions(spark, data_dir))
