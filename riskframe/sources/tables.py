"""Readers for the transaction log and the user table.

Parquet is the primary format.  CSV files with a header row (the format the
log is exported in) are read as text, bound by column name, and typed with
the rules of the upload loader, with more spellings of a missing value; ids may be written as
123.0.  Quoted fields may hold line breaks, and a large file is still read by many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.functions import parsing
from riskframe.sources.records import csv_fields


def table_path(base: str, name: str) -> str:
    """``<base>/<name>.parquet``: where a named table lives under a data folder."""
    return os.path.join(base, f"{name}.parquet")


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The transaction log (payment_tx) from parquet, typed as declared."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schemas.TRANSACTIONS if f.name in df.columns])


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The user table (app_users) from parquet, typed as declared."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schemas.USERS if f.name in df.columns])


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(data_dir, "payment_tx"))


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_users(spark, table_path(data_dir, "app_users"))


def _read_csv_typed(spark: SparkSession, path: str, schema) -> DataFrame:
    raw = csv_fields(spark, path, schema.names)
    out = []
    for f in schema:
        c = parsing.null_token(F.col(f.name), parsing.EXPORT_NA_TOKENS)
        if f.dataType.typeName() == "timestamp":
            c = parsing.parse_utc_timestamp(c)
        elif f.dataType.typeName() in ("long", "integer"):
            c = parsing.parse_integer(F.regexp_replace(c, r"\.0+\s*$", "")).cast(f.dataType)
        elif f.dataType.typeName() == "double":
            c = parsing.parse_decimal(c)
        out.append(c.alias(f.name))
    return raw.select(*out)


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """A transaction CSV export with a header row; absent columns are null."""
    return _read_csv_typed(spark, path, schemas.TRANSACTIONS)


def read_users_csv(spark: SparkSession, path: str) -> DataFrame:
    """A user CSV export with a header row; absent columns are null."""
    return _read_csv_typed(spark, path, schemas.USERS)
