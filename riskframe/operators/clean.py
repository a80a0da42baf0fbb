"""Row-level cleaning of the transaction log and the user table.

These are pure projections: one output row per input row, no shuffle, so they
fuse with the scan and with whatever consumes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.functions import cleaning as C


def ensure_columns(df: DataFrame, cols: list[str], fill: str = C.MISSING) -> DataFrame:
    """Add each absent optional text column as a constant."""
    absent = {c: F.lit(fill) for c in cols if c not in df.columns}
    return df.withColumns(absent) if absent else df


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Normalise text, coerce amounts, normalise holders, group decline texts, flag outcomes.

    One row per input row, exact repeats kept.  Text columns: null becomes
    'missing', otherwise stripped and lower-cased.  ``amount``: null or NaN
    becomes 0.0 (an absent column counts as 0.0 everywhere).
    """
    tx = ensure_columns(tx, schemas.TX_TEXT_COLUMNS)
    if "amount" not in tx.columns:
        tx = tx.withColumn("amount", F.lit(0.0))
    text = {c: C.normalize_text(F.col(c)) for c in schemas.TX_TEXT_COLUMNS}
    tx = tx.withColumns(text)
    tx = tx.withColumns(
        {
            "amount": C.coerce_amount(F.col("amount")),
            "card_holder_norm": C.normalize_holder(F.col("card_holder")),
            "error_group": C.classify_error(F.col("error_group")),
        }
    )
    tx = tx.withColumns(
        {
            "is_success": C.flag(F.col("status") == "success"),
            "is_fail": C.flag(F.col("status") == "fail"),
            "is_fraud_error": C.flag(F.col("error_group") == "fraud"),
        }
    )
    return tx.select(
        "tx_id",
        "id_user",
        "timestamp_tr",
        "amount",
        "status",
        "error_group",
        "card_mask_hash",
        "card_holder",
        "card_holder_norm",
        "transaction_type",
        "card_country",
        "payment_country",
        "is_success",
        "is_fail",
        "is_fraud_error",
    )


def clean_users(users: DataFrame) -> DataFrame:
    """Normalise profile text; derive the e-mail domain and the organic-traffic flag."""
    users = ensure_columns(users, schemas.USER_TEXT_COLUMNS)
    if "is_fraud" not in users.columns:
        users = users.withColumn("is_fraud", F.lit(None).cast("int"))
    users = users.withColumns({c: C.normalize_text(F.col(c)) for c in schemas.USER_TEXT_COLUMNS})
    users = users.withColumns(
        {
            "email_domain": C.email_domain(F.col("email")),
            "is_organic": F.col("traffic_type") == "organic",
        }
    )
    return users.select(
        "id_user",
        "timestamp_reg",
        "traffic_type",
        "gender",
        "reg_country",
        "email",
        "email_domain",
        "is_organic",
        F.col("is_fraud").cast("int").alias("is_fraud"),
    )


def dedupe_transactions(tx: DataFrame) -> DataFrame:
    """One row per tx_id: redelivered copies repeat their row exactly, so any copy will do.

    ``dropDuplicates`` on the key aggregates partially on the map side, so a
    key delivered many times never reaches the reducer more than once per
    map partition.
    """
    return tx.dropDuplicates(["tx_id"])
