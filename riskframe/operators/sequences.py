"""Event order within a user: positions and previous event times.

The order is time ascending with untimed rows last, then ``tx_id``.  Rows
are numbered without sorting any user's whole history in one task: they are
numbered inside the blocks of :func:`~riskframe.operators.features.event_blocks`
and shifted by the row count of the user's earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import cleaning as C
from riskframe.operators.features import DAY, UNTIMED_BLOCK, event_blocks
from riskframe.operators.joins import attach_user_attributes


def number_events(tx: DataFrame, block_seconds: int = DAY, untimed_block: int = UNTIMED_BLOCK) -> DataFrame:
    """Add ``position`` (from 1 within each user) and ``prev_timestamp_tr``.

    ``tx`` needs ``id_user`` (not null), ``tx_id`` and ``timestamp_tr``.
    """
    keys = ["id_user", "_untimed", "_block"]
    inside = Window.partitionBy(*keys).orderBy("timestamp_tr", "tx_id")
    rows = event_blocks(tx, block_seconds, untimed_block)
    across = Window.partitionBy("id_user").orderBy("_untimed", "_block")
    blocks = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max("timestamp_tr").alias("_last")).select(
        *keys,
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last").over(across).alias("_previous"),
    )
    rows = rows.withColumns({"_place": F.row_number().over(inside), "_lag": F.lag("timestamp_tr").over(inside)})
    return rows.join(blocks, keys).withColumns(
        {
            "position": (F.col("_before") + F.col("_place")).cast("int"),
            "prev_timestamp_tr": F.when(F.col("_place") > 1, F.col("_lag")).otherwise(F.col("_previous")),
        }
    ).drop("_untimed", "_block", "_place", "_lag", "_before", "_previous")


def transaction_timeline(tx: DataFrame) -> DataFrame:
    """Every transaction of every user in order, with the previous time and the gap in minutes."""
    rows = tx.filter(F.col("id_user").isNotNull()).select("id_user", "tx_id", "timestamp_tr")
    rows = number_events(rows)
    return rows.select(
        "id_user",
        F.col("position").alias("tx_order"),
        "tx_id",
        "timestamp_tr",
        "prev_timestamp_tr",
        (C.seconds_between(F.col("timestamp_tr"), F.col("prev_timestamp_tr")) / F.lit(60.0)).alias(
            "minutes_since_prev_tx"
        ),
    )


def enrich_transactions(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Cleaned transactions with order, gap, registration age and country-match flags.

    ``tx`` is cleaned with non-null users, ``users`` cleaned.  The user columns
    arrive through the salted join.
    """
    rows = number_events(tx)
    profile = users.select("id_user", "timestamp_reg", "reg_country")
    rows = attach_user_attributes(rows, profile)
    return rows.select(
        "tx_id",
        "id_user",
        "timestamp_tr",
        F.col("position").alias("transactions_order"),
        C.seconds_between(F.col("timestamp_tr"), F.col("prev_timestamp_tr")).alias(
            "from_last_transaction_seconds"
        ),
        C.seconds_between(F.col("timestamp_tr"), F.col("timestamp_reg")).alias("seconds_from_registration"),
        C.flag(F.col("reg_country") == F.col("card_country")).alias("reg_vs_card_country_match"),
        C.flag(F.col("reg_country") == F.col("payment_country")).alias("reg_vs_payment_country_match"),
        C.flag(F.col("card_country") == F.col("payment_country")).alias("card_vs_payment_country_match"),
        "is_success",
        "is_fail",
        "is_fraud_error",
    )
