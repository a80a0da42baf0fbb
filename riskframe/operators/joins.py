"""Joins of the transaction log to the user table that stay balanced under skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each user's log rows are dealt over this many join keys.
SALTS = 16


def attach_user_attributes(tx: DataFrame, users: DataFrame, key: str = "id_user", salts: int = SALTS) -> DataFrame:
    """Left-join user columns onto every transaction; orphan rows keep nulls.

    A single account can hold a large share of the log, so the join key is (user, salt)
    with the salt taken from ``tx_id``, and each user row is repeated once per salt.
    As no later step can rely on this partitioning, adaptive execution is free to split
    a large (user, salt) further.
    """
    rows = tx.withColumn("_salt", F.pmod(F.xxhash64("tx_id"), F.lit(salts)).cast("int"))
    copies = users.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.join(copies, [key, "_salt"], "left").drop("_salt")
