"""Data-quality and risk reports over the log and the user table.

Each report is one or two grouped aggregates.  Distinct counts over a key
that may be hot (a card shared by many users, a common holder name) are
computed as a group-by on (key, value) followed by a count, so each hot key
is pre-aggregated on the map side instead of collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions import cleaning as C


def _rate(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def orphan_transactions(tx_raw: DataFrame, users_raw: DataFrame) -> DataFrame:
    """User ids in the log without a user row, with row count and time range."""
    rows = tx_raw.filter(F.col("id_user").isNotNull()).select("id_user", "timestamp_tr")
    per_user = rows.groupBy("id_user").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.min("timestamp_tr").alias("first_ts"),
        F.max("timestamp_tr").alias("last_ts"),
    )
    return per_user.join(users_raw.select("id_user"), "id_user", "left_anti")


def normalized_holders(tx_raw: DataFrame) -> DataFrame:
    """Each raw holder spelling (null as its own row), its normalised form and frequency."""
    counts = tx_raw.groupBy("card_holder").agg(F.count(F.lit(1)).alias("n_tx"))
    norm = C.normalize_holder(C.normalize_text(F.col("card_holder")))
    return counts.select("card_holder", norm.alias("card_holder_norm"), "n_tx")


def error_group_breakdown(tx_clean_all: DataFrame) -> DataFrame:
    """Rows, failures and users per error group, with its share of all rows."""
    per_user = tx_clean_all.groupBy("error_group", "id_user").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_fail").alias("f")
    )
    groups = per_user.groupBy("error_group").agg(
        F.sum("n").cast("long").alias("n_tx"),
        F.sum("f").cast("long").alias("n_fail"),
        F.count("id_user").alias("n_users"),
    )
    total = tx_clean_all.select(F.count(F.lit(1)).alias("n"))
    return groups.withColumn("share", F.col("n_tx") / total.scalar())


def label_rates(users_clean: DataFrame, by: str) -> DataFrame:
    """Users, labelled users, fraud users and fraud rate per value of ``by``."""
    return users_clean.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count("is_fraud").alias("n_labelled"),
        F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
    ).withColumn("fraud_rate", _rate(F.col("n_fraud"), F.col("n_labelled")))


def validate_inputs(tx_raw: DataFrame, users_raw: DataFrame) -> DataFrame:
    """One count per data-quality check over the log and the user table."""
    status = C.normalize_text(F.col("status"))
    row_checks = tx_raw.agg(
        F.count_if(F.col("id_user").isNull()).alias("tx_null_user"),
        F.count_if(F.col("timestamp_tr").isNull()).alias("tx_null_time"),
        F.count_if(F.col("amount").isNull() | F.isnan(F.col("amount"))).alias("tx_bad_amount"),
        F.count_if(~status.isin("success", "fail")).alias("tx_other_status"),
    )
    repeated = (
        tx_raw.groupBy("tx_id").count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("tx_repeated"))
    )
    user_ids = users_raw.select("id_user")
    orphan = (
        tx_raw.filter(F.col("id_user").isNotNull())
        .select("id_user")
        .join(user_ids, "id_user", "left_anti")
        .agg(F.count(F.lit(1)).alias("tx_orphan_user"))
    )
    null_reg = users_raw.agg(F.count_if(F.col("timestamp_reg").isNull()).alias("user_null_reg"))
    no_tx = (
        user_ids.join(tx_raw.select("id_user").filter(F.col("id_user").isNotNull()), "id_user", "left_anti")
        .agg(F.count(F.lit(1)).alias("user_no_tx"))
    )

    def rows(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("n_rows"))
                                for n in names])).alias("r")
        ).select("r.*")

    return (
        rows(row_checks, ["tx_null_user", "tx_null_time", "tx_bad_amount"])
        .unionByName(rows(repeated, ["tx_repeated"]))
        .unionByName(rows(orphan, ["tx_orphan_user"]))
        .unionByName(rows(row_checks, ["tx_other_status"]))
        .unionByName(rows(null_reg, ["user_null_reg"]))
        .unionByName(rows(no_tx, ["user_no_tx"]))
    )


def shared_cards(tx_clean_all: DataFrame, min_users: int = 2) -> DataFrame:
    """Cards used by at least ``min_users`` users, with their activity."""
    rows = tx_clean_all.filter(F.col("id_user").isNotNull() & (F.col("card_mask_hash") != C.MISSING))
    per_pair = rows.groupBy("card_mask_hash", "id_user").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_fail").alias("f"),
        F.min("timestamp_tr").alias("lo"),
        F.max("timestamp_tr").alias("hi"),
    )
    cards = per_pair.groupBy("card_mask_hash").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n").cast("long").alias("n_tx"),
        F.sum("f").cast("long").alias("n_fail"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )
    return cards.filter(F.col("n_users") >= min_users)


def shared_holders(tx_clean_all: DataFrame, min_cards: int = 3) -> DataFrame:
    """Normalised holder names seen on at least ``min_cards`` cards."""
    rows = tx_clean_all.filter(
        (F.col("card_holder_norm") != C.MISSING) & (F.col("card_mask_hash") != C.MISSING)
    )
    by_card = rows.groupBy("card_holder_norm", "card_mask_hash").agg(F.count(F.lit(1)).alias("n"))
    cards = by_card.groupBy("card_holder_norm").agg(
        F.count(F.lit(1)).alias("n_cards"), F.sum("n").cast("long").alias("n_tx")
    )
    by_user = (
        rows.filter(F.col("id_user").isNotNull())
        .groupBy("card_holder_norm", "id_user")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("card_holder_norm")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
    out = cards.filter(F.col("n_cards") >= min_cards).join(by_user, "card_holder_norm", "left")
    return out.select(
        "card_holder_norm", "n_cards", F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users"), "n_tx"
    )


def country_pair_mismatch(tx_clean_all: DataFrame) -> DataFrame:
    """Rows, failures, fail rate and users per (card country, payment country) pair."""
    keys = ["card_country", "payment_country"]
    per_user = tx_clean_all.groupBy(*keys, "id_user").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_fail").alias("f")
    )
    pairs = per_user.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("n_tx"),
        F.sum("f").cast("long").alias("n_fail"),
        F.count("id_user").alias("n_users"),
    )
    return pairs.select(*keys, "n_tx", "n_fail", _rate(F.col("n_fail"), F.col("n_tx")).alias("fail_rate"),
                        "n_users")


def daily_outcomes(tx_clean_all: DataFrame) -> DataFrame:
    """Volume and outcomes per UTC day and transaction type (untimed rows: day null)."""
    return tx_clean_all.groupBy(F.to_date("timestamp_tr").alias("day"), "transaction_type").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.sum("is_success").cast("long").alias("n_success"),
        F.sum("is_fail").cast("long").alias("n_fail"),
        F.sum("is_fraud_error").cast("long").alias("n_fraud_error"),
        F.sum("amount").alias("amount_sum"),
    )


LATE_SECONDS = 6 * 3600


def late_arrivals(tx_raw: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per UTC arrival day: rows, rows more than six hours late, untimed rows, worst delay."""
    delay = C.seconds_between(F.col("ingested_at"), F.col("timestamp_tr"))
    return tx_raw.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > late_seconds).alias("n_late"),
        F.count_if(F.col("timestamp_tr").isNull()).alias("n_null_time"),
        F.max(delay).alias("max_delay_seconds"),
    )


def approx_distinct_cards_by_country(tx_clean_all: DataFrame) -> DataFrame:
    """Distinct cards per payment country.

    Rows are first counted per (country, card), which combines before the shuffle and spreads a large
    country over all tasks, so an exact count costs little more than a sketch.
    """
    rows = tx_clean_all.filter(F.col("card_mask_hash") != C.MISSING)
    cards = rows.groupBy("payment_country", "card_mask_hash").agg(F.count(F.lit(1)).alias("n"))
    return cards.groupBy("payment_country").agg(
        F.sum("n").alias("n_tx"), F.count(F.lit(1)).cast("double").alias("approx_cards")
    )


def approx_amount_quantiles(tx_raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of amounts per transaction type.

    Rows with a null or NaN amount are left out; the type is cleaned.  The
    quantile sketch keeps rank error within 1/accuracy of the group size.
    """
    rows = tx_raw.filter(F.col("amount").isNotNull() & ~F.isnan(F.col("amount"))).select(
        C.normalize_text(F.col("transaction_type")).alias("transaction_type"), "amount"
    )
    return rows.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("amount", F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("q"),
    ).select("transaction_type", "n_rows", F.col("q")[0].alias("p50_amount"), F.col("q")[1].alias("p95_amount"))


def frequent_cards(tx_clean_all: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Cards carrying at least ``min_share`` of all card rows, with their row counts.

    A grouped count aggregates partially per map task, so even the hottest
    card costs one record per task; the cut compares with the total count
    through a scalar subquery.
    """
    rows = tx_clean_all.filter(F.col("card_mask_hash") != C.MISSING)
    counts = rows.groupBy("card_mask_hash").agg(F.count(F.lit(1)).alias("approx_tx"))
    total = rows.select(F.count(F.lit(1)))
    return counts.filter(F.col("approx_tx") >= total.scalar() * F.lit(min_share))


def card_velocity_by_country(tx_clean_all: DataFrame) -> DataFrame:
    """Failed attempts per distinct card, per payment country and UTC hour.

    Many failures spread over many cards in one hour from one country is
    the shape of card testing.  Untimed rows and rows without a card are
    left out.  Distinct cards are pre-aggregated per (country, hour, card).
    """
    rows = tx_clean_all.filter(F.col("timestamp_tr").isNotNull() & (F.col("card_mask_hash") != C.MISSING))
    per_card = rows.groupBy(
        "payment_country", F.date_trunc("hour", "timestamp_tr").alias("hour"), "card_mask_hash"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("is_fail").alias("f"))
    out = per_card.groupBy("payment_country", "hour").agg(
        F.sum("n").cast("long").alias("n_tx"),
        F.sum("f").cast("long").alias("n_fail"),
        F.count(F.lit(1)).alias("n_cards"),
        F.count_if(F.col("f") > 0).alias("n_failing_cards"),
    )
    return out.withColumn("fails_per_card", F.col("n_fail") / F.col("n_cards").cast("double"))
