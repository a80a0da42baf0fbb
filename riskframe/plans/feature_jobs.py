"""Feature jobs: each reads the log and user table under a data folder.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds
``payment_tx.parquet`` and ``app_users.parquet``, and returns a DataFrame
without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import features as FE
from riskframe.session import ensure_utc
from riskframe.sources.tables import load_transactions, load_users


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    tx = FE.prepare_transactions(load_transactions(spark, data_dir))
    users = FE.prepare_users(load_users(spark, data_dir))
    return tx, users


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 73-column behavioural feature table, one row per user with a transaction."""
    tx, users = _inputs(spark, data_dir)
    return FE.user_features(tx, users)


def top_burst_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k users with the heaviest burst over their last 20 payments.

    Burst pressure is fails + 2 x fraud errors + distinct cards over the last
    20 rows; ties go to the smaller user id.  The ranking is a top-k
    (``TakeOrderedAndProject``), never a full sort.
    """
    tx, _ = _inputs(spark, data_dir)
    last = FE.last_n_stats(tx)
    return (
        last.select("id_user", "last20_burst_pressure", "last20_fail_count", "last20_fraud_error_count",
                    "last20_unique_cards")
        .orderBy(F.desc("last20_burst_pressure"), F.asc("id_user"))
        .limit(k)
    )


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: transactions, successes, failures, fraud errors and their rates."""
    tx, _ = _inputs(spark, data_dir)
    return FE.outcome_counts(tx)


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: mean, sample standard deviation, min and max amount."""
    tx, _ = _inputs(spark, data_dir)
    return FE.amount_stats(tx)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct cards, holders and error groups, and holder/card ratios."""
    tx, _ = _inputs(spark, data_dir)
    return FE.distinct_counts(tx)


def country_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: agreement of registration, card and payment countries."""
    tx, users = _inputs(spark, data_dir)
    return FE.country_match_rates(tx, users)


def timing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first and last age since registration, mean gap, failures per active hour."""
    tx, users = _inputs(spark, data_dir)
    return FE.timing_stats(tx, users)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: most frequent error group, type, payment and card country."""
    tx, _ = _inputs(spark, data_dir)
    return FE.top_categories(tx)


def first_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: activity over the first five payments or the first hour after registration."""
    tx, users = _inputs(spark, data_dir)
    return FE.first_session_stats(tx, users)


def last_n_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: activity over the last 10 and 20 payments, with burst pressure."""
    tx, _ = _inputs(spark, data_dir)
    return FE.last_n_stats(tx)


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: changes of holder, transaction type and payment country between payments."""
    tx, _ = _inputs(spark, data_dir)
    return FE.change_counts(tx)


def pressure_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: fail and card pressure against successes, and their interactions."""
    tx, users = _inputs(spark, data_dir)
    return FE.pressure_ratios(tx, users)


def _users_with_tx(tx: DataFrame) -> DataFrame:
    return tx.select("id_user").distinct()


def peak_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: most failures in any trailing 1 h, 6 h and 24 h window."""
    tx, _ = _inputs(spark, data_dir)
    return FE.peak_failures(tx, _users_with_tx(tx))


def peak_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: most distinct cards in any trailing 1 h, 6 h and 24 h window."""
    tx, _ = _inputs(spark, data_dir)
    return FE.peak_distinct_cards(tx, _users_with_tx(tx))
