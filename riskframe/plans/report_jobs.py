"""Report jobs over the log and the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import clean, countries, episodes, exposure, graph, reports
from riskframe.session import checkpoint_dir, ensure_utc
from riskframe.sources.tables import load_transactions, load_users


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return load_transactions(spark, data_dir)


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_users(spark, data_dir)


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids in the log with no user row, with their activity."""
    return reports.orphan_transactions(_tx(spark, data_dir), _users(spark, data_dir))


def normalized_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw holder spellings, their normalised form and frequency."""
    return reports.normalized_holders(_tx(spark, data_dir))


def error_group_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, failures and users per cleaned error group."""
    return reports.error_group_breakdown(clean.clean_transactions(_tx(spark, data_dir)))


def email_domain_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud label rate per e-mail domain."""
    ensure_utc(spark)
    return reports.label_rates(clean.clean_users(_users(spark, data_dir)), "email_domain")


def traffic_type_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud label rate per acquisition channel."""
    ensure_utc(spark)
    return reports.label_rates(clean.clean_users(_users(spark, data_dir)), "traffic_type")


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts over the log and the user table."""
    return reports.validate_inputs(_tx(spark, data_dir), _users(spark, data_dir))


def shared_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards used by more than one user."""
    return reports.shared_cards(clean.clean_transactions(_tx(spark, data_dir)))


def shared_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holder names seen on three or more cards."""
    return reports.shared_holders(clean.clean_transactions(_tx(spark, data_dir)))


def country_pair_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, failures and users per (card country, payment country)."""
    return reports.country_pair_mismatch(clean.clean_transactions(_tx(spark, data_dir)))


def daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume and outcomes per transaction type."""
    return reports.daily_outcomes(clean.clean_transactions(_tx(spark, data_dir)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrival lateness of the log."""
    return reports.late_arrivals(_tx(spark, data_dir))


def approx_distinct_cards_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cards per payment country."""
    return reports.approx_distinct_cards_by_country(clean.clean_transactions(_tx(spark, data_dir)))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile amount per transaction type."""
    return reports.approx_amount_quantiles(_tx(spark, data_dir))


def frequent_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards carrying at least 0.1% of all card rows."""
    return reports.frequent_cards(clean.clean_transactions(_tx(spark, data_dir)))


def card_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into rings connected by shared cards."""
    checkpoint_dir(spark)
    return graph.card_link_components(clean.clean_transactions(_tx(spark, data_dir)))


def card_velocity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed attempts per distinct card by payment country and hour (card-testing signal)."""
    return reports.card_velocity_by_country(clean.clean_transactions(_tx(spark, data_dir)))


def _single_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions, each counted once."""
    return clean.clean_transactions(clean.dedupe_transactions(_tx(spark, data_dir)))


def decline_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decline reason: how many failed payments a success followed within a day, and how soon."""
    return episodes.decline_recovery(_single_tx(spark, data_dir))


def card_testing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes in which a user tries three or more cards in quick succession, with what got through."""
    return episodes.card_testing_episodes(_single_tx(spark, data_dir))


def linked_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: other users on the same cards, and how many of them are known frauds."""
    return exposure.linked_fraud_exposure(
        clean.clean_transactions(_tx(spark, data_dir)), clean.clean_users(_users(spark, data_dir)))


def country_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country spelling in use, mapped to one name per country."""
    return countries.country_spelling_map(
        clean.clean_transactions(_tx(spark, data_dir)), clean.clean_users(_users(spark, data_dir)))
