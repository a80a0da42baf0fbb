"""Declared schemas and the column layout of the feature table."""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("tx_id", T.LongType(), False),
        T.StructField("id_user", T.LongType()),
        T.StructField("timestamp_tr", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_group", T.StringType()),
        T.StructField("card_mask_hash", T.StringType()),
        T.StructField("card_holder", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("card_country", T.StringType()),
        T.StructField("payment_country", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("id_user", T.LongType(), False),
        T.StructField("timestamp_reg", T.TimestampType()),
        T.StructField("traffic_type", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("reg_country", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("is_fraud", T.IntegerType()),
    ]
)

# Free-text transaction columns that are normalised (null -> 'missing', strip, lower).
TX_TEXT_COLUMNS = [
    "status",
    "error_group",
    "card_mask_hash",
    "card_holder",
    "transaction_type",
    "card_country",
    "payment_country",
]

# Free-text user columns normalised the same way.
USER_TEXT_COLUMNS = ["traffic_type", "gender", "reg_country", "email"]

# The feature table, in output order: id_user, 63 numbers, 8 categories, 1 flag.
OUTCOME_COLUMNS = ["transaction_number", "success_count", "fail_count", "antifraud_count"]
AMOUNT_COLUMNS = ["amount_mean", "amount_std", "amount_min", "amount_max"]
DISTINCT_COLUMNS = [
    "unique_card_mask_hash_count",
    "unique_card_holder_norm_count",
    "unique_error_group_count",
]
MATCH_RATE_COLUMNS = [
    "reg_vs_card_country_match_rate",
    "reg_vs_payment_country_match_rate",
    "card_vs_payment_country_match_rate",
]
TIMING_COLUMNS = [
    "first_transactions_after_reg_sec",
    "last_transactions_after_reg_sec",
    "from_last_transaction_mean",
]
RATE_COLUMNS = ["fail_rate", "success_rate", "fraud_error_rate"]
CHANGE_COLUMNS = [
    "holder_norm_change_count",
    "transaction_type_change_count",
    "payment_country_change_count",
]
TOP_COLUMNS = ["top_error_group", "top_transaction_type", "top_payment_country", "top_card_country"]
FIRST_SESSION_COLUMNS = [
    "fs_transactions_count",
    "fs_fail_count",
    "fs_fraud_error_count",
    "fs_fail_rate",
    "fs_fraud_error_rate",
]


def last_n_columns(n: int) -> list[str]:
    p = f"last{n}_"
    return [
        p + "transactions_count",
        p + "fail_count",
        p + "success_count",
        p + "fraud_error_count",
        p + "unique_cards",
        p + "unique_holders",
        p + "unique_transactions_types",
        p + "fail_rate",
        p + "fraud_error_rate",
    ]


PEAK_COLUMNS = [
    "max_fails_in_1h",
    "max_unique_cards_in_1h",
    "max_fails_in_6h",
    "max_unique_cards_in_6h",
    "max_fails_in_24h",
    "max_unique_cards_in_24h",
]
PROFILE_COLUMNS = ["traffic_type", "gender", "reg_country", "email_domain"]

FEATURE_COLUMNS = (
    ["id_user"]
    + OUTCOME_COLUMNS
    + AMOUNT_COLUMNS
    + DISTINCT_COLUMNS
    + MATCH_RATE_COLUMNS
    + TIMING_COLUMNS
    + RATE_COLUMNS
    + ["fails_per_hour_active", "country_contradiction_score"]
    + ["fail_before_success_pressure", "card_pressure_contradiction"]
    + ["geo_card_fail_interaction", "geo_holder_interaction"]
    + ["holder_per_card_ratio", "card_per_holder_ratio"]
    + CHANGE_COLUMNS
    + ["transaction_type_fail_interaction"]
    + TOP_COLUMNS
    + FIRST_SESSION_COLUMNS
    + last_n_columns(10)
    + last_n_columns(20)
    + ["last10_burst_pressure", "last20_burst_pressure"]
    + PEAK_COLUMNS
    + PROFILE_COLUMNS
    + ["is_organic"]
)

# Text features, in the order their indicators follow the numeric inputs.
CATEGORY_COLUMNS = TOP_COLUMNS + PROFILE_COLUMNS

# Numeric model inputs: every feature column but the key and the categories.
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c != "id_user" and c not in CATEGORY_COLUMNS]

# The fields of an exported review case, after id_user.
CASE_FIELDS = [
    "transaction_number",
    "fail_count",
    "success_count",
    "antifraud_count",
    "fail_rate",
    "fraud_error_rate",
    "unique_card_mask_hash_count",
    "unique_card_holder_norm_count",
    "country_contradiction_score",
    "geo_card_fail_interaction",
    "geo_holder_interaction",
    "fs_fail_rate",
    "fs_fraud_error_rate",
    "last10_fail_rate",
    "last10_fraud_error_rate",
    "last10_unique_cards",
    "last20_fail_rate",
    "last20_fraud_error_rate",
    "last20_unique_cards",
    "last10_burst_pressure",
    "last20_burst_pressure",
    "max_fails_in_1h",
    "max_unique_cards_in_1h",
]
