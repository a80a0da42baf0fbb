"""Small hand-worked cases for the cleaning and feature semantics.

The rows are made up for the test: three registered users, one orphan user,
and odd values (bad amount text, a null time, an unseen decline text).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.operators import features as FE

D = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def t(h, m, s=0, us=0):
    return D.replace(hour=h, minute=m, second=s, microsecond=us)


USERS = [
    (1, t(0, 0), "Organic", "Female", "Ukraine", "A@Example.com", 1),
    (2, None, "ppc", "male", None, None, 0),
    (3, t(0, 0), "cpa", "male", "Poland", "c@example.org", None),
]

TX = [
    (1, 1, t(0, 10), 10.0, "fail", "Antifraud", "c1", "Mr. John A. Smith", "card_init", "Ukraine", "Ukraine"),
    (2, 1, t(1, 10), 20.0, "FAIL", "invalid CVV", "c2", "JOHN SMITH", "card_init", "Poland", "Ukraine"),
    (3, 1, t(2, 10, 1), None, "fail", "expired card", "c3", "J. K.", "google-pay", "Poland", "Poland"),
    (4, 1, t(9, 10), 30.0, "success", None, "c1", "john smith", "google-pay", "Ukraine", "Ukraine"),
    (5, 2, None, 5.0, "fail", "do not honor", None, None, "resign", None, None),
    (6, 4, t(12, 0), 7.0, "pending", None, "c9", "Eva", "card_init", None, None),
]


@pytest.fixture(scope="module")
def features(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    users = spark.createDataFrame(USERS, schemas.USERS)
    tx_schema = schemas.TRANSACTIONS[:11]
    tx = spark.createDataFrame(TX, tx_schema).withColumn("ingested_at", F.current_timestamp())
    df = FE.build_user_features(tx, users).toPandas().set_index("id_user")
    return df


EXPECTED = {
    "transaction_number": (4, 1, 1),
    "fail_count": (3, 1, 0),
    "amount_mean": (15.0, 5.0, 7.0),
    "amount_std": (12.909944, -1, -1),
    "unique_card_holder_norm_count": (2, 1, 1),
    "first_transactions_after_reg_sec": (600, -1, -1),
    "from_last_transaction_mean": (10800.0, -1, -1),
    "fails_per_hour_active": (0.333333, 3600, 0),
    "country_contradiction_score": (0.333333, 0, 0.666667),
    "fail_before_success_pressure": (3, 0, 0),
    "holder_norm_change_count": (2, 0, 0),
    "top_error_group": ("cvv", "dnh", "none"),
    "top_card_country": ("poland", "missing", "missing"),
    "last10_burst_pressure": (8, 2, 1),
    "max_fails_in_1h": (2, 0, 0),
    "max_unique_cards_in_6h": (3, 0, 1),
    "email_domain": ("example.com", "missing", "missing"),
}


@pytest.mark.parametrize("col", list(EXPECTED))
def test_hand_worked_feature(features, col):
    assert sorted(features.index) == [1, 2, 4]
    for user, want in zip((1, 2, 4), EXPECTED[col]):
        got = features.loc[user, col]
        if isinstance(want, str):
            assert got == want, (user, col, got)
        else:
            assert abs(float(got) - want) < 1e-5, (user, col, got, want)


def test_blank_status_is_empty_not_missing(spark):
    from riskframe.operators.clean import clean_transactions

    rows = [(1, 1, D, 1.0, "   ", " dnh ", "c", "a", "x", "y", "z"), (2, 1, D, 1.0, None, "limits", "c", "a", "x", "y", "z")]
    df = clean_transactions(spark.createDataFrame(rows, schemas.TRANSACTIONS[:11])).orderBy("tx_id").collect()
    assert df[0].status == "" and df[1].status == "missing"
    assert df[0].error_group == "dnh" and df[1].error_group == "other"
