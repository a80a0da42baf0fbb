"""Laws of the feature table, and independence from input order and partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from riskframe.operators import features as FE
from riskframe.sources.tables import load_transactions, load_users
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    sf = os.path.join(data_root, "odd")
    return load_transactions(spark, sf), load_users(spark, sf)


@pytest.fixture(scope="module")
def table(inputs):
    tx, users = inputs
    return FE.build_user_features(tx, users).toPandas()


def test_peak_windows_nest(table):
    for kind in ("fails", "unique_cards"):
        a, b, c = (table[f"max_{kind}_in_{w}"] for w in ("1h", "6h", "24h"))
        assert (a <= b).all() and (b <= c).all()
    assert (table.max_unique_cards_in_24h <= table.unique_card_mask_hash_count).all()


def test_last_n_nest(table):
    for c in ("transactions_count", "fail_count", "success_count", "fraud_error_count", "unique_cards"):
        assert (table[f"last10_{c}"] <= table[f"last20_{c}"]).all()
    assert (table.last20_transactions_count <= table.transaction_number).all()
    assert (table.success_count + table.fail_count <= table.transaction_number).all()
    assert (table.fs_transactions_count >= table.transaction_number.clip(upper=5)).all()


def test_rates_in_unit_interval(table):
    for c in ("fail_rate", "success_rate", "fraud_error_rate", "fs_fail_rate", "last10_fail_rate",
              "last20_fraud_error_rate", "reg_vs_card_country_match_rate", "country_contradiction_score"):
        assert table[c].between(0, 1).all(), c


def test_order_and_partitioning_do_not_matter(spark, inputs, table):
    tx, users = inputs
    shuffled = tx.repartition(7).orderBy(F.rand(3))
    again = FE.build_user_features(shuffled, users.repartition(3))
    assert_same(again, table, key=["id_user"])
