import os

import pytest

from riskframe import schemas
from riskframe.operators import features_sql as FS
from riskframe.plans import feature_jobs as J
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def expected_features(sf):
    return duck(sf).execute(FS.USER_FEATURES_SQL).df()


def test_user_features_match_reference(spark, sf, expected_features):
    df = J.user_features(spark, sf)
    assert df.columns == schemas.FEATURE_COLUMNS
    assert_same(df, expected_features, key=["id_user"])


def test_top_burst_users_match_reference(spark, sf):
    expected = duck(sf).execute(FS.TOP_BURST_USERS_SQL).df()
    assert_same(J.top_burst_users(spark, sf), expected, ordered=True)


def test_small_blocks_give_the_same_table(spark, sf, expected_features):
    """Cut every user's events into many blocks, as a user with a large share of the log is."""
    from riskframe.operators import features as FE
    from riskframe.sources.tables import load_transactions

    tx = FE.prepare_transactions(load_transactions(spark, sf))
    changes = FE.change_aggregates(tx, block_seconds=600, untimed_block=2)
    exp = expected_features[["id_user"] + schemas.CHANGE_COLUMNS]
    assert_same(changes.select("id_user", *schemas.CHANGE_COLUMNS), exp, key=["id_user"])
    peaks = FE.fill_peaks(FE.peak_aggregates(tx, block_seconds=600))
    exp = expected_features[expected_features.max_unique_cards_in_24h > 0][["id_user"] + schemas.PEAK_COLUMNS]
    assert_same(peaks.select("id_user", *schemas.PEAK_COLUMNS), exp, key=["id_user"])


def test_event_numbering_with_small_blocks(spark, sf):
    from riskframe.operators import reports_sql as RS
    from riskframe.operators import sequences
    from riskframe.sources.tables import load_transactions

    tx = load_transactions(spark, sf).filter("id_user IS NOT NULL").select("id_user", "tx_id", "timestamp_tr")
    got = sequences.number_events(tx, block_seconds=600, untimed_block=2).selectExpr(
        "id_user", "position AS tx_order", "tx_id", "timestamp_tr", "prev_timestamp_tr",
        "(unix_micros(timestamp_tr) - unix_micros(prev_timestamp_tr)) / 60e6 AS minutes_since_prev_tx")
    assert_same(got, duck(sf).execute(RS.TRANSACTION_TIMELINE_SQL).df(), key=None)


@pytest.mark.parametrize("family, sql", [
    ("outcome_counts", FS.OUTCOME_COUNTS_SQL),
    ("amount_stats", FS.AMOUNT_STATS_SQL),
    ("distinct_counts", FS.DISTINCT_COUNTS_SQL),
    ("country_match_rates", FS.COUNTRY_MATCH_RATES_SQL),
    ("timing_stats", FS.TIMING_STATS_SQL),
    ("top_categories", FS.TOP_CATEGORIES_SQL),
    ("first_session_stats", FS.FIRST_SESSION_STATS_SQL),
    ("last_n_stats", FS.LAST_N_STATS_SQL),
    ("change_counts", FS.CHANGE_COUNTS_SQL),
    ("pressure_ratios", FS.PRESSURE_RATIOS_SQL),
    ("peak_failures", FS.PEAK_FAILURES_SQL),
    ("peak_distinct_cards", FS.PEAK_DISTINCT_CARDS_SQL),
])
def test_each_family_matches_reference(spark, sf, family, sql):
    assert_same(getattr(J, family)(spark, sf), duck(sf).execute(sql).df(), key=["id_user"])
