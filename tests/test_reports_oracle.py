import os

import pytest

from riskframe.operators import reports_sql as RS
from riskframe.plans import clean_jobs as CJ
from riskframe.plans import report_jobs as RJ
from tests.oracle import assert_same, duck

EXACT = [
    ("clean_transactions", CJ.clean_transactions, RS.CLEAN_TRANSACTIONS_REF_SQL, None),
    ("clean_users", CJ.clean_users, RS.CLEAN_USERS_REF_SQL, ["id_user"]),
    ("dedupe_transactions", CJ.dedupe_transactions, RS.DEDUPE_TRANSACTIONS_SQL, ["tx_id"]),
    ("enrich_transactions", CJ.enrich_transactions, RS.ENRICH_TRANSACTIONS_SQL, None),
    ("transaction_timeline", CJ.transaction_timeline, RS.TRANSACTION_TIMELINE_SQL, None),
    ("orphan_transactions", RJ.orphan_transactions, RS.ORPHAN_TRANSACTIONS_SQL, ["id_user"]),
    ("normalized_holders", RJ.normalized_holders, RS.NORMALIZED_HOLDERS_SQL, None),
    ("error_group_breakdown", RJ.error_group_breakdown, RS.ERROR_GROUP_BREAKDOWN_SQL, ["error_group"]),
    ("email_domain_risk", RJ.email_domain_risk, RS.EMAIL_DOMAIN_RISK_SQL, ["email_domain"]),
    ("traffic_type_risk", RJ.traffic_type_risk, RS.TRAFFIC_TYPE_RISK_SQL, ["traffic_type"]),
    ("validate_inputs", RJ.validate_inputs, RS.VALIDATE_INPUTS_SQL, ["check"]),
    ("shared_cards", RJ.shared_cards, RS.SHARED_CARDS_SQL, ["card_mask_hash"]),
    ("shared_holders", RJ.shared_holders, RS.SHARED_HOLDERS_SQL, ["card_holder_norm"]),
    ("country_pair_mismatch", RJ.country_pair_mismatch, RS.COUNTRY_PAIR_MISMATCH_SQL, None),
    ("daily_outcomes", RJ.daily_outcomes, RS.DAILY_OUTCOMES_SQL, None),
    ("late_arrivals", RJ.late_arrivals, RS.LATE_ARRIVALS_SQL, None),
    ("frequent_cards", RJ.frequent_cards, RS.FREQUENT_CARDS_SQL, ["card_mask_hash"]),
    ("card_velocity_by_country", RJ.card_velocity_by_country, RS.CARD_VELOCITY_BY_COUNTRY_SQL, None),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,job,sql,key", EXACT, ids=[e[0] for e in EXACT])
def test_report_matches_reference(spark, sf, name, job, sql, key):
    expected = duck(sf).execute(sql).df()
    assert_same(job(spark, sf), expected, key=key)


def test_approx_distinct_cards_within_five_percent(spark, sf):
    exact = duck(sf).execute(RS.EXACT_DISTINCT_CARDS_BY_COUNTRY_SQL).df()
    got = RJ.approx_distinct_cards_by_country(spark, sf).toPandas()
    m = exact.merge(got, on="payment_country", suffixes=("_x", "_g"))
    assert len(m) == len(exact) == len(got)
    assert (m.n_tx_x == m.n_tx_g).all()
    small = m.approx_cards_x < 100
    assert (m[small].approx_cards_x == m[small].approx_cards_g).all()
    assert ((m.approx_cards_g - m.approx_cards_x).abs() <= 0.05 * m.approx_cards_x).all()


def test_approx_amount_quantiles_rank_within_one_percent(spark, sf):
    con = duck(sf)
    got = RJ.approx_amount_quantiles(spark, sf).toPandas()
    rows = con.execute(
        f"SELECT t, amount FROM (SELECT {RS._clean('transaction_type')} AS t, amount FROM payment_tx) "
        "WHERE amount IS NOT NULL AND NOT isnan(amount)"
    ).df()
    for rec in got.itertuples():
        vals = sorted(rows[rows.t == rec.transaction_type].amount)
        n = len(vals)
        assert rec.n_rows == n
        for q, v in ((0.5, rec.p50_amount), (0.95, rec.p95_amount)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert v in vals
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
