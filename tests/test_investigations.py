import os
import random
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.operators import countries, episodes, exposure
from riskframe.operators.episodes_sql import CARD_TESTING_EPISODES_SQL, DECLINE_RECOVERY_SQL
from riskframe.operators.exposure_sql import LINKED_FRAUD_EXPOSURE_SQL
from riskframe.plans import clean_jobs as CJ
from riskframe.plans import report_jobs as RJ
from tests.oracle import assert_same, duck

DAY = 86_400_000_000


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql,key", [
    (RJ.decline_recovery, DECLINE_RECOVERY_SQL, ["error_group"]),
    (RJ.card_testing_episodes, CARD_TESTING_EPISODES_SQL, ["id_user", "started_at"]),
    (RJ.linked_fraud_exposure, LINKED_FRAUD_EXPOSURE_SQL, ["id_user"]),
], ids=["decline_recovery", "card_testing_episodes", "linked_fraud_exposure"])
def test_equals_reference_sql(spark, sf, job, sql, key):
    assert_same(job(spark, sf), duck(sf).execute(sql).df(), key=key)


def log(spark, rows):
    """Cleaned transactions from (user, microsecond, success, card)."""
    made = [(i, u, us, s, 1 - s, "cvv", c, 2.0) for i, (u, us, s, c) in enumerate(rows)]
    df = spark.createDataFrame(made, "tx_id long, id_user long, us long, is_success int, is_fail int, error_group string, "
                                     "card_mask_hash string, amount double")
    return df.withColumn("timestamp_tr", F.timestamp_micros("us")).drop("us")


def test_recovery_across_days_with_ties_and_exact_limits(spark):
    rng = random.Random(3)
    rows = [(u, rng.choice([0, 1, DAY // 2, DAY - 1]) + rng.randrange(6) * DAY, int(rng.random() < 0.3), "a")
            for u in range(12) for _ in range(12)]
    gaps = []
    for user, at, success, _ in rows:
        if not success:
            later = [t - at for u, t, s, _ in rows if u == user and s and 0 < t - at <= DAY]
            gaps.append(min(later) if later else None)
    got = episodes.decline_recovery(log(spark, rows)).first()
    found = [g for g in gaps if g is not None]
    assert DAY in found and (got.n_fail, got.n_recovered) == (len(gaps), len(found))
    assert got.mean_seconds_to_success == pytest.approx(sum(found) / len(found) / 1e6)


def test_episode_goes_on_over_midnight(spark):
    minute = 60_000_000
    rows = [(1, DAY - 5 * minute + i * 10 * minute, 0, str(i)) for i in range(4)] + [(1, DAY + 36 * minute, 1, "z")]
    got = [(r.n_tx, r.n_cards, r.n_fail, r.n_success) for r in episodes.card_testing_episodes(log(spark, rows)).collect()]
    assert got == [(4, 4, 4, 0)]


def test_exposure_equals_plain_sets_with_a_hot_card(spark):
    """One card has far more users than a bitmap has bits; others overlap with it."""
    rng = random.Random(9)
    used = [(u, "hot") for u in range(40_000)] + [(rng.randrange(41_000), f"c{rng.randrange(400)}") for _ in range(1500)]
    fraud = {u: rng.choice([0, 1, None]) for u in range(41_000)}
    tx = spark.createDataFrame(used, "id_user long, card_mask_hash string")
    users = spark.createDataFrame(list(fraud.items()), "id_user long, is_fraud int")
    cards, mine = defaultdict(set), defaultdict(set)
    for u, c in used:
        cards[c].add(u)
        mine[u].add(c)
    hot = Counter(fraud[u] for u in cards["hot"])
    for r in exposure.linked_fraud_exposure(tx, users).collect():
        linked = set().union(*(cards[c] for c in mine[r.id_user] if c != "hot")) - {r.id_user}
        if "hot" in mine[r.id_user]:
            linked -= cards["hot"]
            base = Counter(hot)
            base[fraud[r.id_user]] -= 1
        else:
            base = Counter()
        counts = base + Counter(fraud[u] for u in linked)
        assert r.n_shared_cards == sum(len(cards[c]) > 1 for c in mine[r.id_user])
        assert (r.n_linked_users, r.n_linked_labelled, r.n_linked_fraud) == (
            sum(counts.values()), counts[0] + counts[1], counts[1])


def plain_key(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")
    head = bare[3:].lstrip()
    return head if bare.startswith("the") and head != bare[3:] else bare


def test_spelling_map_equals_plain_grouping(spark, sf):
    tx, users = CJ.clean_transactions(spark, sf), CJ.clean_users(spark, sf)
    uses = Counter(r[0] for c in ("card_country", "payment_country") for r in tx.select(c).collect())
    uses.update(r[0] for r in users.select("reg_country").collect())
    best = {}
    for text, n in uses.items():
        if text not in ("missing", ""):
            best[plain_key(text)] = min(best.get(plain_key(text), (1, "")), (-n, text))
    got = {r.spelling: (r.country, r.n_uses) for r in RJ.country_spelling_map(spark, sf).collect()}
    assert got == {t: (best[plain_key(t)][1], n) for t, n in uses.items() if t not in ("missing", "")}


def test_accents_of_all_letters(spark):
    texts = [chr(c) for c in range(0x80, 0x30000) if not 0xD800 <= c < 0xE000] + ["the curaçao", "the", "theo", "thé x", "각가"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", countries.country_key(F.col("t")).alias("k"))
    known = [r for r in rows.collect() if unicodedata.category(r.t[0]) != "Cn"]
    assert [(r.t, r.k) for r in known if r.k != plain_key(r.t)] == []
