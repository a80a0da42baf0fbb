"""Reference SQL for the row-level jobs and reports, as DuckDB test oracles."""

from __future__ import annotations

from riskframe.operators.features_sql import CLEAN_TRANSACTIONS_SQL, CLEAN_USERS_SQL, _clean, _holder

CLEAN_TRANSACTIONS_REF_SQL = CLEAN_TRANSACTIONS_SQL
CLEAN_USERS_REF_SQL = CLEAN_USERS_SQL

DEDUPE_TRANSACTIONS_SQL = """
SELECT tx_id, id_user, timestamp_tr, amount, status, error_group, card_mask_hash, card_holder,
       transaction_type, card_country, payment_country, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY tx_id) AS k FROM payment_tx) WHERE k = 1
"""

ENRICH_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) c WHERE id_user IS NOT NULL),
u AS ({CLEAN_USERS_SQL}),
s AS (
  SELECT t.*, u.timestamp_reg, u.reg_country,
    row_number() OVER (PARTITION BY t.id_user ORDER BY t.timestamp_tr ASC NULLS LAST, t.tx_id) AS pos
  FROM t LEFT JOIN u ON t.id_user = u.id_user
)
SELECT tx_id, id_user, timestamp_tr, CAST(pos AS INTEGER) AS transactions_order,
  (epoch_us(timestamp_tr) - epoch_us(lag(timestamp_tr) OVER w)) / 1e6 AS from_last_transaction_seconds,
  (epoch_us(timestamp_tr) - epoch_us(timestamp_reg)) / 1e6 AS seconds_from_registration,
  coalesce(CAST(reg_country = card_country AS INTEGER), 0) AS reg_vs_card_country_match,
  coalesce(CAST(reg_country = payment_country AS INTEGER), 0) AS reg_vs_payment_country_match,
  CAST(card_country = payment_country AS INTEGER) AS card_vs_payment_country_match,
  is_success, is_fail, is_fraud_error
FROM s WINDOW w AS (PARTITION BY id_user ORDER BY pos)
"""

TRANSACTION_TIMELINE_SQL = """
WITH s AS (
  SELECT id_user, tx_id, timestamp_tr,
    row_number() OVER (PARTITION BY id_user ORDER BY timestamp_tr ASC NULLS LAST, tx_id) AS pos
  FROM payment_tx WHERE id_user IS NOT NULL
)
SELECT id_user, CAST(pos AS INTEGER) AS tx_order, tx_id, timestamp_tr,
  lag(timestamp_tr) OVER w AS prev_timestamp_tr,
  (epoch_us(timestamp_tr) - epoch_us(lag(timestamp_tr) OVER w)) / 60e6 AS minutes_since_prev_tx
FROM s WINDOW w AS (PARTITION BY id_user ORDER BY pos)
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT id_user, count(*) AS n_tx, min(timestamp_tr) AS first_ts, max(timestamp_tr) AS last_ts
FROM payment_tx t
WHERE id_user IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.id_user = t.id_user)
GROUP BY id_user
"""

NORMALIZED_HOLDERS_SQL = f"""
SELECT card_holder, {_holder(_clean('card_holder'))} AS card_holder_norm, count(*) AS n_tx
FROM payment_tx GROUP BY card_holder
"""

ERROR_GROUP_BREAKDOWN_SQL = f"""
SELECT error_group, count(*) AS n_tx, CAST(sum(is_fail) AS BIGINT) AS n_fail,
  count(DISTINCT id_user) AS n_users,
  count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM payment_tx) AS share
FROM ({CLEAN_TRANSACTIONS_SQL}) c GROUP BY error_group
"""


def _label_rate_sql(col: str) -> str:
    return f"""
SELECT {col}, count(*) AS n_users, count(is_fraud) AS n_labelled,
  count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
  CASE WHEN count(is_fraud) = 0 THEN NULL
       ELSE CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) / count(is_fraud) END AS fraud_rate
FROM ({CLEAN_USERS_SQL}) u GROUP BY {col}
"""


EMAIL_DOMAIN_RISK_SQL = _label_rate_sql("email_domain")
TRAFFIC_TYPE_RISK_SQL = _label_rate_sql("traffic_type")

VALIDATE_INPUTS_SQL = f"""
SELECT * FROM (VALUES
  ('tx_null_user', (SELECT count(*) FROM payment_tx WHERE id_user IS NULL)),
  ('tx_null_time', (SELECT count(*) FROM payment_tx WHERE timestamp_tr IS NULL)),
  ('tx_bad_amount', (SELECT count(*) FROM payment_tx WHERE amount IS NULL OR isnan(amount))),
  ('tx_repeated', (SELECT count(*) - count(DISTINCT tx_id) FROM payment_tx)),
  ('tx_orphan_user', (SELECT count(*) FROM payment_tx t WHERE id_user IS NOT NULL
                        AND id_user NOT IN (SELECT id_user FROM app_users))),
  ('tx_other_status', (SELECT count(*) FROM ({CLEAN_TRANSACTIONS_SQL}) c
                         WHERE status NOT IN ('success', 'fail'))),
  ('user_null_reg', (SELECT count(*) FROM app_users WHERE timestamp_reg IS NULL)),
  ('user_no_tx', (SELECT count(*) FROM app_users u WHERE id_user NOT IN
                    (SELECT id_user FROM payment_tx WHERE id_user IS NOT NULL)))
) v("check", n_rows)
"""

SHARED_CARDS_SQL = f"""
SELECT card_mask_hash, count(DISTINCT id_user) AS n_users, count(*) AS n_tx,
  CAST(sum(is_fail) AS BIGINT) AS n_fail, min(timestamp_tr) AS first_seen, max(timestamp_tr) AS last_seen
FROM ({CLEAN_TRANSACTIONS_SQL}) c
WHERE id_user IS NOT NULL AND card_mask_hash <> 'missing'
GROUP BY card_mask_hash HAVING count(DISTINCT id_user) >= 2
"""

SHARED_HOLDERS_SQL = f"""
SELECT card_holder_norm, count(DISTINCT card_mask_hash) AS n_cards, count(DISTINCT id_user) AS n_users,
  count(*) AS n_tx
FROM ({CLEAN_TRANSACTIONS_SQL}) c
WHERE card_holder_norm <> 'missing' AND card_mask_hash <> 'missing'
GROUP BY card_holder_norm HAVING count(DISTINCT card_mask_hash) >= 3
"""

COUNTRY_PAIR_MISMATCH_SQL = f"""
SELECT card_country, payment_country, count(*) AS n_tx, CAST(sum(is_fail) AS BIGINT) AS n_fail,
  CAST(sum(is_fail) AS DOUBLE) / count(*) AS fail_rate, count(DISTINCT id_user) AS n_users
FROM ({CLEAN_TRANSACTIONS_SQL}) c GROUP BY card_country, payment_country
"""

DAILY_OUTCOMES_SQL = f"""
SELECT CAST(timestamp_tr AS DATE) AS day, transaction_type, count(*) AS n_tx,
  CAST(sum(is_success) AS BIGINT) AS n_success, CAST(sum(is_fail) AS BIGINT) AS n_fail,
  CAST(sum(is_fraud_error) AS BIGINT) AS n_fraud_error, sum(amount) AS amount_sum
FROM ({CLEAN_TRANSACTIONS_SQL}) c GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(ingested_at AS DATE) AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(timestamp_tr) > CAST(21600000000 AS BIGINT)) AS n_late,
  count(*) FILTER (WHERE timestamp_tr IS NULL) AS n_null_time,
  max((epoch_us(ingested_at) - epoch_us(timestamp_tr)) / 1e6) AS max_delay_seconds
FROM payment_tx GROUP BY 1
"""

# Exact distinct counts: the approximate query must lie within 5% of these.
EXACT_DISTINCT_CARDS_BY_COUNTRY_SQL = f"""
SELECT payment_country, count(*) AS n_tx, CAST(count(DISTINCT card_mask_hash) AS DOUBLE) AS approx_cards
FROM ({CLEAN_TRANSACTIONS_SQL}) c WHERE card_mask_hash <> 'missing' GROUP BY payment_country
"""

EXACT_CARD_COUNTS_SQL = f"""
SELECT card_mask_hash, count(*) AS n FROM ({CLEAN_TRANSACTIONS_SQL}) c
WHERE card_mask_hash <> 'missing' GROUP BY card_mask_hash
"""

FREQUENT_CARDS_SQL = f"""
WITH c AS ({EXACT_CARD_COUNTS_SQL})
SELECT card_mask_hash, n AS approx_tx FROM c WHERE n >= 0.001 * (SELECT sum(n) FROM c)
"""

CARD_VELOCITY_BY_COUNTRY_SQL = f"""
SELECT payment_country, date_trunc('hour', timestamp_tr) AS hour, count(*) AS n_tx,
  CAST(sum(is_fail) AS BIGINT) AS n_fail, count(DISTINCT card_mask_hash) AS n_cards,
  count(DISTINCT card_mask_hash) FILTER (WHERE is_fail = 1) AS n_failing_cards,
  CAST(sum(is_fail) AS DOUBLE) / count(DISTINCT card_mask_hash) AS fails_per_card
FROM ({CLEAN_TRANSACTIONS_SQL}) c
WHERE timestamp_tr IS NOT NULL AND card_mask_hash <> 'missing'
GROUP BY 1, 2
"""
