"""Reference SQL for recovered declines and card-testing episodes, as DuckDB test oracles."""

from __future__ import annotations

from riskframe.operators.features_sql import CLEAN_TRANSACTIONS_SQL

_TIMED = f"""
WITH tx AS (
  SELECT DISTINCT ON (tx_id) * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE id_user IS NOT NULL AND timestamp_tr IS NOT NULL)
"""

DECLINE_RECOVERY_SQL = f"""{_TIMED}, fails AS (
  SELECT f.tx_id, any_value(f.error_group) AS error_group,
    min(epoch_us(s.timestamp_tr) - epoch_us(f.timestamp_tr)) / 1e6 AS seconds
  FROM tx f LEFT JOIN tx s ON s.id_user = f.id_user AND s.is_success = 1
    AND s.timestamp_tr > f.timestamp_tr AND s.timestamp_tr <= f.timestamp_tr + INTERVAL 24 HOUR
  WHERE f.is_fail = 1 GROUP BY f.tx_id)
SELECT error_group, count(*) AS n_fail, count(seconds) AS n_recovered,
  count(seconds) / count(*) AS recovery_rate, avg(seconds) AS mean_seconds_to_success
FROM fails GROUP BY error_group
"""

CARD_TESTING_EPISODES_SQL = f"""{_TIMED}, marked AS (
  SELECT *, coalesce(epoch_us(timestamp_tr) - epoch_us(lag(timestamp_tr) OVER w) > 600000000, true) AS begins
  FROM tx WINDOW w AS (PARTITION BY id_user ORDER BY timestamp_tr, tx_id)),
numbered AS (
  SELECT *, sum(begins::int) OVER (PARTITION BY id_user ORDER BY timestamp_tr, tx_id) AS episode,
    nullif(nullif(card_mask_hash, 'missing'), '') AS card FROM marked)
SELECT id_user, min(timestamp_tr) AS started_at, max(timestamp_tr) AS ended_at, count(*) AS n_tx,
  count(DISTINCT card) AS n_cards, sum(is_fail)::BIGINT AS n_fail, sum(is_success)::BIGINT AS n_success,
  count(DISTINCT card) FILTER (WHERE is_success = 1) AS n_cards_accepted,
  coalesce(sum(amount) FILTER (WHERE is_success = 1), 0) AS success_amount
FROM numbered GROUP BY id_user, episode HAVING count(DISTINCT card) >= 3
"""
