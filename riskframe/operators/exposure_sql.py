"""Reference SQL for fraud exposure through shared cards: it lists every pair of linked users."""

from __future__ import annotations

from riskframe.operators.features_sql import CLEAN_TRANSACTIONS_SQL

LINKED_FRAUD_EXPOSURE_SQL = f"""
WITH used AS (SELECT DISTINCT id_user, card_mask_hash AS card FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE id_user IS NOT NULL AND card_mask_hash <> 'missing'),
pairs AS (SELECT a.id_user, a.card, b.id_user AS other FROM used a JOIN used b ON a.card = b.card AND a.id_user <> b.id_user),
linked AS (SELECT DISTINCT id_user, other FROM pairs),
counts AS (
  SELECT l.id_user, count(*) AS n_linked_users, count(u.is_fraud) AS n_linked_labelled, count_if(u.is_fraud = 1)::BIGINT AS n_linked_fraud
  FROM linked l LEFT JOIN app_users u ON u.id_user = l.other GROUP BY l.id_user)
SELECT c.id_user, u.is_fraud, s.n_shared_cards, n_linked_users, n_linked_labelled, n_linked_fraud,
  n_linked_fraud / nullif(n_linked_labelled, 0) AS linked_fraud_rate
FROM counts c JOIN (SELECT id_user, count(DISTINCT card) AS n_shared_cards FROM pairs GROUP BY id_user) s USING (id_user)
LEFT JOIN app_users u USING (id_user)
"""
