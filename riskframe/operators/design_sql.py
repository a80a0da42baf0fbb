"""Reference SQL for the population and design-matrix jobs (DuckDB oracles)."""

from __future__ import annotations

from riskframe import schemas
from riskframe.operators.features_sql import USER_FEATURES_SQL

LABELLED_SQL = f"""
SELECT f.*, CAST(u.is_fraud AS INTEGER) AS is_fraud
FROM ({USER_FEATURES_SQL}) f JOIN app_users u USING (id_user) WHERE u.is_fraud IS NOT NULL
"""

SCORING_SQL = f"""
SELECT f.* FROM ({USER_FEATURES_SQL}) f
WHERE id_user NOT IN (SELECT id_user FROM app_users WHERE is_fraud IS NOT NULL)
"""

_PAIRS = " UNION ALL ".join(
    f"SELECT id_user, '{c}' AS \"column\", {c} AS value, {i} AS k FROM lab"
    for i, c in enumerate(schemas.CATEGORY_COLUMNS)
)

ONE_HOT_VOCABULARY_SQL = f"""
WITH lab AS ({LABELLED_SQL}), pairs AS ({_PAIRS}),
d AS (SELECT DISTINCT "column", value, k FROM pairs)
SELECT "column", value, "column" || '_' || value AS indicator,
  CAST(row_number() OVER (ORDER BY k, value) + {len(schemas.NUMERIC_FEATURES)} AS INTEGER) AS position
FROM d
"""

_NUMERIC_LONG = " UNION ALL ".join(
    f"SELECT id_user, '{c}' AS input, {i + 1} AS position, CAST({c} AS DOUBLE) AS value FROM lab"
    for i, c in enumerate(schemas.NUMERIC_FEATURES)
)

DESIGN_MATRIX_LONG_SQL = f"""
WITH lab AS ({LABELLED_SQL}), pairs AS ({_PAIRS}), voc AS ({ONE_HOT_VOCABULARY_SQL})
SELECT id_user, input, CAST(position AS INTEGER) AS position, value FROM ({_NUMERIC_LONG}) n WHERE value <> 0
UNION ALL
SELECT p.id_user, v.indicator AS input, v.position, 1.0 AS value
FROM pairs p JOIN voc v ON p."column" = v."column" AND p.value = v.value
"""

ALIGN_TO_VOCABULARY_SQL = f"""
WITH lab AS ({SCORING_SQL}), pairs AS ({_PAIRS}), voc AS ({ONE_HOT_VOCABULARY_SQL})
SELECT p.id_user, p."column", p.value, v.indicator
FROM pairs p LEFT JOIN voc v ON p."column" = v."column" AND p.value = v.value
"""

_DRIFT_ROWS = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature,
      (SELECT avg(CAST({c} AS DOUBLE)) FROM lab) AS train_mean,
      (SELECT stddev_samp(CAST({c} AS DOUBLE)) FROM lab) AS train_std,
      (SELECT avg(CAST({c} AS DOUBLE)) FROM sc) AS score_mean,
      (SELECT stddev_samp(CAST({c} AS DOUBLE)) FROM sc) AS score_std"""
    for c in schemas.NUMERIC_FEATURES
)

FEATURE_DRIFT_SQL = f"""
WITH lab AS ({LABELLED_SQL}), sc AS ({SCORING_SQL})
SELECT *, score_mean - train_mean AS mean_shift FROM ({_DRIFT_ROWS}) d
"""

TOP_ERROR_GROUP_FRAUD_RATE_SQL = f"""
SELECT top_error_group, count(*) AS n_users, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
  CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) / count(*) AS fraud_rate
FROM ({LABELLED_SQL}) l GROUP BY top_error_group
"""
