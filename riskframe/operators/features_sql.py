"""Reference SQL for the cleaning and feature queries, as test oracles.

The statements run in DuckDB over views named after the tables (``payment_tx``,
``app_users``).  They are written in a different shape from the Spark jobs on
purpose: row-level windows over each user's whole history, a self-join for
the rolling windows and a rank for the modes, so an agreement between the two
is evidence about the semantics rather than about shared code.
"""

from __future__ import annotations

# White space removed from both ends of a text value: the Unicode space
# characters and ASCII controls that Python's str.strip removes.
WS_CLASS = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


# Case-ignorable marks may sit between a sigma and the next letter.
_IGNORABLE = r"\.\x{27}\x{2019}:\x{b7}^`\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}"
_FINAL_SIGMA = rf"(\pL)Σ([{_IGNORABLE}]*)([^\pL{_IGNORABLE}]|$)"


def _clean(col: str) -> str:
    # A capital sigma ending a word lower-cases to the final form, as in Python and Java.
    stripped = (f"regexp_replace(coalesce(CAST({col} AS VARCHAR), 'missing'), "
                f"'^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')")
    return f"lower(regexp_replace({stripped}, '{_FINAL_SIGMA}', '\\1ς\\2\\3', 'g'))"


def _holder(col: str) -> str:
    s = f"regexp_replace(lower({col}), '[^a-z0-9{WS_CLASS[1:-1]}]', ' ', 'g')"
    s = f"regexp_replace({s}, '\\b(mr|mrs|ms|miss|dr)\\b', ' ', 'g')"
    s = f"regexp_replace({s}, '\\b[a-z]\\b', ' ', 'g')"
    s = f"regexp_replace({s}, '{WS_CLASS}+', ' ', 'g')"
    s = f"regexp_replace({s}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"
    return f"coalesce(nullif({s}, ''), 'missing')"


_ERROR_CASE = """CASE
    WHEN e IN ('', 'nan', 'none', 'missing') THEN 'none'
    WHEN contains(e, 'fraud') THEN 'fraud'
    WHEN contains(e, '3ds') THEN '3ds'
    WHEN contains(e, 'insufficient') THEN 'insuff'
    WHEN contains(e, 'do not honor') THEN 'dnh'
    WHEN contains(e, 'limit exceeded') THEN 'limit'
    WHEN contains(e, 'issuer decline') THEN 'issuer_decline'
    WHEN contains(e, 'cvv') THEN 'cvv'
    WHEN contains(e, 'card problem') THEN 'card_problem'
    WHEN contains(e, 'invalid') THEN 'invalid'
    WHEN contains(e, 'technical') THEN 'technical'
    WHEN e IN ('none', 'fraud', '3ds', 'insuff', 'dnh', 'limit', 'issuer_decline', 'cvv',
               'card_problem', 'invalid', 'technical', 'other') THEN e
    ELSE 'other' END"""

CLEAN_TRANSACTIONS_SQL = f"""
SELECT tx_id, id_user, timestamp_tr, amount, status, error_group, card_mask_hash, card_holder,
       card_holder_norm, transaction_type, card_country, payment_country,
       CAST(status = 'success' AS INTEGER) AS is_success,
       CAST(status = 'fail' AS INTEGER) AS is_fail,
       CAST(error_group = 'fraud' AS INTEGER) AS is_fraud_error
FROM (
  SELECT tx_id, id_user, timestamp_tr,
         coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END, 0.0) AS amount,
         status, {_ERROR_CASE} AS error_group, card_mask_hash, card_holder,
         {_holder('card_holder')} AS card_holder_norm,
         transaction_type, card_country, payment_country
  FROM (
    SELECT tx_id, id_user, timestamp_tr, CAST(amount AS DOUBLE) AS amount,
           {_clean('status')} AS status, {_clean('error_group')} AS e,
           {_clean('card_mask_hash')} AS card_mask_hash, {_clean('card_holder')} AS card_holder,
           {_clean('transaction_type')} AS transaction_type, {_clean('card_country')} AS card_country,
           {_clean('payment_country')} AS payment_country
    FROM payment_tx
  ) r
) c
"""

CLEAN_USERS_SQL = f"""
SELECT id_user, timestamp_reg, traffic_type, gender, reg_country, email,
       coalesce(nullif(CASE WHEN strpos(email, '@') > 0
                            THEN regexp_extract(email, '@([^@]*)$', 1) ELSE email END, ''),
                'missing') AS email_domain,
       traffic_type = 'organic' AS is_organic,
       CAST(is_fraud AS INTEGER) AS is_fraud
FROM (
  SELECT id_user, timestamp_reg, {_clean('traffic_type')} AS traffic_type, {_clean('gender')} AS gender,
         {_clean('reg_country')} AS reg_country, {_clean('email')} AS email, is_fraud
  FROM app_users
) u
"""


def _num(expr: str, name: str) -> str:
    return f"CASE WHEN ({expr}) IS NULL OR isnan({expr}) OR isinf({expr}) THEN -1 ELSE ({expr}) END AS {name}"


def _lastn(n: int) -> str:
    p = f"last{n}_"
    inside = f"rev <= {n}"
    return f"""
      count(*) FILTER (WHERE {inside}) AS {p}transactions_count,
      CAST(coalesce(sum(is_fail) FILTER (WHERE {inside}), 0) AS BIGINT) AS {p}fail_count,
      CAST(coalesce(sum(is_success) FILTER (WHERE {inside}), 0) AS BIGINT) AS {p}success_count,
      CAST(coalesce(sum(is_fraud_error) FILTER (WHERE {inside}), 0) AS BIGINT) AS {p}fraud_error_count,
      count(DISTINCT card_mask_hash) FILTER (WHERE {inside}) AS {p}unique_cards,
      count(DISTINCT card_holder_norm) FILTER (WHERE {inside}) AS {p}unique_holders,
      count(DISTINCT transaction_type) FILTER (WHERE {inside}) AS {p}unique_transactions_types"""


def _mode(col: str) -> str:
    return f"""(SELECT id_user, {col} AS top_{col} FROM (
        SELECT id_user, {col}, row_number() OVER (PARTITION BY id_user ORDER BY count(*) DESC, {col} ASC) AS k
        FROM seq GROUP BY id_user, {col}) WHERE k = 1)"""


def _peaks() -> str:
    parts = []
    for name, w in (("1h", 3600), ("6h", 21600), ("24h", 86400)):
        parts.append(f"""
      max(f_{name}) AS max_fails_in_{name}, max(c_{name}) AS max_unique_cards_in_{name}""")
    per_w = []
    for name, w in (("1h", 3600), ("6h", 21600), ("24h", 86400)):
        per_w.append(f"""
        CAST(coalesce(sum(b.is_fail) FILTER (WHERE b.sec >= a.sec - {w}), 0) AS BIGINT) AS f_{name},
        count(DISTINCT b.card_mask_hash) FILTER (WHERE b.sec >= a.sec - {w}) AS c_{name}""")
    return f"""(SELECT id_user, {','.join(parts)} FROM (
      SELECT a.id_user, a.rid, {','.join(per_w)}
      FROM timed a JOIN timed b ON a.id_user = b.id_user AND b.sec <= a.sec AND b.sec >= a.sec - 86400
      GROUP BY a.id_user, a.rid) GROUP BY id_user)"""


USER_FEATURES_SQL = f"""
WITH ctx AS ({CLEAN_TRANSACTIONS_SQL}),
cu AS ({CLEAN_USERS_SQL}),
seq AS (
  SELECT t.*, u.timestamp_reg, u.reg_country,
         row_number() OVER (PARTITION BY t.id_user ORDER BY t.timestamp_tr ASC NULLS LAST, t.tx_id) AS pos,
         row_number() OVER (PARTITION BY t.id_user ORDER BY t.timestamp_tr DESC NULLS FIRST, t.tx_id DESC) AS rev
  FROM ctx t LEFT JOIN cu u ON t.id_user = u.id_user
  WHERE t.id_user IS NOT NULL
),
seq2 AS (
  SELECT *,
    (epoch_us(timestamp_tr) - epoch_us(timestamp_reg)) / 1e6 AS age,
    (epoch_us(timestamp_tr) - epoch_us(lag(timestamp_tr) OVER w)) / 1e6 AS gap,
    CASE WHEN lag(card_holder_norm) OVER w IS NULL THEN 0
         ELSE CAST(lag(card_holder_norm) OVER w <> card_holder_norm AS INTEGER) END AS ch_h,
    CASE WHEN lag(transaction_type) OVER w IS NULL THEN 0
         ELSE CAST(lag(transaction_type) OVER w <> transaction_type AS INTEGER) END AS ch_t,
    CASE WHEN lag(payment_country) OVER w IS NULL THEN 0
         ELSE CAST(lag(payment_country) OVER w <> payment_country AS INTEGER) END AS ch_p
  FROM seq WINDOW w AS (PARTITION BY id_user ORDER BY pos)
),
timed AS (
  SELECT id_user, pos AS rid, CAST(floor(epoch_us(timestamp_tr) / 1000000) AS BIGINT) AS sec,
         is_fail, card_mask_hash
  FROM seq WHERE timestamp_tr IS NOT NULL
),
base AS (
  SELECT id_user,
    count(*) AS transaction_number,
    CAST(sum(is_success) AS BIGINT) AS success_count,
    CAST(sum(is_fail) AS BIGINT) AS fail_count,
    CAST(sum(is_fraud_error) AS BIGINT) AS antifraud_count,
    avg(amount) AS amount_mean, stddev_samp(amount) AS amount_std,
    min(amount) AS amount_min, max(amount) AS amount_max,
    count(DISTINCT card_mask_hash) AS unique_card_mask_hash_count,
    count(DISTINCT card_holder_norm) AS unique_card_holder_norm_count,
    count(DISTINCT error_group) AS unique_error_group_count,
    avg(coalesce(CAST(reg_country = card_country AS INTEGER), 0)) AS reg_vs_card_country_match_rate,
    avg(coalesce(CAST(reg_country = payment_country AS INTEGER), 0)) AS reg_vs_payment_country_match_rate,
    avg(CAST(card_country = payment_country AS INTEGER)) AS card_vs_payment_country_match_rate,
    min(age) AS first_transactions_after_reg_sec,
    max(age) AS last_transactions_after_reg_sec,
    avg(gap) AS from_last_transaction_mean,
    CAST(sum(ch_h) AS BIGINT) AS holder_norm_change_count,
    CAST(sum(ch_t) AS BIGINT) AS transaction_type_change_count,
    CAST(sum(ch_p) AS BIGINT) AS payment_country_change_count,
    count(*) FILTER (WHERE pos <= 5 OR age <= 3600) AS fs_transactions_count,
    CAST(coalesce(sum(is_fail) FILTER (WHERE pos <= 5 OR age <= 3600), 0) AS BIGINT) AS fs_fail_count,
    CAST(coalesce(sum(is_fraud_error) FILTER (WHERE pos <= 5 OR age <= 3600), 0) AS BIGINT) AS fs_fraud_error_count,
    {_lastn(10)},
    {_lastn(20)}
  FROM seq2 GROUP BY id_user
),
d AS (
  SELECT b.*,
    CAST(fail_count AS DOUBLE) / transaction_number AS fail_rate,
    CAST(success_count AS DOUBLE) / transaction_number AS success_rate,
    CAST(antifraud_count AS DOUBLE) / transaction_number AS fraud_error_rate,
    fail_count / (greatest(coalesce(last_transactions_after_reg_sec - first_transactions_after_reg_sec, 0), 1) / 3600.0)
      AS fails_per_hour_active,
    ((1 - reg_vs_card_country_match_rate) + (1 - reg_vs_payment_country_match_rate)
      + (1 - card_vs_payment_country_match_rate)) / 3 AS country_contradiction_score,
    CASE WHEN success_count <> 0 THEN CAST(fail_count AS DOUBLE) / success_count ELSE 0 END
      AS fail_before_success_pressure,
    CASE WHEN success_count <> 0 THEN CAST(unique_card_mask_hash_count AS DOUBLE) / success_count ELSE 0 END
      AS card_pressure_contradiction,
    CASE WHEN unique_card_mask_hash_count <> 0
         THEN CAST(unique_card_holder_norm_count AS DOUBLE) / unique_card_mask_hash_count ELSE 0 END
      AS holder_per_card_ratio,
    CASE WHEN unique_card_holder_norm_count <> 0
         THEN CAST(unique_card_mask_hash_count AS DOUBLE) / unique_card_holder_norm_count ELSE 0 END
      AS card_per_holder_ratio,
    CAST(fs_fail_count AS DOUBLE) / fs_transactions_count AS fs_fail_rate,
    CAST(fs_fraud_error_count AS DOUBLE) / fs_transactions_count AS fs_fraud_error_rate,
    CAST(last10_fail_count AS DOUBLE) / last10_transactions_count AS last10_fail_rate,
    CAST(last10_fraud_error_count AS DOUBLE) / last10_transactions_count AS last10_fraud_error_rate,
    CAST(last20_fail_count AS DOUBLE) / last20_transactions_count AS last20_fail_rate,
    CAST(last20_fraud_error_count AS DOUBLE) / last20_transactions_count AS last20_fraud_error_rate,
    last10_fail_count + 2.0 * last10_fraud_error_count + last10_unique_cards AS last10_burst_pressure,
    last20_fail_count + 2.0 * last20_fraud_error_count + last20_unique_cards AS last20_burst_pressure
  FROM base b
),
e AS (
  SELECT d.*,
    country_contradiction_score * fail_before_success_pressure AS geo_card_fail_interaction,
    country_contradiction_score * unique_card_holder_norm_count AS geo_holder_interaction,
    transaction_type_change_count * fail_before_success_pressure AS transaction_type_fail_interaction,
    me.top_error_group, mt.top_transaction_type, mp.top_payment_country, mc.top_card_country,
    coalesce(pk.max_fails_in_1h, 0) AS max_fails_in_1h,
    coalesce(pk.max_unique_cards_in_1h, 0) AS max_unique_cards_in_1h,
    coalesce(pk.max_fails_in_6h, 0) AS max_fails_in_6h,
    coalesce(pk.max_unique_cards_in_6h, 0) AS max_unique_cards_in_6h,
    coalesce(pk.max_fails_in_24h, 0) AS max_fails_in_24h,
    coalesce(pk.max_unique_cards_in_24h, 0) AS max_unique_cards_in_24h,
    coalesce(u.traffic_type, 'missing') AS traffic_type, coalesce(u.gender, 'missing') AS gender,
    coalesce(u.reg_country, 'missing') AS reg_country, coalesce(u.email_domain, 'missing') AS email_domain,
    coalesce(u.is_organic, false) AS is_organic
  FROM d
  JOIN {_mode('error_group')} me USING (id_user)
  JOIN {_mode('transaction_type')} mt USING (id_user)
  JOIN {_mode('payment_country')} mp USING (id_user)
  JOIN {_mode('card_country')} mc USING (id_user)
  LEFT JOIN {_peaks()} pk USING (id_user)
  LEFT JOIN cu u USING (id_user)
)
SELECT id_user,
  transaction_number, success_count, fail_count, antifraud_count,
  {_num('amount_mean', 'amount_mean')}, {_num('amount_std', 'amount_std')},
  {_num('amount_min', 'amount_min')}, {_num('amount_max', 'amount_max')},
  unique_card_mask_hash_count, unique_card_holder_norm_count, unique_error_group_count,
  {_num('reg_vs_card_country_match_rate', 'reg_vs_card_country_match_rate')},
  {_num('reg_vs_payment_country_match_rate', 'reg_vs_payment_country_match_rate')},
  {_num('card_vs_payment_country_match_rate', 'card_vs_payment_country_match_rate')},
  {_num('first_transactions_after_reg_sec', 'first_transactions_after_reg_sec')},
  {_num('last_transactions_after_reg_sec', 'last_transactions_after_reg_sec')},
  {_num('from_last_transaction_mean', 'from_last_transaction_mean')},
  {_num('fail_rate', 'fail_rate')}, {_num('success_rate', 'success_rate')},
  {_num('fraud_error_rate', 'fraud_error_rate')},
  {_num('fails_per_hour_active', 'fails_per_hour_active')},
  {_num('country_contradiction_score', 'country_contradiction_score')},
  {_num('fail_before_success_pressure', 'fail_before_success_pressure')},
  {_num('card_pressure_contradiction', 'card_pressure_contradiction')},
  {_num('geo_card_fail_interaction', 'geo_card_fail_interaction')},
  {_num('geo_holder_interaction', 'geo_holder_interaction')},
  {_num('holder_per_card_ratio', 'holder_per_card_ratio')},
  {_num('card_per_holder_ratio', 'card_per_holder_ratio')},
  holder_norm_change_count, transaction_type_change_count, payment_country_change_count,
  {_num('transaction_type_fail_interaction', 'transaction_type_fail_interaction')},
  top_error_group, top_transaction_type, top_payment_country, top_card_country,
  fs_transactions_count, fs_fail_count, fs_fraud_error_count,
  {_num('fs_fail_rate', 'fs_fail_rate')}, {_num('fs_fraud_error_rate', 'fs_fraud_error_rate')},
  last10_transactions_count, last10_fail_count, last10_success_count, last10_fraud_error_count,
  last10_unique_cards, last10_unique_holders, last10_unique_transactions_types,
  {_num('last10_fail_rate', 'last10_fail_rate')}, {_num('last10_fraud_error_rate', 'last10_fraud_error_rate')},
  last20_transactions_count, last20_fail_count, last20_success_count, last20_fraud_error_count,
  last20_unique_cards, last20_unique_holders, last20_unique_transactions_types,
  {_num('last20_fail_rate', 'last20_fail_rate')}, {_num('last20_fraud_error_rate', 'last20_fraud_error_rate')},
  {_num('last10_burst_pressure', 'last10_burst_pressure')},
  {_num('last20_burst_pressure', 'last20_burst_pressure')},
  max_fails_in_1h, max_unique_cards_in_1h, max_fails_in_6h, max_unique_cards_in_6h,
  max_fails_in_24h, max_unique_cards_in_24h,
  traffic_type, gender, reg_country, email_domain, is_organic
FROM e
"""


def family_sql(columns: list[str]) -> str:
    """A projection of the feature-table oracle onto a family's columns."""
    return f"SELECT id_user, {', '.join(columns)} FROM ({USER_FEATURES_SQL}) f"


TOP_BURST_USERS_SQL = f"""
SELECT id_user, last20_burst_pressure, last20_fail_count, last20_fraud_error_count, last20_unique_cards
FROM ({USER_FEATURES_SQL}) f
ORDER BY last20_burst_pressure DESC, id_user ASC
LIMIT 20
"""

OUTCOME_COUNTS_SQL = family_sql(
    ["transaction_number", "success_count", "fail_count", "antifraud_count",
     "fail_rate", "success_rate", "fraud_error_rate"])
AMOUNT_STATS_SQL = family_sql(["amount_mean", "amount_std", "amount_min", "amount_max"])
DISTINCT_COUNTS_SQL = family_sql(
    ["unique_card_mask_hash_count", "unique_card_holder_norm_count", "unique_error_group_count",
     "holder_per_card_ratio", "card_per_holder_ratio"])
COUNTRY_MATCH_RATES_SQL = family_sql(
    ["reg_vs_card_country_match_rate", "reg_vs_payment_country_match_rate",
     "card_vs_payment_country_match_rate", "country_contradiction_score"])
TIMING_STATS_SQL = family_sql(
    ["first_transactions_after_reg_sec", "last_transactions_after_reg_sec",
     "from_last_transaction_mean", "fails_per_hour_active"])
TOP_CATEGORIES_SQL = family_sql(
    ["top_error_group", "top_transaction_type", "top_payment_country", "top_card_country"])
FIRST_SESSION_STATS_SQL = family_sql(
    ["fs_transactions_count", "fs_fail_count", "fs_fraud_error_count", "fs_fail_rate",
     "fs_fraud_error_rate"])
LAST_N_STATS_SQL = family_sql(
    [f"last{n}_{c}" for n in (10, 20) for c in (
        "transactions_count", "fail_count", "success_count", "fraud_error_count", "unique_cards",
        "unique_holders", "unique_transactions_types", "fail_rate", "fraud_error_rate")]
    + ["last10_burst_pressure", "last20_burst_pressure"])
CHANGE_COUNTS_SQL = family_sql(
    ["holder_norm_change_count", "transaction_type_change_count", "payment_country_change_count"])
PRESSURE_RATIOS_SQL = family_sql(
    ["fail_before_success_pressure", "card_pressure_contradiction", "geo_card_fail_interaction",
     "geo_holder_interaction", "transaction_type_fail_interaction"])
PEAK_FAILURES_SQL = family_sql(["max_fails_in_1h", "max_fails_in_6h", "max_fails_in_24h"])
PEAK_DISTINCT_CARDS_SQL = family_sql(
    ["max_unique_cards_in_1h", "max_unique_cards_in_6h", "max_unique_cards_in_24h"])
