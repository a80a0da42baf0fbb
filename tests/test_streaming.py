import os
from types import SimpleNamespace

import pytest
from pyspark.sql import Row
from riskframe.streaming.spikes import HourlyFails
from riskframe.operators.features_sql import _clean

NEW_CARDS_SQL = f"""
SELECT id_user, card_mask_hash, min(timestamp_tr) AS first_seen_at, min(ingested_at) AS first_ingested_at,
  count(*) AS n_tx
FROM (SELECT id_user, {_clean('card_mask_hash')} AS card_mask_hash, timestamp_tr,
             ingested_at FROM payment_tx) t
WHERE id_user IS NOT NULL AND card_mask_hash <> 'missing' GROUP BY 1, 2
"""

FAIL_SPIKES_SQL = f"""
SELECT id_user, date_trunc('hour', timestamp_tr) AS window_start,
  date_trunc('hour', timestamp_tr) + INTERVAL 1 HOUR AS window_end,
  count(*) AS fail_count, count(DISTINCT card) AS n_cards
FROM (SELECT id_user, timestamp_tr, ingested_at, {_clean('status')} AS status,
             {_clean('card_mask_hash')} AS card FROM payment_tx) t
WHERE id_user IS NOT NULL AND timestamp_tr IS NOT NULL AND status = 'fail'
  AND epoch_us(ingested_at) - epoch_us(timestamp_tr) <= CAST(21600000000 AS BIGINT)
GROUP BY 1, 2 HAVING count(*) >= 3
"""


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_an_hour_is_counted_from_plain_rows():
    """Two batches for one hour with made-up state: one timer, and one spike when it fires."""
    kept, timers = [None], []
    state = SimpleNamespace(get=lambda: kept[0], update=lambda v: kept.__setitem__(0, v), clear=lambda: kept.__setitem__(0, None))
    hour = HourlyFails()
    hour.init(SimpleNamespace(getValueState=lambda *_: state, registerTimer=timers.append))
    for cards in ("ab", "a"):
        assert list(hour.handleInputRows((5, 7_200_000_000), iter([Row(card=c) for c in cards]), None)) == []
    assert timers == [(7200 + 7 * 3600) * 1000]
    assert list(hour.handleExpiredTimer((5, 7_200_000_000), None, None)) == [Row(id_user=5, start=7_200_000_000, fail_count=3, n_cards=2)]
    assert kept == [None]
