"""Failure spikes: users with several failed payments within one clock hour, from state with timers.

State holds one entry per user and open hour.  Time is told by arrival, so that a payment dated in the future
closes nothing.  A timer fires when nothing that still counts can arrive for an hour any more; the
hour is then reported, if it is a spike, and leaves the state.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from riskframe.functions import cleaning as C

HOUR = 3600
LATE_SECONDS = 6 * HOUR
MIN_FAILS = 3
#: How far rows may stray from the order of their arrival times; hours close so much later.
DISORDER = "1 hour"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_COUNTS = "cards array<string>, fails array<long>"
_HOURS = "id_user long, start long, fail_count long, n_cards long"


class HourlyFails(StatefulProcessor):
    """Failed payments by card, for one user and hour, which is told by the microsecond it starts.

    Most hours have a row or two, so it works on plain rows; a data frame for each would take longer than the counting.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getValueState("counts", _COUNTS)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self.counts.get()
        if known is None:
            self.handle.registerTimer(key[1] // 1000 + (HOUR + LATE_SECONDS) * 1000)
        total = Counter(dict(zip(*known)) if known else {})
        total.update(row.card for row in rows)
        self.counts.update((list(total), list(total.values())))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        cards, fails = self.counts.get()
        self.counts.clear()
        if sum(fails) >= MIN_FAILS:
            yield Row(id_user=key[0], start=key[1], fail_count=sum(fails), n_cards=len(cards))

    def close(self) -> None:
        pass


def closed_hours(tx: DataFrame) -> DataFrame:
    """A stream of spikes, each once, when its hour can no longer change."""
    late = C.seconds_between(F.col("ingested_at"), F.col("timestamp_tr")) > LATE_SECONDS
    fails = tx.withWatermark("ingested_at", DISORDER).filter(
        F.col("id_user").isNotNull() & ~late & (C.normalize_text(F.col("status")) == "fail"))
    fails = fails.select("id_user", C.micros(F.date_trunc("hour", "timestamp_tr")).alias("start"),
                         C.normalize_text(F.col("card_mask_hash")).alias("card"), "ingested_at")
    hours = fails.groupBy("id_user", "start").transformWithState(HourlyFails(), _HOURS, "append", "EventTime")
    return hours.select("id_user", _window_start("start"), "fail_count", "n_cards")


def _window_start(start: str) -> Column:
    return F.timestamp_micros(start).alias("window_start")


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Spikes of the hours that are still in the state of a stopped stream."""
    state = spark.read.format("statestore").option("stateVarName", "counts").load(checkpoint)
    fails = F.aggregate("value.fails", F.lit(0).cast("long"), lambda a, n: a + n)
    hours = state.select("key.id_user", _window_start("key.start"), fails.alias("fail_count"), F.size("value.cards").cast("long").alias("n_cards"))
    return hours.filter(F.col("fail_count") >= MIN_FAILS)


@contextmanager
def timers(spark: SparkSession) -> Iterator[None]:
    """State with timers needs the RocksDB store; the session's own choice is put back afterwards."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)
