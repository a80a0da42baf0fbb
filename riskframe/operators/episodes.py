"""What follows what in each user's payments: recovered declines and card-testing episodes.

Both look along a user's history, which may hold a large share of the log.  So the work is done inside
(user, day) blocks, and one summary row per day carries times from one day to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import cleaning as C
from riskframe.operators.features import BLOCK, event_blocks
from riskframe.operators.sequences import number_events

RECOVERY_SECONDS = 24 * 3600
EPISODE_GAP_SECONDS = 600
EPISODE_CARDS = 3


def _timed(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("id_user").isNotNull() & F.col("timestamp_tr").isNotNull())


def decline_recovery(tx: DataFrame, within_seconds: int = RECOVERY_SECONDS) -> DataFrame:
    """Per decline reason: failed payments, and those followed by a success of the same user in time.

    ``tx`` is cleaned and holds each tx_id once.  A success at the very time of the failure does not count.
    """
    rows = event_blocks(_timed(tx)).withColumn("us", C.micros(F.col("timestamp_tr")))
    success = F.when(F.col("is_success") == 1, F.col("us"))
    # Backwards in time, so that the frame grows: all rows at least a microsecond later.
    later = Window.partitionBy(*BLOCK).orderBy(F.desc("us")).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.select(*BLOCK, "us", "is_fail", "error_group", F.min(success).over(later).alias("same_day"), success.alias("success"))
    next_days = Window.partitionBy("id_user").orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*BLOCK).agg(F.min("success").alias("first")).withColumn("next_day", F.min("first").over(next_days))
    fails = rows.filter("is_fail = 1").join(days.drop("first"), BLOCK)
    seconds = (F.coalesce("same_day", "next_day") - F.col("us")) / F.lit(1e6)
    found = fails.select("error_group", F.when(seconds <= within_seconds, seconds).alias("seconds"))
    return found.groupBy("error_group").agg(F.count(F.lit(1)).alias("n_fail"), F.count("seconds").alias("n_recovered"),
                                            F.avg("seconds").alias("mean")).select(
        "error_group", "n_fail", "n_recovered", (F.col("n_recovered") / F.col("n_fail")).alias("recovery_rate"),
        F.col("mean").alias("mean_seconds_to_success"))


def card_testing_episodes(tx: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS, min_cards: int = EPISODE_CARDS) -> DataFrame:
    """Runs of one user's payments in quick succession that try at least ``min_cards`` cards.

    ``tx`` is cleaned and holds each tx_id once.  Cards are counted by (episode, card) first, as an
    automated attack can put any number of payments into one episode.
    """
    rows = event_blocks(number_events(_timed(tx)))
    gap = C.seconds_between(F.col("timestamp_tr"), F.col("prev_timestamp_tr"))
    starts = F.when(gap.isNull() | (gap > gap_seconds), F.col("timestamp_tr"))
    so_far = Window.partitionBy(*BLOCK).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("start", starts).withColumn("started_today", F.max("start").over(so_far))
    earlier = Window.partitionBy("id_user").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*BLOCK).agg(F.max("start").alias("last")).withColumn("started_before", F.max("last").over(earlier))
    rows = rows.join(days.drop("last"), BLOCK).withColumn("started_at", F.coalesce("started_today", "started_before"))

    amount = F.when(F.col("is_success") == 1, F.col("amount")).otherwise(0.0)
    by_card = rows.groupBy("id_user", "started_at", "card_mask_hash").agg(
        F.max("timestamp_tr").alias("ended_at"), F.count(F.lit(1)).alias("n_tx"), F.sum("is_fail").alias("n_fail"),
        F.sum("is_success").alias("n_success"), F.sum(amount).alias("success_amount"))
    card = ~F.col("card_mask_hash").isin(C.MISSING, "")
    episodes = by_card.groupBy("id_user", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("n_tx").alias("n_tx"), F.count_if(card).alias("n_cards"),
        F.sum("n_fail").alias("n_fail"), F.sum("n_success").alias("n_success"),
        F.count_if(card & (F.col("n_success") > 0)).alias("n_cards_accepted"), F.sum("success_amount").alias("success_amount"))
    return episodes.filter(F.col("n_cards") >= min_cards)
