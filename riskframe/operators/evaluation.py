"""Evaluation of fraud scores: thresholds, cohorts, log loss and review exports.

Every function takes a ``scored`` DataFrame with ``id_user``, ``is_fraud``
(0/1) and a ``score`` in [0, 1], whatever model or rule produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import cleaning as C
from riskframe.operators.joins import attach_user_attributes
from riskframe.operators.ranks import ranked
from riskframe.operators.sequences import number_events

# The decision thresholds searched: i / 100 for i = 1..98.
THRESHOLD_STEPS = 98
LOG_CLIP = 1e-15


def threshold_grid(spark, steps: int = THRESHOLD_STEPS) -> DataFrame:
    return spark.range(1, steps + 1).select((F.col("id") / F.lit(100.0)).alias("threshold"), F.col("id").alias("step"))


def threshold_sweep(scored: DataFrame, steps: int = THRESHOLD_STEPS) -> DataFrame:
    """tp, fp, fn and F1 at each threshold t = i / 100 (prediction: score >= t).

    One pass over the users: each falls in the cut ``c``, the largest step
    with c / 100 <= score, so it is flagged at every step <= c.  The per-cut
    class counts (at most ``steps`` + 1 rows) are summed from the top of the
    grid down to give each threshold's confusion counts.
    """
    spark = scored.sparkSession
    valid = scored.filter(F.col("score").isNotNull() & ~F.isnan("score"))
    raw = F.floor(F.col("score") * 100).cast("long")
    cut = (
        F.when(F.col("score") >= (raw + 1) / F.lit(100.0), raw + 1)
        .when(F.col("score") < raw / F.lit(100.0), raw - 1)
        .otherwise(raw)
    )
    cut = F.least(F.greatest(cut, F.lit(0)), F.lit(steps))
    hist = valid.groupBy(cut.alias("cut")).agg(
        F.count_if(F.col("is_fraud") == 1).alias("pos"), F.count_if(F.col("is_fraud") == 0).alias("neg")
    )
    positives = valid.agg(F.count_if(F.col("is_fraud") == 1)).scalar()
    grid = threshold_grid(spark, steps)
    per_step = grid.join(hist, grid.step == hist.cut, "left").select(
        "threshold", "step",
        F.coalesce(F.col("pos"), F.lit(0)).alias("pos"), F.coalesce(F.col("neg"), F.lit(0)).alias("neg"),
    )
    # The grid has ``steps`` rows, so one ordered window over it is cheap.
    down = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    out = per_step.select(
        "threshold",
        F.sum("pos").over(down).cast("long").alias("tp"),
        F.sum("neg").over(down).cast("long").alias("fp"),
    )
    out = out.withColumn("fn", (positives - F.col("tp")).cast("long"))
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return out.select(
        "threshold", "tp", "fp", "fn",
        F.when(den == 0, F.lit(0.0)).otherwise(2.0 * F.col("tp") / den).alias("f1"),
    )


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The threshold with the highest F1; the lowest threshold wins ties."""
    return sweep.orderBy(F.desc("f1"), F.asc("threshold")).limit(1).select("threshold", "f1")


def apply_threshold(scored: DataFrame, threshold: float | DataFrame, col: str = "pred") -> DataFrame:
    """Prediction 1 when score >= threshold; a NaN or null score is never flagged."""
    t = threshold if isinstance(threshold, (int, float)) else threshold.select("threshold").scalar()
    ok = F.col("score").isNotNull() & ~F.isnan("score")
    return scored.withColumn(col, (ok & (F.col("score") >= t)).cast("int"))


def cohort_label(pred: str = "pred") -> F.Column:
    return (
        F.when((F.col("is_fraud") == 1) & (F.col(pred) == 0), F.lit("missed"))
        .when((F.col("is_fraud") == 1) & (F.col(pred) == 1), F.lit("caught"))
        .when((F.col("is_fraud") == 0) & (F.col(pred) == 1), F.lit("false_positive"))
    )


def error_cohorts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Missed, caught and falsely flagged users, each ranked by score (highest first, ties by user)."""
    df = apply_threshold(scored, threshold).withColumn("cohort", cohort_label()).filter(F.col("cohort").isNotNull())
    return ranked(df, [F.desc("score"), F.asc("id_user")], "cohort").select(
        "id_user", "cohort", "score", F.col("rank").cast("int").alias("rank_in_cohort")
    )


def cohort_counts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    df = apply_threshold(scored, threshold)
    return df.agg(
        F.count_if((F.col("is_fraud") == 1) & (F.col("pred") == 0)).alias("missed"),
        F.count_if((F.col("is_fraud") == 1) & (F.col("pred") == 1)).alias("caught"),
        F.count_if((F.col("is_fraud") == 0) & (F.col("pred") == 1)).alias("false_positive"),
        F.count_if(F.col("pred") == 1).alias("flagged"),
    )


def validation_logloss(scored: DataFrame, clip: float = LOG_CLIP) -> DataFrame:
    """Per fold: users and mean -ln(p of the true class), p clipped to [clip, 1 - clip]."""
    p = F.when(F.col("is_fraud") == 1, F.col("score")).otherwise(F.lit(1.0) - F.col("score"))
    p = F.least(F.greatest(p, F.lit(clip)), F.lit(1.0 - clip))
    return scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg(-F.log(p)).alias("logloss")
    )


REVIEW_COLUMNS = [
    "id_user", "tx_order", "tx_id", "timestamp_tr", "prev_timestamp_tr", "minutes_since_prev_tx", "amount",
    "status", "error_group", "card_mask_hash", "card_holder", "card_holder_norm", "transaction_type",
    "card_country", "payment_country", "timestamp_reg", "traffic_type", "gender", "reg_country", "email",
    "is_fraud", "score", "pred",
]


def false_positive_review(tx_clean: DataFrame, users_clean: DataFrame, scored: DataFrame,
                          threshold: float = 0.5) -> DataFrame:
    """Every transaction of each falsely flagged user, with profile, score and timeline.

    The log is cut to the cohort by a join that spreads each user's rows over tasks.  Names are normalised
    afterwards, so that they are neither worked out nor sent for other users.
    """
    flagged = apply_threshold(scored, threshold).filter((F.col("is_fraud") == 0) & (F.col("pred") == 1))
    fp = flagged.select("id_user", "score", "pred")
    prof = users_clean.select("id_user", "timestamp_reg", "traffic_type", "gender", "reg_country", "email", "is_fraud")
    log = tx_clean.drop("card_holder_norm")
    rows = number_events(attach_user_attributes(log, fp.join(prof, "id_user", "left")).filter("pred = 1"))
    rows = rows.withColumn("card_holder_norm", C.normalize_holder(F.col("card_holder")))
    rows = rows.withColumn(
        "minutes_since_prev_tx",
        C.seconds_between(F.col("timestamp_tr"), F.col("prev_timestamp_tr")) / F.lit(60.0),
    ).withColumnRenamed("position", "tx_order")
    return rows.select(*REVIEW_COLUMNS)


def order_review(review: DataFrame) -> DataFrame:
    return review.orderBy(F.desc("score"), F.asc("id_user"), F.asc_nulls_last("timestamp_tr"), F.asc("tx_id"))


def retune_threshold(scored: DataFrame, target_precision: float = 0.9,
                     target_flag_rate: float | None = None, steps: int = THRESHOLD_STEPS) -> DataFrame:
    """Cut-offs for a new learner that keep the meaning of a fixed 0.9 cut-off.

    A probability cut-off does not carry over between learners with different
    calibration.  Two replacements are read off the threshold grid:
    ``precision`` is the smallest threshold whose precision reaches
    ``target_precision`` (the share of flagged users that are fraud, which
    a 0.9 cut-off aims at); ``flag_rate`` is the threshold whose share of
    flagged users is closest to ``target_flag_rate`` (by default the fraud
    prevalence).  One row per method.
    """
    sweep = threshold_sweep(scored, steps)
    n = scored.filter(F.col("score").isNotNull() & ~F.isnan("score")).select(F.count(F.lit(1))).scalar()
    prevalence = scored.select(F.avg(F.col("is_fraud").cast("double"))).scalar()
    target_rate = F.lit(target_flag_rate) if target_flag_rate is not None else prevalence
    grid = sweep.select(
        "threshold", "tp", "fp", "fn",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
        ((F.col("tp") + F.col("fp")) / n.cast("double")).alias("flag_rate"),
    )
    by_precision = grid.withColumn(
        "_k", F.struct((F.coalesce(F.col("precision"), F.lit(0.0)) < target_precision).alias("miss"),
                       F.when(F.coalesce(F.col("precision"), F.lit(0.0)) < target_precision,
                              -F.coalesce(F.col("precision"), F.lit(0.0))).otherwise(F.col("threshold")).alias("v"))
    ).orderBy("_k").limit(1).drop("_k").withColumn("method", F.lit("precision"))
    by_rate = grid.orderBy(F.abs(F.col("flag_rate") - target_rate), "threshold").limit(1).withColumn(
        "method", F.lit("flag_rate")
    )
    cols = ["method", "threshold", "precision", "recall", "flag_rate", "tp", "fp", "fn"]
    return by_precision.select(*cols).unionByName(by_rate.select(*cols))
