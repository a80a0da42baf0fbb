"""Per-user behavioural features, one family per function.

Every family returns one row per ``id_user`` of the cleaned log.  The input
``tx`` is the cleaned log restricted to rows with a user id
(:func:`prepare_transactions`); ``users`` is the cleaned user table.

Scale notes.  One account may hold a large share of all rows, so no family
sorts a user's raw rows inside one task:

* plain aggregates (counts, sums, moments, modes) aggregate partially on the
  map side, and distinct cards and holders are counted by (user, value) first;
* the first five and last twenty rows come from ``row_number() <= k``,
  which Spark plans as a partial per-group limit before the shuffle;
* change counts sort blocks of four weeks of a user and then compare neighbouring
  blocks, from one summary row per block (:func:`event_blocks`);
* rolling-window peaks are found inside the same blocks, to which the last rows of
  the block before are copied, so the log is sent once and its events never are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.functions import cleaning as C
from riskframe.operators.clean import clean_transactions, clean_users
from riskframe.operators.joins import attach_user_attributes
from riskframe.session import stored

US = 1_000_000
DAY = 86_400
# Time that a block of one user's rows spans; no rolling window is longer.
PERIOD = 28 * DAY
FIRST_SESSION_ROWS = 5
FIRST_SESSION_SECONDS = 3600
LAST_N_SIZES = (10, 20)
PEAK_WINDOWS = (("1h", 3600), ("6h", 21600), ("24h", 86400))
# Untimed rows are ordered by tx_id; a block holds this many ids.
UNTIMED_BLOCK = 1_000_000


def prepare_transactions(tx_raw: DataFrame) -> DataFrame:
    """Cleaned log rows that carry a user id (rows without one feed no user)."""
    return clean_transactions(tx_raw).filter(F.col("id_user").isNotNull())


def prepare_users(users_raw: DataFrame) -> DataFrame:
    return clean_users(users_raw)


def with_packed_cards(tx: DataFrame) -> DataFrame:
    """The log with each card as bytes, for steps that only tell cards apart.

    Hexadecimal digests take half their length.  The last byte tells them from other texts, so different cards stay different.
    """
    card = F.col("card_mask_hash")
    packed = F.when(card.rlike("^([0-9a-f]{2})+$"), F.concat(F.unhex(card), F.lit(bytearray([1]))))
    return tx.withColumn("card_mask_hash", packed.otherwise(F.concat(card.cast("binary"), F.lit(bytearray([0])))))


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _zero_if_no_divisor(num: Column, den: Column) -> Column:
    return F.when(den != 0, _ratio(num, den)).otherwise(F.lit(0.0))


def _distinct(c: Column) -> Column:
    return F.size(F.collect_set(c)).cast("long")


# Event order within a user: time ascending with untimed rows last, then tx_id.
EVENT_ORDER = ("timestamp_tr", "tx_id")


# ---------------------------------------------------------------------------
# Aggregates over all of a user's rows (no user attributes needed)
# ---------------------------------------------------------------------------

def log_aggregates(tx: DataFrame) -> DataFrame:
    """Counts, amounts, error groups, modes and time range; none of these grows with a user's rows."""
    ts = C.micros(F.col("timestamp_tr"))
    # One bit per error group: a set of texts would take many times as much in the shuffle.
    group_bit = F.pow(F.lit(2), F.array_position(F.lit(C.ERROR_GROUPS), F.col("error_group"))).cast("int")
    return tx.groupBy("id_user").agg(
        F.count(F.lit(1)).alias("transaction_number"),
        F.sum("is_success").cast("long").alias("success_count"),
        F.sum("is_fail").cast("long").alias("fail_count"),
        F.sum("is_fraud_error").cast("long").alias("antifraud_count"),
        F.avg("amount").alias("amount_mean"),
        F.stddev_samp("amount").alias("amount_std"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
        F.bit_count(F.bit_or(group_bit)).cast("long").alias("unique_error_group_count"),
        F.avg(C.flag(F.col("card_country") == F.col("payment_country"))).alias(
            "card_vs_payment_country_match_rate"
        ),
        F.mode("error_group", True).alias("top_error_group"),
        F.mode("transaction_type", True).alias("top_transaction_type"),
        F.mode("payment_country", True).alias("top_payment_country"),
        F.mode("card_country", True).alias("top_card_country"),
        F.min(ts).alias("first_ts_us"),
        F.max(ts).alias("last_ts_us"),
        F.count(ts).alias("n_timed"),
    )


DISTINCT_SOURCES = (
    ("card_mask_hash", "unique_card_mask_hash_count"),
    ("card_holder_norm", "unique_card_holder_norm_count"),
)


def distinct_aggregates(values: DataFrame) -> DataFrame:
    """Numbers of distinct cards and holders per user, from rows of (id_user, source, value).

    A user can have any number of them, so they are counted in two steps: by value, then by user.
    """
    single = values.groupBy("id_user", "source", "value").agg(F.count(F.lit(1)).alias("rows"))
    return single.groupBy("id_user").agg(
        *[F.count_if(F.col("source") == i).alias(name) for i, (_, name) in enumerate(DISTINCT_SOURCES)]
    )


def distinct_values(tx: DataFrame) -> DataFrame:
    """Each row's card and holder as (id_user, source, value)."""
    pairs = F.array(*[F.struct(F.lit(i).alias("source"), F.col(c).alias("value")) for i, (c, _) in enumerate(DISTINCT_SOURCES)])
    return tx.select("id_user", F.inline(pairs))


# ---------------------------------------------------------------------------
# Aggregates relative to the user's registration row
# ---------------------------------------------------------------------------

REGISTRATION_INPUTS = ["id_user", "tx_id", "timestamp_tr", "card_country", "payment_country", "is_fail", "is_fraud_error"]


def registration_aggregates(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Country agreement with the registration country and first-hour activity.

    Needs the user's registration time and country on every row, so this is
    the one family that joins the log to the user table row by row.
    """
    profile = users.select("id_user", "timestamp_reg", "reg_country")
    enriched = attach_user_attributes(tx.select(*REGISTRATION_INPUTS), profile)
    early = C.seconds_between(F.col("timestamp_tr"), F.col("timestamp_reg")) <= FIRST_SESSION_SECONDS
    early = F.coalesce(early, F.lit(False))
    return enriched.groupBy("id_user").agg(
        F.avg(C.flag(F.col("reg_country") == F.col("card_country"))).alias(
            "reg_vs_card_country_match_rate"
        ),
        F.avg(C.flag(F.col("reg_country") == F.col("payment_country"))).alias(
            "reg_vs_payment_country_match_rate"
        ),
        F.count_if(early).alias("fs_early_count"),
        F.sum(F.when(early, F.col("is_fail")).otherwise(0)).cast("long").alias("fs_early_fail"),
        F.sum(F.when(early, F.col("is_fraud_error")).otherwise(0)).cast("long").alias(
            "fs_early_fraud"
        ),
    )


def registration_totals(blocks: DataFrame, users: DataFrame) -> DataFrame:
    """The :func:`registration_aggregates` from block summaries, so that no log row is joined to the user table.

    A large user table makes the join send every block, so each moment goes as one number (its time, then two
    bits for its flags), and countries go as a list of names and one of counts.
    """
    total = lambda items, value: F.aggregate(items, F.lit(0).cast("long"), lambda a, x: a + value(x))
    of = lambda c: F.filter("categories", lambda x: x["category"] == CATEGORIES.index(c))
    rows = blocks.select(
        "id_user",
        F.transform("moments", lambda m: m["at"] * 4 + m["is_fail"] * 2 + m["is_fraud_error"]).alias("moments"),
        total(of("card_country"), lambda x: x["rows"]).alias("n"),
        *[F.transform(of(c), lambda x: x["value"]).alias(c) for c in COUNTRIES],
        *[F.transform(of(c), lambda x: x["rows"]).alias(f"{c}_rows") for c in COUNTRIES],
    ).join(users.select("id_user", "timestamp_reg", "reg_country"), "id_user", "left")
    limit = C.micros(F.col("timestamp_reg")) + FIRST_SESSION_SECONDS * US
    early = F.filter("moments", lambda m: F.shiftright(m, 2) <= limit)
    home = lambda c: F.nullif(F.array_position(c, F.col("reg_country")), F.lit(0)).cast("int")
    rows = rows.select(
        "id_user", "n",
        *[F.coalesce(F.element_at(f"{c}_rows", home(c)), F.lit(0)).alias(c) for c in COUNTRIES],
        F.when(limit.isNotNull(), early).alias("early"),
    )
    summed = lambda value: F.coalesce(F.sum(total(F.col("early"), value)), F.lit(0)).cast("long")
    return rows.groupBy("id_user").agg(
        *[_ratio(F.sum(c), F.sum("n")).alias(f"reg_vs_{c}_match_rate") for c in COUNTRIES],
        summed(lambda m: F.lit(1)).alias("fs_early_count"),
        summed(lambda m: F.shiftright(m, 1).bitwiseAND(1)).alias("fs_early_fail"),
        summed(lambda m: m.bitwiseAND(1)).alias("fs_early_fraud"),
    )


# ---------------------------------------------------------------------------
# First session: first five rows, or any row within an hour of registration
# ---------------------------------------------------------------------------

def first_rows(tx: DataFrame, n: int, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """The first ``n`` rows of each user in event order, with their position."""
    w = Window.partitionBy("id_user").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return tx.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)


def last_rows(tx: DataFrame, n: int, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """The last ``n`` rows of each user in event order; ``recency`` 1 is the latest."""
    w = Window.partitionBy("id_user").orderBy(*[F.col(c).desc_nulls_first() for c in order])
    return tx.withColumn("recency", F.row_number().over(w)).filter(F.col("recency") <= n)


def first_session_extra(tx: DataFrame, users: DataFrame, n: int = FIRST_SESSION_ROWS,
                        order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Counts over the first ``n`` rows that are *not* within the first hour.

    The first session is the union of the first ``n`` rows and the rows at
    most an hour after registration; the hour part is counted over all rows
    by :func:`registration_aggregates`, this part adds the rest.
    """
    head = first_rows(tx.select("id_user", *dict.fromkeys([*order, *HEAD_COLUMNS])), n, order)
    head = head.join(users.select("id_user", "timestamp_reg"), "id_user", "left")
    early = C.seconds_between(F.col("timestamp_tr"), F.col("timestamp_reg")) <= FIRST_SESSION_SECONDS
    late = ~F.coalesce(early, F.lit(False))
    return head.groupBy("id_user").agg(
        F.count_if(late).alias("fs_late_count"),
        F.sum(F.when(late, F.col("is_fail")).otherwise(0)).cast("long").alias("fs_late_fail"),
        F.sum(F.when(late, F.col("is_fraud_error")).otherwise(0)).cast("long").alias("fs_late_fraud"),
    )


# ---------------------------------------------------------------------------
# Last n rows
# ---------------------------------------------------------------------------

def last_n_aggregates(tx: DataFrame, sizes: tuple[int, ...] = LAST_N_SIZES, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Activity over each user's last n rows, for every n in ``sizes``."""
    recent = last_rows(tx.select("id_user", *order, *TAIL_COLUMNS), max(sizes), order)
    aggs = []
    for n in sizes:
        p = f"last{n}_"
        inside = F.col("recency") <= n
        aggs += [
            F.count_if(inside).alias(p + "transactions_count"),
            F.sum(F.when(inside, F.col("is_fail")).otherwise(0)).cast("long").alias(p + "fail_count"),
            F.sum(F.when(inside, F.col("is_success")).otherwise(0)).cast("long").alias(p + "success_count"),
            F.sum(F.when(inside, F.col("is_fraud_error")).otherwise(0)).cast("long").alias(
                p + "fraud_error_count"
            ),
            _distinct(F.when(inside, F.col("card_mask_hash"))).alias(p + "unique_cards"),
            _distinct(F.when(inside, F.col("card_holder_norm"))).alias(p + "unique_holders"),
            _distinct(F.when(inside, F.col("transaction_type"))).alias(p + "unique_transactions_types"),
        ]
    out = recent.groupBy("id_user").agg(*aggs)
    derived = {}
    for n in sizes:
        p = f"last{n}_"
        derived[p + "fail_rate"] = _ratio(F.col(p + "fail_count"), F.col(p + "transactions_count"))
        derived[p + "fraud_error_rate"] = _ratio(
            F.col(p + "fraud_error_count"), F.col(p + "transactions_count")
        )
        derived[p + "burst_pressure"] = (
            F.col(p + "fail_count") + F.lit(2.0) * F.col(p + "fraud_error_count") + F.col(p + "unique_cards")
        ).cast("double")
    return out.withColumns(derived)


# ---------------------------------------------------------------------------
# Adjacent changes
# ---------------------------------------------------------------------------

def event_blocks(tx: DataFrame, block_seconds: int = PERIOD, untimed_block: int = UNTIMED_BLOCK) -> DataFrame:
    """Add ``_untimed`` and ``_block``, which cut each user's event order into consecutive blocks.

    Timed rows are cut by time, untimed ones (which follow them) by ranges of ``tx_id``, so
    that a user of any size is sorted by many tasks.
    """
    untimed = F.col("timestamp_tr").isNull()
    return tx.withColumns(
        {
            "_untimed": untimed.cast("int"),
            "_block": F.when(untimed, F.floor(F.col("tx_id") / untimed_block))
            .otherwise(F.floor(F.unix_seconds("timestamp_tr") / block_seconds))
            .cast("long"),
        }
    )


CHANGE_SOURCES = (
    ("card_holder_norm", "holder_norm_change_count"),
    ("transaction_type", "transaction_type_change_count"),
    ("payment_country", "payment_country_change_count"),
)


BLOCK = ["id_user", "_untimed", "_block"]


def with_changes(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Mark where a value differs from the previous row's in the same block."""
    inside = Window.partitionBy(*BLOCK).orderBy("timestamp_tr", "tx_id")
    return rows.withColumns({f"chg_{c}": F.coalesce((F.lag(c).over(inside) != F.col(c)).cast("int"), F.lit(0))
                             for c in cols})


def change_summary(cols: list[str]) -> list[Column]:
    """Per block: the changes inside it, and its first and last values."""
    order = F.struct("timestamp_tr", "tx_id")
    return [
        *[F.sum(f"chg_{c}").alias(f"inner_{c}") for c in cols],
        *[F.min_by(c, order).alias(f"first_{c}") for c in cols],
        *[F.max_by(c, order).alias(f"last_{c}") for c in cols],
    ]


def total_changes(blocks: DataFrame, sources=CHANGE_SOURCES) -> DataFrame:
    """Changes per user: those inside blocks, and those between one block's last value and the next one's first."""
    across = Window.partitionBy("id_user").orderBy("_untimed", "_block")
    blocks = blocks.select("id_user", *[
        (F.col(f"inner_{c}")
         + F.coalesce((F.lag(f"last_{c}").over(across) != F.col(f"first_{c}")).cast("int"), F.lit(0))).alias(c)
        for c, _ in sources
    ])
    return blocks.groupBy("id_user").agg(*[F.sum(c).cast("long").alias(name) for c, name in sources])


def change_aggregates(tx: DataFrame, sources=CHANGE_SOURCES, block_seconds: int = PERIOD,
                      untimed_block: int = UNTIMED_BLOCK) -> DataFrame:
    """How often each value differs from the previous row's in event order."""
    cols = [s for s, _ in sources]
    rows = event_blocks(tx.select("id_user", "tx_id", "timestamp_tr", *cols), block_seconds, untimed_block)
    return total_changes(with_changes(rows, cols).groupBy(*BLOCK).agg(*change_summary(cols)), sources)


EVENT_COLUMNS = ["tx_id", "timestamp_tr", "is_fail", "is_success", "is_fraud_error", "card_mask_hash", "card_holder_norm",
                 "transaction_type", "payment_country"]


CATEGORIES = ["error_group", "transaction_type", "payment_country", "card_country"]
SUMMARY_COLUMNS = [*EVENT_COLUMNS, "error_group", "card_country"]
COUNTRIES = ["card_country", "payment_country"]
HEAD_COLUMNS = ["timestamp_tr", "is_fail", "is_fraud_error"]
TAIL_COLUMNS = ["is_fail", "is_success", "is_fraud_error", "card_mask_hash", "card_holder_norm", "transaction_type"]
# The event order of rows in heads and tails, which hold their place in the block instead of a time and an id.
SUMMARY_ORDER = ("_untimed", "_block", "_position")


def _value_counts(place: int, c: str) -> Column:
    """How often each value of a list occurs, as (category, value, rows)."""
    same = lambda v: F.size(F.filter(c, lambda x: x == v)).cast("long")
    return F.transform(F.array_distinct(c), lambda v: F.struct(F.lit(place).alias("category"), v.alias("value"), same(v).alias("rows")))


def block_summaries(rows: DataFrame, *more: Column, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """One row per user and block (:func:`event_blocks`) with what the features need besides plain aggregates.

    It holds the changes inside the block, its first and last values, its ``head`` and ``tail`` (at most 5
    and 20 rows), its different cards and holders (``values``), how often the values of ``categories`` occur, and when
    its rows happened (``moments``).  The first and last rows of a user's whole history are among the heads and
    tails of the blocks.  ``more`` aggregates are taken along.
    """
    cols = [s for s, _ in CHANGE_SOURCES]
    rows = with_changes(rows, cols)
    whole = Window.partitionBy(*BLOCK)
    position = F.row_number().over(whole.orderBy("timestamp_tr", "tx_id"))
    rows = rows.withColumns({"_position": position, "_size": F.count(F.lit(1)).over(whole)})
    value = lambda i, c: F.collect_set(F.struct(F.lit(i).alias("source"), F.col(c).cast("binary").alias("value")))
    moment = F.struct(C.micros(F.col("timestamp_tr")).alias("at"), "is_fail", "is_fraud_error")
    blocks = rows.groupBy(*BLOCK).agg(
        *change_summary(cols),
        F.collect_list(F.when(F.col("_position") <= FIRST_SESSION_ROWS, F.struct("_position", *HEAD_COLUMNS))).alias("head"),
        F.collect_list(F.when(F.col("_position") > F.col("_size") - max(LAST_N_SIZES), F.struct("_position", *TAIL_COLUMNS))).alias("tail"),
        F.concat(*[value(i, c) for i, (c, _) in enumerate(DISTINCT_SOURCES)]).alias("values"),
        *[F.collect_list(c).alias(f"_{c}") for c in categories],
        F.collect_list(F.when(F.col("timestamp_tr").isNotNull(), moment)).alias("moments"),
        *more,
    )
    counts = F.concat(*[_value_counts(CATEGORIES.index(c), f"_{c}") for c in categories])
    return blocks.withColumn("categories", counts).drop(*[f"_{c}" for c in categories])


# ---------------------------------------------------------------------------
# Rolling-window peaks
# ---------------------------------------------------------------------------

def peak_aggregates(tx: DataFrame, windows=PEAK_WINDOWS, block_seconds: int = PERIOD) -> DataFrame:
    """Most fails and most distinct cards in any trailing window, per user.  Users without timed rows are absent."""
    found = block_peaks(peak_rows(tx, windows, block_seconds), windows)
    return found.groupBy("id_user").agg(*[F.max(c).alias(c) for c in found.columns if c not in ("id_user", "_block")])


def peak_rows(tx: DataFrame, windows=PEAK_WINDOWS, block_seconds: int = PERIOD) -> DataFrame:
    """Each timed row's card, second and failure, in its own block and in every later one that its windows reach."""
    sec = F.unix_seconds("timestamp_tr")
    block = lambda at: F.floor(at / block_seconds).cast("long")
    reached = F.sequence(block(sec), block(sec + max(w for _, w in windows)))
    return tx.filter(F.col("timestamp_tr").isNotNull()).select(
        "id_user", F.explode(reached).alias("_block"), "card_mask_hash", sec.alias("sec"), "is_fail")


def block_peaks(rows: DataFrame, windows=PEAK_WINDOWS) -> DataFrame:
    """The highest counts in any trailing window, per user and block of :func:`peak_rows`.

    For a window of ``w`` seconds, a row at second ``s`` counts at every time in ``[s, s + w]``.  Fails
    add +f at ``s`` and -f at ``s + w + 1``.  A card adds +1 at ``s`` unless it was seen up to ``w`` before, and
    -1 at ``s + w + 1`` unless it is seen again until then.  The running sum of these events over time is
    the trailing-window count, and its maximum is the peak.  Rows are sent to their block once; all
    that follows stays there.
    """
    names = [f"{kind}_{n}" for kind in "fc" for n, _ in windows]
    block = ["id_user", "_block"]

    def event(at, **deltas):
        return F.struct(at.cast("long").alias("t"), *[F.coalesce(deltas.get(c, F.lit(0)), F.lit(1)).cast("long").alias(c) for c in names])

    card = Window.partitionBy(*block, "card_mask_hash").orderBy("sec")
    sec, fails = F.col("sec"), F.col("is_fail")
    seen = rows.repartition(*block).withColumns({"since": sec - F.lag("sec").over(card), "until": F.lead("sec").over(card) - sec})
    # A card's first row has no ``since`` and its last no ``until``; the null then counts as one.
    begin = event(sec, **{f"f_{n}": fails for n, _ in windows}, **{f"c_{n}": (F.col("since") > w).cast("long") for n, w in windows})
    ends = [event(sec + w + 1, **{f"f_{n}": -fails, f"c_{n}": -F.coalesce((F.col("until") > w).cast("long"), F.lit(1))})
            for n, w in windows]
    events = seen.select(*block, F.explode(F.array(begin, *ends)).alias("e")).select(*block, "e.*")
    events = events.filter(F.greatest(*[F.abs(F.col(c)) for c in names]) > 0)
    # A range frame takes all events of one second together, so they need no sum of their own.
    so_far = Window.partitionBy(*block).orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counts = events.select(*block, *[F.sum(c).over(so_far).alias(c) for c in names])
    return counts.groupBy(*block).agg(
        *[F.max(f"f_{n}").alias(f"max_fails_in_{n}") for n, _ in windows],
        *[F.max(f"c_{n}").alias(f"max_unique_cards_in_{n}") for n, _ in windows],
    )


# ---------------------------------------------------------------------------
# Families as exposed per query (raw values; -1 replacement is applied last)
# ---------------------------------------------------------------------------

def outcome_columns(agg: DataFrame) -> DataFrame:
    return agg.withColumns(
        {
            "fail_rate": _ratio(F.col("fail_count"), F.col("transaction_number")),
            "success_rate": _ratio(F.col("success_count"), F.col("transaction_number")),
            "fraud_error_rate": _ratio(F.col("antifraud_count"), F.col("transaction_number")),
        }
    )


def ratio_columns(df: DataFrame) -> DataFrame:
    holders, cards = F.col("unique_card_holder_norm_count"), F.col("unique_card_mask_hash_count")
    return df.withColumns(
        {
            "holder_per_card_ratio": _zero_if_no_divisor(holders, cards),
            "card_per_holder_ratio": _zero_if_no_divisor(cards, holders),
        }
    )


def timing_columns(agg: DataFrame, users: DataFrame) -> DataFrame:
    """Ages relative to registration, mean gap and failures per active hour.

    Consecutive gaps over the timed rows telescope, so their mean is the time
    range divided by (timed rows - 1); no ordered pass is needed.
    """
    reg = users.select("id_user", C.micros(F.col("timestamp_reg")).alias("reg_us"))
    df = agg.join(reg, "id_user", "left")
    first_age = (F.col("first_ts_us") - F.col("reg_us")) / F.lit(float(US))
    last_age = (F.col("last_ts_us") - F.col("reg_us")) / F.lit(float(US))
    df = df.withColumns(
        {
            "first_transactions_after_reg_sec": first_age,
            "last_transactions_after_reg_sec": last_age,
            "from_last_transaction_mean": F.when(
                F.col("n_timed") >= 2,
                (F.col("last_ts_us") - F.col("first_ts_us")) / F.lit(float(US)) / (F.col("n_timed") - 1),
            ),
        }
    )
    span = F.greatest(
        F.coalesce(F.col("last_transactions_after_reg_sec") - F.col("first_transactions_after_reg_sec"),
                   F.lit(0.0)),
        F.lit(1.0),
    )
    return df.withColumn("fails_per_hour_active", F.col("fail_count") / (span / F.lit(3600.0)))


def contradiction_column(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "country_contradiction_score",
        ((F.lit(1.0) - F.col("reg_vs_card_country_match_rate"))
         + (F.lit(1.0) - F.col("reg_vs_payment_country_match_rate"))
         + (F.lit(1.0) - F.col("card_vs_payment_country_match_rate"))) / F.lit(3.0),
    )


def pressure_columns(df: DataFrame) -> DataFrame:
    succ = F.col("success_count")
    df = df.withColumns(
        {
            "fail_before_success_pressure": _zero_if_no_divisor(F.col("fail_count"), succ),
            "card_pressure_contradiction": _zero_if_no_divisor(F.col("unique_card_mask_hash_count"), succ),
        }
    )
    return df.withColumns(
        {
            "geo_card_fail_interaction": F.col("country_contradiction_score")
            * F.col("fail_before_success_pressure"),
            "geo_holder_interaction": F.col("country_contradiction_score")
            * F.col("unique_card_holder_norm_count"),
            "transaction_type_fail_interaction": F.col("transaction_type_change_count")
            * F.col("fail_before_success_pressure"),
        }
    )


def first_session_columns(early: DataFrame, extra: DataFrame) -> DataFrame:
    df = early.join(extra, "id_user", "left")
    df = df.withColumns(
        {
            "fs_transactions_count": F.col("fs_early_count") + F.coalesce(F.col("fs_late_count"), F.lit(0)),
            "fs_fail_count": F.col("fs_early_fail") + F.coalesce(F.col("fs_late_fail"), F.lit(0)),
            "fs_fraud_error_count": F.col("fs_early_fraud") + F.coalesce(F.col("fs_late_fraud"), F.lit(0)),
        }
    )
    return df.withColumns(
        {
            "fs_fail_rate": _ratio(F.col("fs_fail_count"), F.col("fs_transactions_count")),
            "fs_fraud_error_rate": _ratio(F.col("fs_fraud_error_count"), F.col("fs_transactions_count")),
        }
    )


def profile_columns(df: DataFrame, users: DataFrame) -> DataFrame:
    prof = users.select("id_user", "traffic_type", "gender", "reg_country", "email_domain", "is_organic")
    df = df.join(prof, "id_user", "left")
    return df.withColumns(
        {
            **{c: F.coalesce(F.col(c), F.lit(C.MISSING)) for c in schemas.PROFILE_COLUMNS},
            "is_organic": F.coalesce(F.col("is_organic"), F.lit(False)),
        }
    )


def fill_peaks(df: DataFrame) -> DataFrame:
    """Users without a timed row have peak 0, not undefined."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in schemas.PEAK_COLUMNS})


def sanitize(df: DataFrame, keep: tuple[str, ...] = ("id_user",)) -> DataFrame:
    """Replace null, NaN and infinite numbers by -1; text and flags pass through."""
    out = []
    for f in df.schema:
        name = f.name
        t = f.dataType.typeName()
        if name in keep:
            out.append(F.col(name))
        elif t in ("double", "float"):
            out.append(C.sanitize_double(F.col(name).cast("double")).alias(name))
        elif t in ("long", "integer", "short", "byte"):
            out.append(C.sanitize_integral(F.col(name).cast("long")).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


# ---------------------------------------------------------------------------
# Family queries
# ---------------------------------------------------------------------------

def outcome_counts(tx: DataFrame) -> DataFrame:
    df = outcome_columns(log_aggregates(tx))
    return sanitize(df.select("id_user", *schemas.OUTCOME_COLUMNS, *schemas.RATE_COLUMNS))


def amount_stats(tx: DataFrame) -> DataFrame:
    return sanitize(log_aggregates(tx).select("id_user", *schemas.AMOUNT_COLUMNS))


def distinct_counts(tx: DataFrame) -> DataFrame:
    groups = tx.groupBy("id_user").agg(_distinct(F.col("error_group")).alias("unique_error_group_count"))
    df = ratio_columns(groups.join(distinct_aggregates(distinct_values(tx)), "id_user"))
    return sanitize(
        df.select("id_user", *schemas.DISTINCT_COLUMNS, "holder_per_card_ratio", "card_per_holder_ratio")
    )


def country_match_rates(tx: DataFrame, users: DataFrame) -> DataFrame:
    base = log_aggregates(tx).select("id_user", "card_vs_payment_country_match_rate")
    reg = registration_aggregates(tx, users).select(
        "id_user", "reg_vs_card_country_match_rate", "reg_vs_payment_country_match_rate"
    )
    df = contradiction_column(base.join(reg, "id_user"))
    return sanitize(df.select("id_user", *schemas.MATCH_RATE_COLUMNS, "country_contradiction_score"))


def timing_stats(tx: DataFrame, users: DataFrame) -> DataFrame:
    df = timing_columns(log_aggregates(tx), users)
    return sanitize(df.select("id_user", *schemas.TIMING_COLUMNS, "fails_per_hour_active"))


def top_categories(tx: DataFrame) -> DataFrame:
    return log_aggregates(tx).select("id_user", *schemas.TOP_COLUMNS)


def first_session_stats(tx: DataFrame, users: DataFrame) -> DataFrame:
    early = registration_aggregates(tx, users)
    df = first_session_columns(early, first_session_extra(tx, users))
    return sanitize(df.select("id_user", *schemas.FIRST_SESSION_COLUMNS))


def last_n_stats(tx: DataFrame, sizes: tuple[int, ...] = LAST_N_SIZES) -> DataFrame:
    cols = [c for n in sizes for c in schemas.last_n_columns(n)] + [f"last{n}_burst_pressure" for n in sizes]
    return sanitize(last_n_aggregates(tx, sizes).select("id_user", *cols))


def change_counts(tx: DataFrame) -> DataFrame:
    return sanitize(change_aggregates(tx).select("id_user", *schemas.CHANGE_COLUMNS))


def pressure_ratios(tx: DataFrame, users: DataFrame) -> DataFrame:
    base = log_aggregates(tx)
    reg = registration_aggregates(tx, users).select(
        "id_user", "reg_vs_card_country_match_rate", "reg_vs_payment_country_match_rate"
    )
    df = contradiction_column(base.join(reg, "id_user")).join(change_aggregates(tx), "id_user")
    df = pressure_columns(df.join(distinct_aggregates(distinct_values(tx)), "id_user"))
    return sanitize(
        df.select(
            "id_user",
            "fail_before_success_pressure",
            "card_pressure_contradiction",
            "geo_card_fail_interaction",
            "geo_holder_interaction",
            "transaction_type_fail_interaction",
        )
    )


def peak_failures(tx: DataFrame, users_with_tx: DataFrame) -> DataFrame:
    peaks = peak_aggregates(tx)
    df = fill_peaks(users_with_tx.join(peaks, "id_user", "left"))
    return df.select("id_user", "max_fails_in_1h", "max_fails_in_6h", "max_fails_in_24h")


def peak_distinct_cards(tx: DataFrame, users_with_tx: DataFrame) -> DataFrame:
    peaks = peak_aggregates(tx)
    df = fill_peaks(users_with_tx.join(peaks, "id_user", "left"))
    return df.select("id_user", "max_unique_cards_in_1h", "max_unique_cards_in_6h", "max_unique_cards_in_24h")


def assembled(plain: DataFrame, blocks: DataFrame, peak: DataFrame, users: DataFrame) -> DataFrame:
    """The feature table from each user's plain aggregates, block summaries and rolling peaks."""
    df = plain.join(registration_totals(blocks, users), "id_user")
    df = df.join(distinct_aggregates(blocks.select("id_user", F.inline("values"))), "id_user")
    df = timing_columns(outcome_columns(df), users)
    df = ratio_columns(contradiction_column(df))
    df = df.join(total_changes(blocks), "id_user")
    df = pressure_columns(df)
    df = first_session_columns(df, first_session_extra(blocks.select(*BLOCK, F.inline("head")), users, order=SUMMARY_ORDER))
    df = df.join(last_n_aggregates(blocks.select(*BLOCK, F.inline("tail")), order=SUMMARY_ORDER), "id_user")
    df = fill_peaks(df.join(peak, "id_user", "left"))
    df = profile_columns(df, users)
    return sanitize(df.select(*schemas.FEATURE_COLUMNS))


def user_features(tx: DataFrame, users: DataFrame) -> DataFrame:
    """The feature table: one row per user with a transaction, 73 columns.

    ``tx`` and ``users`` are cleaned (:func:`prepare_transactions`,
    :func:`prepare_users`).  The log is read three times, whatever the number of features: for the plain
    aggregates, for the :func:`block_summaries`, which are stored as several features read them, and for
    the rolling peaks.
    """
    tx = with_packed_cards(tx)
    rows = event_blocks(tx.select("id_user", *EVENT_COLUMNS, "card_country"))
    blocks = stored(block_summaries(rows, categories=COUNTRIES), "block-summaries")
    return assembled(log_aggregates(tx), blocks, stored(peak_aggregates(tx), "peaks"), users)


def build_user_features(tx_raw: DataFrame, users_raw: DataFrame) -> DataFrame:
    """Raw log and user table in, feature table out."""
    return user_features(prepare_transactions(tx_raw), prepare_users(users_raw))
