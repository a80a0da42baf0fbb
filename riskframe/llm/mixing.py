"""Mixing sources to target weights by weighted fair queueing.

Each source queues its shuffled documents, up to ``max_repeats`` times over.  A document's
virtual finish time is the words its source has queued up to its end, divided by the source's
weight.  Sorted by that time, every source progresses in proportion to its weight, and the
mix ends where the total budget is used up.  A source that runs dry leaves its part to the
others, again by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import staged, table

MAX_REPEATS = 3
SEED = 5
#: Blocks into which each source's shuffled queue is cut, and the rows for which one more is added.
QUEUE_BLOCKS = 1024
ROWS_PER_BLOCK = 10_000
#: Documents of each queue that are looked at together to fill what is left of the target.
WAITING = 256
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def repeating_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``(source, weight)``: the sources by code point, null last, take ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = F.get(F.array(*map(F.lit, weights)), place % len(weights))
    return docs.select("source").distinct().select("source", pick.alias("weight"))


def targets(sources: DataFrame, budget: Column | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` and ``end_time`` to one row per source (source, weight, source_size).

    The targets are the budget (by default all sizes together) shared by weight; what exceeds
    ``max_repeats`` times a source's size goes to the others.  ``end_time`` is the virtual time at
    which the budget is used up: the largest time found by taking the sources that run dry
    first, one after the other, as exhausted.
    """
    everything = Window.partitionBy(F.lit(0))
    limit = F.col("source_size") * max_repeats
    dry = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(dry.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still = F.sum("weight").over(dry.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) if budget is None else budget
    timed = sources.withColumn("time", (total - before) / still)
    timed = timed.withColumn("end_time", F.max("time").over(everything)).drop("time")
    return timed.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.col("end_time")))


def mixed(sized: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each row of ``sized`` (doc_id, source, size, shuffle).

    ``shuffle`` is a well-mixed 64-bit integer, which orders a source's queue.  Adds source_size, target,
    ``copies`` and ``finish_time`` (of the first copy).  The mix takes the copies that finish in time.  What then
    is left of a source's target goes to those next in its queue that still fit, until none does.  Documents
    without words cost nothing; they are taken once, wherever they stand.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = totals.join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    plan = targets(named, max_repeats=max_repeats).withColumnRenamed("source", "_p")
    blocks = QUEUE_BLOCKS + sized.count() // ROWS_PER_BLOCK
    place = F.least(F.floor((F.col("shuffle") / F.lit(2.0**64) + 0.5) * blocks), F.lit(blocks - 1))
    placed = sized.withColumn("block", place)
    sums = placed.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("_s"),
        F.col("block").alias("_b"),
        F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("start"),
    ).join(plan, F.col("_s").eqNullSafe(F.col("_p")))
    queue = Window.partitionBy("source", "block").orderBy("shuffle", "doc_id", "size")
    queued = placed.withColumn("within", F.sum("size").over(queue.rowsBetween(Window.unboundedPreceding, 0)))
    timed = queued.join(starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")))
    end = F.col("start") + F.col("within")
    laps = F.floor((F.col("weight") * F.col("end_time") - end) / F.col("source_size")) + 1
    copies = F.when(F.col("size") == 0, 1).otherwise(F.greatest(F.lit(0), F.least(F.lit(max_repeats), laps)))
    served = timed.withColumns({"copies": copies.cast("int"), "finish_time": end / F.col("weight")}).select(
        *sized.columns, "source_size", "target", "copies", "finish_time", "weight"
    )
    served = staged(served, "queue")
    more = fillers(served, max_repeats)
    same = (F.col("shuffle") == F.col("_shuffle")) & (F.col("finish_time") == F.col("_finish"))
    same &= F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_s"))
    filled = served.join(more, same, "left").withColumn("copies", F.col("copies") + F.coalesce("_more", F.lit(0)))
    return filled.drop("_s", "_shuffle", "_id", "_finish", "_more")


def fillers(served: DataFrame, max_repeats: int) -> DataFrame:
    """``(_s, _shuffle, _id, _finish, _more)``: further copies that fill what ``served`` leaves of each source's target.

    Repeated rows have the same shuffle and doc_id; the finish time of the first copy tells them apart.
    Every source's queue is followed down to its end, past the documents that do not fit.  A step looks at
    the next ``WAITING`` copies that are no longer than the gap, so few steps are needed.
    """
    item = F.struct(F.col("finish_time").alias("time"), "shuffle", "doc_id", "size", "finish_time")
    gap = (F.first("target") - F.sum(F.col("size") * F.col("copies"))).cast("long").alias("_gap")
    # Nothing has been looked at yet.
    open_ = served.groupBy(F.col("source").alias("_s")).agg(gap, F.first(F.when(F.lit(False), item)).alias("_last"))
    copy_times = F.transform(
        F.sequence(F.col("copies"), F.lit(max_repeats - 1)),
        lambda i: F.col("finish_time") + i * F.col("source_size") / F.col("weight"),
    )
    next_item = F.struct("time", "shuffle", "doc_id", "size", "finish_time")

    def fill(done: Column, doc: Column) -> Column:
        fits = doc["size"] <= done.gap
        return F.struct(
            (done.gap - F.when(fits, doc["size"]).otherwise(0)).alias("gap"),
            F.when(fits, F.array_append(done.taken, doc)).otherwise(done.taken).alias("taken"),
        )

    taken = None
    while True:
        fitting = F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") <= F.col("_gap"))
        waiting = served.filter((F.col("size") > 0) & (F.col("copies") < max_repeats)).join(F.broadcast(open_), fitting)
        waiting = waiting.withColumn("time", F.explode(copy_times)).withColumn("_item", next_item)
        waiting = waiting.filter(F.col("_last").isNull() | (F.col("_item") > F.col("_last")))
        turn = F.row_number().over(Window.partitionBy("source").orderBy("time", "shuffle", "doc_id"))
        queues = waiting.select("source", "_gap", "_item", turn.alias("_turn")).filter(F.col("_turn") <= WAITING)
        queues = queues.groupBy("source").agg(F.first("_gap").alias("_gap"), F.array_sort(F.collect_list("_item")).alias("_queue"))
        first = F.struct(F.col("_gap").alias("gap"), F.slice("_queue", 1, 0).alias("taken"))
        step = queues.select("source", F.aggregate("_queue", first, fill).alias("_done"), F.col("_queue"))
        step = staged(
            step.select(
                F.col("source").alias("_s"), F.col("_done.gap").alias("_gap"), F.element_at("_queue", -1).alias("_last"),
                F.size("_queue").alias("_seen"), F.col("_done.taken").alias("_taken"),
            ),
            "fillers",
        )
        found = step.select("_s", F.inline("_taken"))
        taken = found if taken is None else taken.unionAll(found)
        open_ = step.filter((F.col("_seen") == WAITING) & (F.col("_gap") > 0)).select("_s", "_gap", "_last")
        if open_.isEmpty():
            break
    row = [F.col("shuffle").alias("_shuffle"), F.col("doc_id").alias("_id"), F.col("finish_time").alias("_finish")]
    return taken.groupBy("_s", *row).agg(F.count(F.lit(1)).cast("int").alias("_more"))


def sized_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    shuffle = F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffle")
    return staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), shuffle), "sizes")


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as taken and range-sorted by virtual finish time.

    Rows with the same doc_id and text are all taken as often as one of them.
    """
    sized = sized_documents(docs)
    plan = mixed(sized, repeating_weights(sized) if weights is None else weights).filter("copies > 0")
    plan = plan.select(
        F.col("doc_id").alias("_id"), F.col("shuffle").alias("_shuffle"), F.col("copies").alias("_copies"),
        F.col("finish_time").alias("_finish"), (F.col("source_size") / F.col("weight")).alias("_lap"),
    ).dropDuplicates(["_id", "_shuffle"])
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.lit(SEED), "doc_id", "text").alias("key"))
    taken = rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_shuffle")))
    times = F.transform(F.sequence(F.lit(0), F.col("_copies") - 1), lambda i: F.col("_finish") + i * F.col("_lap"))
    return taken.select("row", F.explode(times).alias("time")).orderBy("time").select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that the mix of all sources takes of it, beside its source's size and target."""
    sized = sized_documents(table(spark, folder, "documents"))
    return mixed(sized, repeating_weights(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source",
        "copies", "finish_time",
    )
