"""Secret scans that link the parts of a credential.

Strong patterns (keyword assignments, access key ids, long hexadecimal strings) are reported
wherever they occur.  Weak ones are not: an account name, a bare 40-character key or a service
address is common in clean text.  Each text's parts are interval-joined, and a weak part is reported only if a
complementary part lies within ``SCOPE`` characters.  Everything is a DataFrame expression on
the document's own row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import table

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Patterns by kind, in reporting order.
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "account": r"""(?i)\b(?:client_?id|access_?id|user_?name|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])(?=[0-9a-z+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"""(?i)\b(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D"'<>]+""",
}
#: Weak kinds and the groups of kinds of which each needs one nearby.
NEEDS = {
    "account": [["assign", "key"]],
    "key": [["access", "account", "endpoint"]],
    "endpoint": [["assign", "key"], ["access", "account"]],
}
BASE = ["assign", "access", "hex"]
SCOPE = 300
MASK = "[removed]"
_SPAN = "struct<start:int,place:int,end:int,kind:string>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def blocks(items: Column) -> Column:
    """An array cut into about as many blocks as each has items.

    Adding to an array copies it.  Arrays built block by block stay short, so long ones take little time.
    """

    def cut(all_: Column) -> Column:
        width = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(all_)))).cast("int")
        starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(all_) - 1), width)
        return F.transform(starts, lambda start: F.slice(all_, start + 1, width))

    return bound(items, cut)


def running(items: Column, first: Column, step: Callable, result: Callable, kind: str) -> Column:
    """``result(state, item)`` of every item, as an array of type ``kind``; ``step`` leads from each item's state to the next."""

    def follow(parts: Column) -> Column:
        states = F.aggregate(
            parts, F.array(first), lambda done, part: F.array_append(done, F.aggregate(part, F.element_at(done, -1), step))
        )

        def inside(part: Column, state: Column) -> Column:
            add = lambda done, item: F.struct(
                step(done.state, item).alias("state"), F.array_append(done.out, result(done.state, item).cast(kind)).alias("out")
            )
            none = F.array().cast(f"array<{kind}>")
            return F.aggregate(part, F.struct(state.alias("state"), none.alias("out")), add, lambda done: done.out)

        return F.flatten(F.zip_with(parts, F.slice(states, 1, F.size(parts)), inside))

    return bound(blocks(items), follow)


def pattern_spans(text: Column, kind: str) -> Column:
    """All matches of a kind, leftmost first, as an array of (start, place, end, kind) in code points.

    The text between matches and the matches themselves alternate, so their lengths add up to positions.
    """
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))

    def lengths(gap: Column, hit: Column) -> Column:
        kept = F.lit(True) if kind != "assign" else F.char_length(F.regexp_extract(hit, ASSIGNED, 2)) >= 8
        return F.struct(F.char_length(gap).alias("gap"), F.char_length(hit).alias("hit"), kept.alias("kept"))

    def span(at: Column, part: Column) -> Column:
        start = at + part.gap
        place = F.lit(list(PATTERNS).index(kind))
        whole = F.struct(start.alias("start"), place.alias("place"), (start + part.hit).alias("end"), F.lit(kind).alias("kind"))
        return F.when(part.kept, whole)

    parts = F.filter(F.zip_with(F.split(text, PATTERNS[kind], -1), found, lengths), lambda part: part.hit.isNotNull())
    spans = running(parts, F.lit(0), lambda at, part: at + part.gap + part.hit, span, _SPAN)
    return F.when(text.rlike(PATTERNS[kind]), F.filter(spans, lambda s: s.isNotNull())).otherwise(F.array().cast(f"array<{_SPAN}>"))


def linked() -> Column:
    """The weak spans that have every complementary part within the scope.

    The parts are followed in the order of their starts, with the farthest end of each kind so far.  A weak part
    asks at its own end plus the scope: its complement is near if one that started by then reaches up to it.
    """
    event = lambda at, asks: lambda s: F.struct(at(s).alias("at"), F.lit(asks).alias("asks"), s.alias("span"))
    parts = F.transform(F.concat(*PATTERNS), event(lambda s: s.start, 0))
    questions = F.transform(F.concat(*NEEDS), event(lambda s: s.end + SCOPE, 1))
    nowhere = F.lit(-2 * SCOPE)
    ends = F.struct(*[nowhere.alias(kind) for kind in PATTERNS])

    def farthest(ends: Column, e: Column) -> Column:
        end = lambda kind: F.when((e.asks == 0) & (e.span.kind == kind), e.span.end).otherwise(nowhere)
        return F.struct(*[F.greatest(ends[kind], end(kind)).alias(kind) for kind in PATTERNS])

    def answer(ends: Column, e: Column) -> Column:
        complete = F.lit(False)
        for kind, groups in NEEDS.items():
            near = e.span.kind == kind
            for group in groups:
                near &= F.greatest(nowhere, *[ends[other] for other in group]) >= e.span.start - SCOPE
            complete |= near
        return F.when((e.asks == 1) & complete, e.span)

    answers = running(F.array_sort(F.concat(parts, questions)), ends, farthest, answer, _SPAN)
    weak = F.concat(*NEEDS)
    return F.when(F.size(weak) > 0, F.filter(answers, lambda s: s.isNotNull())).otherwise(weak)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def scanned(docs: DataFrame) -> DataFrame:
    """``row`` (the document), ``base`` and ``spans``: arrays of (start, place, end, kind), sorted by start, then kind."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.struct("*").alias("row"), *[pattern_spans(text, k).alias(k) for k in PATTERNS])
    return found.select(
        "row", F.array_sort(F.concat(*BASE)).alias("base"), F.array_sort(F.concat(*BASE, linked())).alias("spans")
    )


def secret_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the strong spans as ``_base`` and all as ``_spans``.  A null text has none."""
    return scanned(docs).select("row.*", F.col("base").alias("_base"), F.col("spans").alias("_spans"))


def without(text: Column, spans: Column) -> Column:
    """``text`` with one mask in place of every span, or of every run of overlapping spans."""
    gap = "struct<start:int,end:int>"
    gaps = running(
        spans, F.lit(0), lambda at, s: F.greatest(at, s.end),
        lambda at, s: F.when(s.start >= at, F.struct(at.alias("start"), s.start.alias("end"))), gap,
    )

    def pieces(block: Column) -> Column:
        """The block's part of the text is cut out first, so that no piece is searched for from the text's start."""
        first = F.get(block, 0).start
        part = F.substring(text, first + 1, F.element_at(block, -1).end - first)
        return bound(part, lambda p: F.transform(block, lambda g: F.substring(p, g.start - first + 1, g.end - g.start)))

    kept = F.filter(blocks(F.filter(gaps, lambda g: g.isNotNull())), lambda block: F.size(block) > 0)
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s.end)) + 1, F.char_length(text))
    return F.array_join(F.array_append(F.flatten(F.transform(kept, pieces)), rest), MASK)


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every reported span replaced by a mask; n_chars, where present, follows the new text."""
    hit = F.size("spans") > 0
    clean = F.when(hit, without(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    found = scanned(docs).select("row", hit.alias("hit"), clean.alias("clean"))
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        length = F.char_length("clean").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("hit"), length).otherwise(F.col("row.n_chars"))
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by strong kind, a digest of the strong spans, and all spans."""
    found = scanned(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "row.doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
