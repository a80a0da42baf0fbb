"""Personal data in text: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns with checks (card checksum, address range, number of digits) find what is
written by the book.  Wide generators propose more: numbers with other separators, without the plus
sign, or run together, and addresses spelled to evade collection.  Their proposals overlap.  Boosted
trees decide on them by form and context.  They learn from the corpus itself: a proposal that meets
its strict pattern is an example of personal data, any other is not.  The marks that only the strict
patterns ask for are hidden from the trees, so that they also recognise data written without them.
Each kind's threshold is calibrated on held-out examples.

Texts are scanned once, by column expressions; afterwards only matches are shuffled.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import staged, table

KINDS = ["email", "ip", "card", "phone"]
#: Possessive repeats and look-behinds keep the time linear in the length of a text; matches are leftmost and longest.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9](?:[\x20().-]*+[0-9]++)++",
}
WIDE = {
    "email": r"(?i)(?:(?<![a-z0-9._%+-])|\G)[a-z0-9._%+-]++(?:@|\x20?[\[({]\x20?at\x20?[\])}]\x20?)[a-z0-9-]++"
             r"(?:(?:\.|\x20?[\[({]\x20?dot\x20?[\])}]\x20?)[a-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\]|\x20\.\x20?)[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[\x20._/-]{1,2}[0-9]{4}){3})(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])\(?[0-9]++(?:[\x20()./-]{1,3}+[0-9]++)*+",
}
#: Words that announce each kind, and words that announce other numbers.
CUES = {
    "email": r"(?i)mail|contact|write to|courriel|correo",
    "ip": r"(?i)\bip\b|address|host|server|adresse|direcci",
    "card": r"(?i)card|visa|credit|debit|karte|carte|tarjeta",
    "phone": r"(?i)phone|tel|call|fax|mobil|cell|anruf|appel|llam",
}
OTHER_CUES = r"(?i)isbn|order|invoice|version|\bno\b|\bnr\b|\bid\b|page|total|date|[$€£#]"
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"
CONTEXT = 40

#: Share of the proposals that is held out from the trees for calibration.
HELD_OUT = 0.3
#: Share of held-out proposals above a threshold that must be confirmed, and examples of either sort needed to tell.
PRECISION, EVIDENCE = 0.95, 10
TREES, DEPTH, SEED = 20, 4, 7
#: Proposals that a leaf must hold, so that single unconfirmed ones do not shape the trees.
LEAF = 10
FEATURES = ["place", "digits", "groups", "distinct", "checksum", "octets", "glued_before", "glued_after",
            "continued", "cue", "other_cue"]


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]+", "")


def _checksum(hit: Column) -> Column:
    return F.call_function("luhn_check", _digits(hit))


def strict_check(kind: str, hit: Column) -> Column:
    count = F.length(_digits(hit))
    return {
        "email": F.lit(True),
        "ip": hit.rlike(_OCTETS),
        "card": count.between(12, 19) & _checksum(hit),
        "phone": count.between(9, 15),
    }[kind]


def confirmed(kind: str, hit: Column, before: Column) -> Column:
    """Whether a proposal, read with the character before it, meets its kind's strict pattern."""
    if kind == "phone":
        return before.endswith("+") & strict_check(kind, hit)
    return hit.rlike(f"^(?:{STRICT[kind]})$") & strict_check(kind, hit)


def matches(text: Column, kind: str, wide: bool) -> Column:
    """All matches of a pattern as an array: number, characters since the last match, length, check, text and surroundings."""
    pattern = (WIDE if wide else STRICT)[kind]
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(hits.alias("hit"), gaps.alias("gap"), F.slice(gaps, 2, F.size(gaps)).alias("next"))

    def described(part: Column, i: Column) -> Column:
        hit, before = part["hit"], F.right(part["gap"], F.lit(CONTEXT))
        return F.struct(
            F.lit(KINDS.index(kind)).alias("place"), F.lit(wide).alias("wide"), i.alias("i"),
            F.length(part["gap"]).alias("gap"), F.length(hit).alias("length"),
            (confirmed(kind, hit, before) if wide else strict_check(kind, hit)).alias("passes"),
            F.when(F.lit(wide), F.left(hit, F.lit(2 * CONTEXT))).alias("hit"),
            F.when(F.lit(wide), before).alias("before"), F.when(F.lit(wide), F.left(part["next"], F.lit(3))).alias("after"),
        )

    found = F.transform(F.filter(parts, lambda part: part["hit"].isNotNull()), described)
    return F.when(text.rlike(pattern), found)


def all_matches(docs: DataFrame) -> DataFrame:
    """One row per match, strict or wide, with its place in the text; a text without any has one row without a match."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    none = F.array()
    found = F.concat(*[F.coalesce(matches(F.col("text"), k, wide), none) for wide in (False, True) for k in KINDS])
    rows = rows.select("row", "doc_id", F.explode_outer(found).alias("m")).select("row", "doc_id", "m.*")
    so_far = Window.partitionBy("row", "wide", "place").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.repartition("row").withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
    return rows.withColumn("start", F.col("end") - F.col("length")).drop("i", "gap")


def with_features(found: DataFrame) -> DataFrame:
    """Numbers that describe each proposal's form and surroundings, without the marks of the strict patterns."""
    hit, digits = F.col("hit"), _digits(F.col("hit"))
    cue = F.lit(False)
    for place, kind in enumerate(KINDS):
        cue = F.when(F.col("place") == place, F.col("before").rlike(CUES[kind])).otherwise(cue)
    values = {
        "digits": F.length(digits),
        "groups": F.size(F.split(hit, "[^0-9]+")),
        "distinct": F.size(F.array_distinct(F.split(digits, ""))),
        "checksum": _checksum(hit),
        "octets": F.regexp_replace(hit, "[^0-9]+", ".").rlike(_OCTETS),
        "glued_before": F.col("before").rlike("[A-Za-z0-9]$"),
        "glued_after": F.col("after").rlike("^[A-Za-z0-9]"),
        "continued": F.col("after").rlike("^(?:[.,:/-][0-9]|%)"),
        "cue": cue,
        "other_cue": F.col("before").rlike(OTHER_CUES),
    }
    found = found.withColumns({name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in values.items()})
    return found.withColumn("place", F.coalesce("place", F.lit(0)))


def fitted(described: DataFrame) -> tuple[PipelineModel, dict[int, float]] | None:
    """The trees and each kind's threshold, from all proposals; None if these are of only one sort.

    A kind without enough held-out examples of both sorts has no threshold and adds nothing.
    """
    digest = F.xxhash64("hit", "before", "after")
    examples = described.filter("wide").select(*FEATURES, F.col("passes").cast("double").alias("label"), digest.alias("digest"))
    examples = staged(examples, "personal-examples")
    held = F.pmod("digest", F.lit(1000)) < 1000 * HELD_OUT
    training = examples.filter(~held)
    if training.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, minInstancesPerNode=LEAF, seed=SEED)
    model = PipelineModel([VectorAssembler(inputCols=FEATURES, outputCol="features")])
    model = PipelineModel([*model.stages, trees.fit(model.transform(training))])
    bins = scored(model, examples.filter(held)).groupBy("place", F.floor(F.col("score") * 100).alias("bin"))
    bins = bins.agg(F.sum("label").alias("good"), F.count("*").alias("all")).collect()
    thresholds = {}
    for place in {b.place for b in bins}:
        good = total = 0
        mine = sorted((b for b in bins if b.place == place), key=lambda b: -b.bin)
        if min(sum(b.good for b in mine), sum(b["all"] - b.good for b in mine)) < EVIDENCE:
            continue
        for b in mine:
            good, total = good + b.good, total + b["all"]
            if good >= PRECISION * total:
                thresholds[place] = b.bin / 100
    return model, thresholds


def scored(model: PipelineModel, described: DataFrame) -> DataFrame:
    done = model.transform(described).withColumn("score", vector_to_array("probability")[1])
    return done.drop("features", "rawPrediction", "probability", "prediction")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``strict`` and ``spans``.

    Both are arrays of (start, place, end), in code points and sorted; ``place`` is the kind's number in
    ``KINDS``.  ``spans`` holds the strict ones and those selected by the trees that overlap no
    strict one.  A null text has none; repeated rows have equal results.
    """
    described = with_features(staged(all_matches(docs.select("doc_id", "text")), "personal-matches"))
    fit = fitted(described)
    chosen = F.lit(False)
    if fit is not None:
        model, thresholds = fit
        described = scored(model, described)
        for place, least in thresholds.items():
            chosen = chosen | ((F.col("place") == place) & (F.col("score") >= least))
    rows = described.withColumns({"strict": ~F.col("wide") & F.col("passes"), "chosen": F.col("wide") & chosen})
    # Both windows look back from each row: Spark works out a frame that runs to the end anew for every row.
    forth = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max(F.when(F.col("strict"), F.col("end"))).over(forth)
    later = F.min(F.when(F.col("strict"), F.col("start"))).over(back)
    free = ~F.coalesce((earlier > F.col("start")) | (later < F.col("end")), F.lit(False))
    rows = rows.withColumn("free", free)
    span = F.struct("start", "place", "end")
    return rows.groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("strict"), span))).alias("strict"),
        F.array_sort(F.collect_list(F.when(F.col("strict") | (F.col("chosen") & F.col("free")), span))).alias("spans"),
    ).drop("row")


def listed(spans: str) -> Column:
    """``kind:start:end`` of sorted spans, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["place"].cast("int") + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: strict matches by kind, their digest, and all spans to redact."""
    found = personal_spans(table(spark, folder, "documents"))
    count = lambda place: F.size(F.filter("strict", lambda s: s["place"] == place)).cast("long")
    return found.select(
        "doc_id",
        *[count(place).alias(f"n_{kind}") for place, kind in enumerate(KINDS)],
        F.sha2(listed("strict"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
