"""One name per country, whatever its spelling."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import cleaning as C

_HANGUL = r"[\x{ac00}-\x{d7a3}]"


@cache
def base_letters() -> tuple[str, str]:
    """All characters that Unicode composes of a letter and accents, then all accents; and the letters in the same order."""
    composed, letters, marks = [], [], []
    for c in map(chr, range(sys.maxunicode + 1)):
        if unicodedata.category(c)[0] == "M":
            marks.append(c)
        elif unicodedata.decomposition(c)[:1] not in ("", "<"):
            composed.append(c)
            letters.append("".join(d for d in unicodedata.normalize("NFD", c) if unicodedata.category(d)[0] != "M"))
    return "".join(composed + marks), "".join(letters)


def _syllable_parts(c: Column) -> Column:
    """The letters of a Korean syllable, which Unicode composes by arithmetic."""
    place = F.ascii(c) - 0xAC00
    letter = lambda code: F.decode(F.unhex(F.hex(code.cast("int"))), "UTF-16BE")
    last = F.when(place % 28 > 0, letter(0x11A7 + place % 28)).otherwise("")
    parts = F.concat(letter(0x1100 + F.floor(place / 588)), letter(0x1161 + F.floor(place % 588 / 28)), last)
    return F.when(c.rlike(_HANGUL), parts).otherwise(c)


def without_accents(text: Column) -> Column:
    """Text without the marks of its canonical decomposition."""
    plain = F.translate(text, *base_letters())  # characters without a counterpart are removed
    korean = F.array_join(F.transform(F.split(plain, ""), _syllable_parts), "")
    return F.when(plain.rlike(_HANGUL), korean).otherwise(plain)


def country_key(spelling: Column) -> Column:
    """Equal for spellings that differ only by accents and a leading "the"."""
    return F.regexp_replace(without_accents(spelling), f"^the{C.SPACE_RUN}", "")


def country_spelling_map(tx: DataFrame, users: DataFrame) -> DataFrame:
    """(spelling, country, n_uses): each spelling with the most used one of its country, the smallest on ties.

    ``tx`` and ``users`` are cleaned.  Uses are counted before spellings are compared, so no
    step depends on how often a country occurs.
    """
    used = tx.select(F.explode(F.array("card_country", "payment_country")).alias("spelling"))
    used = used.union(users.select("reg_country")).filter(~F.col("spelling").isin(C.MISSING, ""))
    counts = used.groupBy("spelling").agg(F.count(F.lit(1)).alias("n_uses"))
    best = F.min(F.struct(-F.col("n_uses"), "spelling")).over(Window.partitionBy("key"))
    return counts.withColumn("key", country_key(F.col("spelling"))).select("spelling", best["spelling"].alias("country"), "n_uses")
