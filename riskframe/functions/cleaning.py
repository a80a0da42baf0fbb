"""Column expressions that clean raw payment text and numbers.

Everything here returns a ``Column`` built from Spark's own functions, so the
cleaning runs inside whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "missing"

# White space as Python's str.strip and str.isspace see it: ASCII controls
# \t-\r and \x1c-\x1f, space, \x85, no-break space and the Unicode spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression character class body.
_WS_CLASS = (
    r"\t\n\x0B\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# Holder-name normalisation patterns, applied in this order: characters other
# than a-z, 0-9 and white space; the titles mr, mrs, ms, miss, dr and then
# one-letter words (one pass: removing a title never creates a new word);
# runs of white space.
_NOT_NAME_CHAR = rf"[^a-z0-9{_WS_CLASS}]"
_TITLE_OR_LETTER = r"\b(?:mr|mrs|ms|miss|dr|[a-z])\b"
SPACE_RUN = rf"[{_WS_CLASS}]+"

# Decline-text rules: the first rule whose text is contained names the group.
ERROR_RULES = [
    ("fraud", "fraud"),
    ("3ds", "3ds"),
    ("insufficient", "insuff"),
    ("do not honor", "dnh"),
    ("limit exceeded", "limit"),
    ("issuer decline", "issuer_decline"),
    ("cvv", "cvv"),
    ("card problem", "card_problem"),
    ("invalid", "invalid"),
    ("technical", "technical"),
]
# Texts that mean "no decline reason".
NO_ERROR_TEXTS = ["", "nan", "none", "missing"]
# The twelve error groups.
ERROR_GROUPS = ["none", "fraud", "3ds", "insuff", "dnh", "limit", "issuer_decline", "cvv",
                "card_problem", "invalid", "technical", "other"]


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.trim(c, F.lit(WHITESPACE))


def normalize_text(c: Column) -> Column:
    """Null becomes 'missing'; anything else is stripped and lower-cased.

    Filling comes first, so a blank value ends as '' rather than 'missing'.
    """
    return F.lower(strip_edges(F.coalesce(c.cast("string"), F.lit(MISSING))))


def normalize_holder(cleaned_holder: Column) -> Column:
    """Card holder name without punctuation, titles or initials; '' -> 'missing'."""
    s = F.lower(cleaned_holder)
    s = F.regexp_replace(s, _NOT_NAME_CHAR, " ")
    s = F.regexp_replace(s, _TITLE_OR_LETTER, " ")
    s = strip_edges(F.regexp_replace(s, SPACE_RUN, " "))
    return F.coalesce(F.nullif(s, F.lit("")), F.lit(MISSING))


def classify_error(cleaned_text: Column) -> Column:
    """Map a cleaned decline text to one of the twelve error groups."""
    expr = F.when(cleaned_text.isin(NO_ERROR_TEXTS), F.lit("none"))
    for needle, group in ERROR_RULES:
        expr = expr.when(cleaned_text.contains(needle), F.lit(group))
    return expr.when(cleaned_text.isin(ERROR_GROUPS), cleaned_text).otherwise(F.lit("other"))


def coerce_amount(c: Column) -> Column:
    """Amount as a double; null, NaN and text that is no number become 0.0."""
    d = c.try_cast("double")
    return F.coalesce(F.nanvl(d, F.lit(None).cast("double")), F.lit(0.0))


def email_domain(cleaned_email: Column) -> Column:
    """Text after the last '@' (the whole text without one); '' -> 'missing'."""
    dom = F.substring_index(cleaned_email, "@", -1)
    return F.coalesce(F.nullif(dom, F.lit("")), F.lit(MISSING))


def flag(cond: Column) -> Column:
    """A 0/1 integer flag that is 0 when the condition is null."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def sanitize_double(c: Column) -> Column:
    """Null, NaN and +/- infinity become -1.0 (the 'undefined' sentinel)."""
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(-1.0)).otherwise(c)


def sanitize_integral(c: Column) -> Column:
    """Null counts become -1."""
    return F.coalesce(c, F.lit(-1).cast("long"))


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts.cast("timestamp"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed fractional seconds from ``earlier`` to ``later``; null if either is."""
    return (micros(later) - micros(earlier)) / F.lit(1_000_000.0)
