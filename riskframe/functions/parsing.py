"""Column expressions that type raw CSV text.

CSV fields arrive as text.  These expressions turn them into typed values
with Spark built-ins only, so parsing stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that stand for a missing value in uploads.
UPLOAD_NA_TOKENS = ["NULL", "null", "NA", "N/A", "n/a", "nan", "NaN", "None", "#N/A", "<NA>"]
# Those of exported history files, which come from tools with more spellings.
EXPORT_NA_TOKENS = [*UPLOAD_NA_TOKENS, "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN"]

# YYYY-MM-DD, ' ' or 'T', HH:MM:SS, up to six fraction digits, then Z or +HH:MM / -HH:MM.
_TIME_RE = (r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?"
            r"(Z|[+-]\d{2}:\d{2})?$")
# A decimal or exponent number.
_NUMBER_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INTEGER_RE = r"^[+-]?\d+$"


def null_token(c: Column, tokens: list[str]) -> Column:
    """An empty field or one of ``tokens`` becomes null; other text is kept as written."""
    return F.when((c == "") | c.isin(tokens), F.lit(None).cast("string")).otherwise(c)


def parse_utc_timestamp(c: Column) -> Column:
    """Parse 'YYYY-MM-DD[ T]HH:MM:SS[.ffffff][Z|+HH:MM]' to a UTC timestamp.

    An offset converts to UTC and no offset means UTC.  Impossible dates and
    any other text give null.
    """
    ok = c.rlike(_TIME_RE)
    date = F.regexp_extract(c, _TIME_RE, 1)
    clock = F.regexp_extract(c, _TIME_RE, 2)
    frac = F.regexp_extract(c, _TIME_RE, 3)
    zone = F.regexp_extract(c, _TIME_RE, 4)
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    text = F.concat(date, F.lit("T"), clock,
                    F.rpad(F.when(frac == "", F.lit(".")).otherwise(frac), 7, "0"), offset)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(ok, parsed)


def parse_decimal(c: Column) -> Column:
    """A decimal or exponent number, surrounding spaces ignored; else null."""
    t = F.trim(c)
    return F.when(t.rlike(_NUMBER_RE), t.try_cast("double"))


def parse_integer(c: Column) -> Column:
    """A whole number, surrounding spaces ignored; else null."""
    t = F.trim(c)
    return F.when(t.rlike(_INTEGER_RE), t.try_cast("long"))
