"""Fill-in-the-middle training examples.

A model learns to fill gaps from texts whose middle part is moved to the end.  Each text is cut
at two places between words, chosen by a hash of its id, and its three parts are written behind
markers, in one of two orders:

* ``psm``: prefix, suffix, middle;
* ``spm``: suffix, prefix, middle.

A share of the texts stays ``plain``, as do empty ones and those that hold a marker themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from riskframe.llm.common import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Share of texts to rearrange, and among these the share written suffix first, in per cent.
MOVED, SUFFIX_FIRST = 50, 80
SEED = 42
#: Bytes of text that are cut at once; a longer text is cut by itself.
BATCH_BYTES = 16_000_000
_UNIT_END = b"\xff"  # occurs in no UTF-8 text
_RESULT = (
    StructType().add("n", LongType()).add("prefix_chars", LongType()).add("middle_chars", LongType()).add("output", StringType())
)


def rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.StructArray:
    """Cut each text into units and write its parts in the order of its form.

    A unit is a word with the white space before it; white space at the end is a unit too.  The
    prefix ends after the smaller of ``first`` and ``second`` modulo (units + 1), the middle after the larger.
    """
    marked = pc.replace_substring_regex(texts, pattern=r"[^\x20\x09-\x0D]+", replacement=rb"\0" + _UNIT_END)
    split = pc.split_pattern(marked, pattern=_UNIT_END)
    units, parents = split.flatten(), pc.list_parent_indices(split)
    filled = pc.greater(pc.binary_length(units), 0)
    units, parents = units.filter(filled), parents.filter(filled).to_numpy()

    count = np.bincount(parents, minlength=len(texts))
    ordinals = np.arange(len(units)) - (np.cumsum(count) - count)[parents]
    cuts = np.sort([h.to_numpy(zero_copy_only=False) % (count + 1) for h in (first, second)], axis=0)
    role = (ordinals >= cuts[0][parents]).astype(np.int8) + (ordinals >= cuts[1][parents])

    def part(wanted: int) -> pa.Array:
        chosen = role == wanted
        offsets = np.append(0, np.cumsum(np.bincount(parents[chosen], minlength=len(texts))))
        lists = pa.LargeListArray.from_arrays(pa.array(offsets), units.filter(pa.array(chosen)))
        return pc.binary_join(lists, pa.scalar(b"", units.type))

    prefix, middle, suffix = part(0), part(1), part(2)
    p, s, m = (pa.scalar(marker.encode(), units.type) for marker in (PREFIX, SUFFIX, MIDDLE))
    joined = lambda *pieces: pc.binary_join_element_wise(*pieces, pa.scalar(b"", units.type))
    plain, spm = pc.equal(form, "plain"), pc.equal(form, "spm")
    moved = pc.if_else(spm, joined(s, suffix, p, prefix, m, middle), joined(p, prefix, s, suffix, m, middle))
    chars = lambda piece: pc.if_else(plain, None, pc.utf8_length(piece.view(pa.large_string())).cast(pa.int64()))
    output = pc.if_else(plain, texts, moved).view(pa.large_string()).cast(pa.string())
    return pa.StructArray.from_arrays(
        [pa.array(count), chars(prefix), chars(middle), output], ["n", "prefix_chars", "middle_chars", "output"]
    )


def byte_slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of consecutive slices that hold about ``limit`` bytes each."""
    place = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // limit
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return zip(starts, np.diff(starts, append=len(texts)))


@F.arrow_udf(_RESULT)
def _rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
    columns = (texts.cast(pa.large_binary()), first, second, form)
    done = [rearranged(*[c.slice(start, rows) for c in columns]) for start, rows in byte_slices(columns[0])]
    return pa.concat_arrays(done)


def fill_in_middle(docs: DataFrame, moved: int = MOVED, suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n (units), form, prefix_chars, middle_chars and output.

    A null text counts as empty, and bytes that are not valid UTF-8 become U+FFFD.  The choices
    depend on ``seed`` and doc_id alone, so repeated rows give equal results; a null id counts as empty text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    unfit = (text == "") | F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when(unfit | (number(2) % 100 >= moved), "plain").when(number(3) % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("doc_id", text.alias("text"), form.alias("form"), number(0).alias("first"), number(1).alias("second"))
    done = rows.select("doc_id", "form", _rearranged("text", "first", "second", "form").alias("done"))
    return done.select("doc_id", "done.n", "form", "done.prefix_chars", "done.middle_chars", "done.output")


def restored(output: Column, form: Column) -> Column:
    """The original text of an example.  A marker never occurs inside a part, so its first occurrence ends one."""
    after = lambda text, marker: F.substring(text, F.instr(text, marker) + len(marker), F.length(text))
    before = lambda text, marker: F.substring_index(text, marker, 1)
    middle = after(output, MIDDLE)
    psm = F.concat(before(after(output, PREFIX), SUFFIX), middle, before(after(output, SUFFIX), MIDDLE))
    spm = F.concat(before(after(output, PREFIX), MIDDLE), middle, before(after(output, SUFFIX), PREFIX))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, with digests of each example and of the text rebuilt from it."""
    done = fill_in_middle(table(spark, folder, "documents"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
