"""Token counts of whole texts.

No token crosses white space, so texts are split there and each word is encoded by itself.  Workers handle batches of about equal size in bytes and encode each distinct word of a batch once.
Only lengths leave the worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm.common import table

MAX_TOKENS = 2048
#: Bytes of text handled at once; longer texts are split at white space.
BATCH_BYTES = 24_000_000
#: Words encoded by one call.
ENCODED_WORDS = 20_000
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def vocabulary(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content, read once and sent with the tasks; by default from the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def safe_pieces(text: bytes, limit: int = BATCH_BYTES) -> Iterator[bytes]:
    """Cut a long text at the first white space after each ``limit`` bytes."""
    start = 0
    while (space := _SPACE.search(text, start + limit)) is not None:
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]


def balanced(texts: Iterable[bytes | None], limit: int = BATCH_BYTES) -> Iterator[list[tuple[int, bytes]]]:
    """Groups of (text number, piece) that hold about ``limit`` bytes each."""
    group, size = [], 0
    for i, text in enumerate(texts):
        for piece in safe_pieces(text or b"", limit):
            group.append((i, piece))
            size += len(piece)
            if size >= limit:
                yield group
                group, size = [], 0
    yield group


class WordTokenizer:
    """Token ids of texts, word by word, equal to those of the whole text."""

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.encode = Tokenizer.from_str(content).encode_batch_fast

    def ids(self, texts: Iterable[bytes | None]) -> Iterator[tuple[int, np.ndarray]]:
        """(text number, 32-bit ids) for each piece of the texts, in order.

        Each distinct word of a batch is encoded once.  To have fewer of them, words are lower-cased, as
        the tokenizer does anyway, unless a special token may be among them, and a closing comma
        or stop after a letter becomes a word, as it is a token by itself.
        """
        for group in balanced(texts):
            pieces = pa.array([piece for _, piece in group], pa.large_binary()).view(pa.large_string())
            if not pc.any(pc.match_substring(pieces, "<|")).as_py():
                pieces = pc.ascii_lower(pieces)
            pieces = pc.replace_substring_regex(pieces, r"([a-z])([,.])(\s|$)", r"\1 \2\3")
            split = pc.ascii_split_whitespace(pieces)
            words = split.flatten().dictionary_encode()
            distinct = words.dictionary.to_pylist()
            lengths, flat = [np.zeros(0, np.int64)], [np.zeros(0, "<u4")]
            for i in range(0, len(distinct), ENCODED_WORDS):
                encoded = self.encode(distinct[i : i + ENCODED_WORDS], add_special_tokens=False)
                found = [word.ids for word in encoded]
                lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
                flat.append(np.fromiter(chain.from_iterable(found), "<u4"))
            lengths, flat = np.concatenate(lengths), np.concatenate(flat)
            turn = words.indices.to_numpy()
            ends = np.append(0, np.cumsum(lengths[turn]))
            first = (np.cumsum(lengths) - lengths)[turn] - ends[:-1]
            ids = flat[np.repeat(first, lengths[turn]) + np.arange(ends[-1])]
            cuts = ends[split.offsets.to_numpy()]
            for (number, _), begin, end in zip(group, cuts, cuts[1:]):
                yield number, ids[begin:end]


@lru_cache(maxsize=1)
def worker_tokenizer(content: str) -> WordTokenizer:
    """One tokenizer per worker process."""
    return WordTokenizer(content)


def token_count(text: Column, content: str) -> Column:
    """Tokens of each whole text, without added special tokens; 0 for null."""
    sent = SparkSession.active().sparkContext.broadcast(content)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        lengths = np.zeros(len(texts), dtype=np.int64)
        for i, ids in worker_tokenizer(sent.value).ids(texts):
            lengths[i] += len(ids)
        return pd.Series(lengths)

    return count(text.cast("binary"))


def token_counts(docs: DataFrame, max_tokens: int = MAX_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens and over_limit. A null text is empty."""
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary(tokenizer)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, marking those that exceed a context of 2048 tokens."""
    return token_counts(table(spark, folder, "documents"))
