"""From a raw corpus to packed training sequences.

Each stage takes (spark, docs, folder), where ``folder`` holds the input tables, and returns
the documents it keeps with their columns; the last returns the packing.  A stage's result is
stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.common import staged, table
from riskframe.llm.mixing import mixed_documents
from riskframe.llm.packing import packed_documents
from riskframe.llm.resample import drawn_documents
from riskframe.llm.secrets import masked
from riskframe.llm.simhash import drop_near_duplicates


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that resemble those labelled as good."""
    return drawn_documents(docs, table(spark, folder, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with its secrets masked."""
    return masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source in proportion to its weight; documents of small sources may repeat."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokenized documents into training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", deduplicate),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
