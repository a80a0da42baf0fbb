"""Loading raw CSV uploads (one row per line) into typed tables, exactly once per file.

Each upload file arrives as rows ``(file_name, line_no, feed, line)``.  Line 1
is a header that names the columns in any order.  Lines are parsed with
Spark expressions only: a regular expression validates the whole line as
comma-separated fields (double-quoted when needed, doubled quotes inside),
another extracts the fields, and the header's names bind them by position.
Lines whose field count differs from the header's, or that are not valid
CSV, are quarantined with a reason.

Exactly-once loading uses a commit ledger next to the output: every run
writes its rows under a fresh batch folder and then records the batch and
its file names in the ledger.  Readers only see committed batches, and a
rerun skips every line a committed batch already holds, so a run that
stopped half-way leaves no visible rows and its lines load again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import parsing

# A CSV field: quoted (a doubled quote stands for one) or unquoted without commas.
# Possessive repeats keep long fields off the matcher's stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
_LINE_RE = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Every field follows a comma once one is put in front of the line, so no match is empty.
_FIELD_RE = r',("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'

TRANSACTION_COLUMNS = [
    ("tx_id", T.LongType()),
    ("id_user", T.LongType()),
    ("timestamp_tr", T.TimestampType()),
    ("amount", T.DoubleType()),
    ("status", T.StringType()),
    ("error_group", T.StringType()),
    ("card_mask_hash", T.StringType()),
    ("card_holder", T.StringType()),
    ("transaction_type", T.StringType()),
    ("card_country", T.StringType()),
    ("payment_country", T.StringType()),
]

USER_COLUMNS = [
    ("id_user", T.LongType()),
    ("timestamp_reg", T.TimestampType()),
    ("traffic_type", T.StringType()),
    ("gender", T.StringType()),
    ("reg_country", T.StringType()),
    ("email", T.StringType()),
]

NO_HEADER = "no header line"

FEEDS = {"transactions": TRANSACTION_COLUMNS, "users": USER_COLUMNS}


def parse_fields(line: Column) -> Column:
    """The fields of a CSV line, unquoted; null when the line is not valid CSV.  A closing carriage return is dropped."""
    line = F.regexp_replace(line, r"\r$", "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_RE), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(line.rlike(_LINE_RE), unquoted)


def _typed(value: Column, dtype: T.DataType) -> Column:
    v = parsing.null_token(value, parsing.UPLOAD_NA_TOKENS)
    if isinstance(dtype, T.LongType):
        return parsing.parse_integer(v)
    if isinstance(dtype, T.TimestampType):
        return parsing.parse_utc_timestamp(v)
    if isinstance(dtype, T.DoubleType):
        return parsing.parse_decimal(v)
    return v


def parse_uploads(uploads: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) for one feed of the upload table, which holds each file's header.

    A file delivered twice repeats its (file_name, line_no) rows; they are
    collapsed first, so each file counts once.
    """
    columns = FEEDS[feed]
    lines = uploads.filter(F.col("feed") == feed).dropDuplicates(["file_name", "line_no"])
    lines = lines.withColumn("fields", parse_fields(F.col("line")))
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.transform("fields", lambda f: F.trim(f)).alias("header")
    )
    body = lines.filter(F.col("line_no") > 1).filter(~F.col("line").rlike(r"^\s*$"))
    body = body.join(headers, "file_name", "left")
    n_fields = F.size("fields")
    reason = (
        F.when(F.col("header").isNull(), F.lit(NO_HEADER))
        .when(F.size(F.array_distinct("header")) < F.size("header"), F.lit("header repeats a column"))
        .when(F.col("fields").isNull(), F.lit("malformed quoting"))
        .when(n_fields != F.size("header"), F.concat(F.lit("expected "), F.size("header").cast("string"),
                                                      F.lit(" fields, found "), n_fields.cast("string")))
    )
    body = body.withColumn("reason", reason)
    quarantine = body.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    good = body.filter(F.col("reason").isNull())
    bound = good.withColumn("row", F.map_from_arrays("header", "fields"))
    typed = bound.select(
        "file_name", "line_no", *[_typed(F.col("row")[name], dtype).alias(name) for name, dtype in columns]
    )
    return typed, quarantine


# ---------------------------------------------------------------------------
# Exactly-once loading with a commit ledger
# ---------------------------------------------------------------------------

LEDGER_SCHEMA = "batch_id string, file_name string"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def committed_files(spark: SparkSession, target: str) -> DataFrame:
    ledger = f"{target}/_ledger"
    if not _exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).json(ledger)


def committed_table(spark: SparkSession, target: str, part: str, schema: T.StructType) -> DataFrame:
    """Rows of committed batches only (``part`` is 'rows' or 'quarantine')."""
    batches = committed_files(spark, target).select("batch_id").distinct()
    path = f"{target}/{part}"
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.StringType())])
    rows = spark.read.schema(with_batch).parquet(path)
    return rows.join(batches, "batch_id", "left_semi").drop("batch_id")


def load_new_files(uploads: DataFrame, feed: str, target: str) -> str | None:
    """Append the typed rows and quarantine of lines not yet committed under ``target``.

    A file may arrive in parts: its header is kept, and lines that came before it load when it arrives.
    Returns the new batch id, or None when there was nothing new.
    """
    spark = uploads.sparkSession
    key = ["file_name", "line_no"]
    line = F.col("line_no") > 1
    given = uploads.filter(F.col("feed") == feed).select(*key, "feed", "line")
    headers = committed_table(spark, target, "headers", HEADER_SCHEMA)
    held = committed_table(spark, target, "quarantine", QUARANTINE_SCHEMA)
    early = held.filter(F.col("reason") == NO_HEADER).join(given.filter(~line).select("file_name"), "file_name", "left_semi")
    done = committed_table(spark, target, "rows", typed_schema(feed)).select(*key)
    done = done.union(held.join(early, key, "left_anti").select(*key)).union(headers.select(*key))
    lines = given.unionByName(early.select(*key, F.lit(feed).alias("feed"), "line"))
    fresh = lines.filter(~F.col("line").rlike(r"^\s*$")).join(done, key, "left_anti")
    if fresh.isEmpty():
        return None
    batch = uuid.uuid4().hex
    known = headers.join(fresh.select("file_name"), "file_name", "left_semi").withColumn("feed", F.lit(feed))
    typed, quarantine = parse_uploads(fresh.unionByName(known), feed)
    parts = {"rows": typed, "quarantine": quarantine, "headers": fresh.filter(~line).select(*key, "line").distinct()}
    for part, rows in parts.items():
        rows.withColumn("batch_id", F.lit(batch)).write.mode("append").partitionBy("batch_id").parquet(f"{target}/{part}")
    # The ledger entry is the commit: written last, one small file per batch.
    fresh.select(F.lit(batch).alias("batch_id"), "file_name").distinct().coalesce(1).write.mode("append").json(
        f"{target}/_ledger"
    )
    return batch


def typed_schema(feed: str) -> T.StructType:
    return T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
        + [T.StructField(n, t) for n, t in FEEDS[feed]]
    )


HEADER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def upsert_users(current: DataFrame, uploaded: DataFrame) -> DataFrame:
    """The user table with uploaded users merged in by id_user.

    An uploaded user replaces any existing row with its id; among several
    uploaded rows for one id the last (by file name, then line) wins.
    Uploads carry no label, so a known user keeps theirs.
    """
    latest = (
        uploaded.filter(F.col("id_user").isNotNull())
        .groupBy("id_user")
        .agg(F.max_by(F.struct(*[n for n, _ in USER_COLUMNS if n != "id_user"]),
                      F.struct("file_name", "line_no")).alias("u"))
        .select("id_user", "u.*")
        .join(current.select("id_user", "is_fraud"), "id_user", "left")
    )
    kept = current.join(latest.select("id_user"), "id_user", "left_anti")
    return kept.unionByName(latest.select(*current.columns))
