import csv
import datetime as dt
import os
import re

import pytest

from riskframe.plans import ingest_jobs as IJ
from riskframe.sources import uploads as U

NA = {"", "NULL", "null", "NA", "N/A", "n/a", "nan", "NaN", "None", "#N/A", "<NA>"}
TIME = re.compile(r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def brute_time(v):
    m = TIME.match(v)
    if not m:
        return None
    frac = (m.group(3) or ".")[1:].ljust(6, "0")
    zone = m.group(4) or "Z"
    zone = "+00:00" if zone == "Z" else zone
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}{zone}")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def brute_int(v):
    v = v.strip()
    return int(v) if re.fullmatch(r"[+-]?\d+", v) else None


def brute_float(v):
    v = v.strip()
    return float(v) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v) else None


def brute_force(pdf, feed):
    cols = U.FEEDS[feed]
    lines = pdf[pdf.feed == feed].drop_duplicates(["file_name", "line_no"])
    out, quarantined = {}, set()
    for name, g in lines.groupby("file_name"):
        g = g.sort_values("line_no")
        header = next(csv.reader([g[g.line_no == 1].line.iloc[0]]))
        header = [h.strip() for h in header]
        for rec in g[g.line_no > 1].itertuples():
            if rec.line.strip() == "":
                continue
            fields = next(csv.reader([rec.line]))
            if len(fields) != len(header):
                quarantined.add((name, rec.line_no))
                continue
            row = dict(zip(header, fields))
            typed = []
            for c, t in cols:
                v = row.get(c)
                if v is None or v in NA:
                    typed.append(None)
                elif t.typeName() == "long":
                    typed.append(brute_int(v))
                elif t.typeName() == "timestamp":
                    typed.append(brute_time(v))
                elif t.typeName() == "double":
                    typed.append(brute_float(v))
                else:
                    typed.append(v)
            out[(name, rec.line_no)] = typed
    return out, quarantined


@pytest.mark.parametrize("feed,job", [("transactions", IJ.ingest_transaction_uploads),
                                      ("users", IJ.ingest_user_uploads)])
@pytest.mark.parametrize("sf_name", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, data_root, tmp_path, feed, job, sf_name):
    sf = os.path.join(data_root, sf_name)
    raw = spark.read.parquet(os.path.join(sf, "csv_uploads.parquet")).toPandas()
    expected, quarantined = brute_force(raw, feed)
    target = str(tmp_path / "target")
    got = job(spark, sf, target).toPandas()
    assert len(got) == len(expected)
    cols = [c for c, _ in U.FEEDS[feed]]
    bad = []
    for rec in got.itertuples(index=False):
        key = (rec.file_name, rec.line_no)
        exp = expected[key]
        for c, e in zip(cols, exp):
            g = getattr(rec, c)
            g = None if g is None or (not isinstance(g, str) and g != g) else g
            if hasattr(g, "to_pydatetime"):
                g = g.to_pydatetime().replace(tzinfo=None)
            if isinstance(e, float) and g is not None:
                ok = abs(e - g) <= 1e-9 * max(1.0, abs(e))
            else:
                ok = g == e
            if not ok:
                bad.append((key, c, g, e))
    assert not bad, bad[:10]
    q = U.committed_table(spark, target, "quarantine", U.QUARANTINE_SCHEMA).toPandas()
    assert set(zip(q.file_name, q.line_no)) >= quarantined
    # A rerun loads no file twice.
    again = job(spark, sf, target).toPandas()
    assert len(again) == len(got)


def lines(spark, rows):
    return spark.createDataFrame([(f, n, "users", t) for f, n, t in rows], "file_name string, line_no long, feed string, line string")


def load(spark, target, *parts):
    for part in parts:
        U.load_new_files(lines(spark, part), "users", target)
    return {r.id_user: r for r in U.committed_table(spark, target, "rows", U.typed_schema("users")).collect()}


def test_file_in_parts_loads_whole(spark, tmp_path):
    """Made-up files: one whose header comes first, one whose header comes last; all parts arrive twice."""
    first = [("a", 1, "id_user,email"), ("a", 2, "1,x@y.z"), ("b", 3, "4,q@r.s")]
    second = [("a", 3, "2,u@v.w"), ("b", 1, "id_user,email"), ("b", 2, "3,k@l.m")]
    got = load(spark, str(tmp_path / "t"), first, second, first, second)
    assert sorted(got) == [1, 2, 3, 4]
    assert U.committed_table(spark, str(tmp_path / "t"), "rows", U.typed_schema("users")).count() == 4


def test_odd_lines(spark, tmp_path):
    """A long quoted field, carriage returns, and a header that names a column twice (made-up rows)."""
    long = "x" * 100_000
    got = load(spark, str(tmp_path / "t"), [
        ("a", 1, "id_user,email\r"), ("a", 2, f'1,"{long}""y"\r'), ("b", 1, "id_user,email,email"), ("b", 2, "2,c,d"),
    ])
    assert sorted(got) == [1] and got[1].email == long + '"y'


def test_upsert_keeps_labels(spark):
    users = "id_user long, timestamp_reg timestamp, traffic_type string, gender string, reg_country string, email string"
    current = spark.createDataFrame([(1, None, "a", None, None, "old", 1)], users + ", is_fraud int")
    new = spark.createDataFrame([("f", 2, i, None, "b", None, None, "new") for i in (1, 2)], "file_name string, line_no long, " + users)
    got = {r.id_user: (r.email, r.is_fraud) for r in U.upsert_users(current, new).collect()}
    assert got == {1: ("new", 1), 2: ("new", None)}


def test_only_listed_missing_texts_become_null(spark, tmp_path):
    """Spellings of a missing value that uploads do not use are kept as written (made-up rows)."""
    kept = ["#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN"]
    rows = [("a", 1, "id_user,email")] + [("a", i + 2, f"{i},{text}") for i, text in enumerate([*kept, "n/a", "NaN"])]
    got = load(spark, str(tmp_path / "t"), rows)
    assert [got[i].email for i in range(10)] == [*kept, None, None]
