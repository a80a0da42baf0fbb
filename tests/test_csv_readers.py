"""CSV exports of the log and user table, read by name with NA tokens (rows made up for the test)."""

import datetime as dt

from riskframe.sources.tables import read_transactions_csv, read_users_csv


def test_transactions_csv(spark, tmp_path):
    path = tmp_path / "tx.csv"
    path.write_text(
        "amount,id_user,tx_id,timestamp_tr,status,card_holder\n"
        '"1,5",7,1,2024-01-02 03:04:05,Success,"Smith, ""J"""\n'
        "NA,8,2,2024-01-02T03:04:05.5+01:00,NULL,\n"
        " 1e3 ,x,3,not a time,fail,<NA>\n",
        encoding="utf-8",
    )
    rows = {r.tx_id: r for r in read_transactions_csv(spark, str(path)).collect()}
    assert rows[1].amount is None and rows[1].id_user == 7 and rows[1].card_holder == 'Smith, "J"'
    assert rows[1].timestamp_tr == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert rows[2].amount is None and rows[2].status is None and rows[2].card_holder is None
    assert rows[2].timestamp_tr == dt.datetime(2024, 1, 2, 2, 4, 5, 500000)
    assert rows[3].amount == 1000.0 and rows[3].id_user is None and rows[3].timestamp_tr is None
    assert rows[3].card_country is None


def test_users_csv(spark, tmp_path):
    path = tmp_path / "users.csv"
    path.write_text("id_user,email,timestamp_reg\n5,a@b.c,2024-02-29 00:00:00Z\n6,n/a,2023-02-29 00:00:00\n",
                    encoding="utf-8")
    rows = {r.id_user: r for r in read_users_csv(spark, str(path)).collect()}
    assert rows[5].email == "a@b.c" and rows[5].timestamp_reg == dt.datetime(2024, 2, 29)
    assert rows[6].email is None and rows[6].timestamp_reg is None and rows[6].traffic_type is None


def test_quoted_breaks_float_ids_and_text_amounts(spark, tmp_path):
    from riskframe.functions.cleaning import coerce_amount

    path = tmp_path / "tx.csv"
    path.write_text('tx_id,id_user,card_holder,status\n1,123.0,"Ann\nLee",#N/A N/A\n', encoding="utf-8")
    row = read_transactions_csv(spark, str(path)).first()
    assert (row.id_user, row.card_holder, row.status) == (123, "Ann\nLee", None)
    amounts = spark.createDataFrame([("abc",), ("2.5",), (None,)], "a string")
    assert [r[0] for r in amounts.select(coerce_amount(amounts.a)).collect()] == [0.0, 2.5, 0.0]


def test_any_cut_of_a_file_gives_the_same_records(spark, tmp_path):
    """Many records span lines; the file is read in ranges of a few hundred bytes."""
    import random

    rng = random.Random(4)
    parts = ["a", ",", '""', "\n", "\n\n", "é", " ", "\r", "long word " * 20]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 3, 12]))) + "." for _ in range(800)]
    lines = ["card_holder,tx_id", *[f'"{t}",{i}' for i, t in enumerate(texts)]]
    (tmp_path / "a.csv").write_text("\n".join(lines), encoding="utf-8", newline="")
    (tmp_path / "b.csv").write_text('tx_id,status,card_holder\r\n800,ok,last\r\n\r\n', encoding="utf-8", newline="")
    texts.append("last")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    for cut in ("300b", "7000b", before):
        spark.conf.set(size, cut)
        rows = read_transactions_csv(spark, str(tmp_path)).select("tx_id", "card_holder").collect()
        assert {r.tx_id: r.card_holder for r in rows} == {i: t.replace('""', '"') for i, t in enumerate(texts)}
        assert len(rows) == len(texts)
    spark.conf.set(size, before)


def test_records_inside_a_range_are_not_sent_elsewhere():
    """Of a range's records only the first and the unfinished last one need the ranges beside it."""
    import pyarrow as pa

    from riskframe.sources.records import _pieces

    lines = ['end"', *[x for i in range(500) for x in (f'{i},"a', 'b"')], 'last,"c', "d"]
    n = len(lines)
    batch = pa.RecordBatch.from_pydict({"part": pa.array([7] * n, pa.int64()), "open": [True] * n, "value": lines})
    rows = [r for piece in _pieces(iter([batch.slice(0, 400), batch.slice(400)])) for r in piece.to_pylist()]
    assert [r["text"] for r in rows if r["edge"] == 0] == [f'{i},"a\nb"' for i in range(500)]
    assert [(r["edge"], r["begins"], r["text"]) for r in rows if r["edge"]] == [(1, False, 'end"'), (2, True, 'last,"c\nd')]
