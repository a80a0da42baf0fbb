"""Ranks and ordered exports, with so many partitions that rows do spread."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskframe.operators import ranks
from riskframe.sources import sinks


@pytest.fixture
def many_parts(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_ranks_match_sorting(spark, many_parts):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "a", "a", "b"]), rng.choice([None, 0.5, 0.5, 0.5, 0.1, float(i)])) for i in range(700)]
    df = spark.createDataFrame(rows, "id long, kind string, score double")
    got = {r.id: r["rank"] for r in ranks.ranked(df, [F.desc("score"), F.asc("id")], "kind").collect()}
    for kind in (None, "a", "b"):
        order = sorted((r for r in rows if r[1] == kind), key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
        assert [got[r[0]] for r in order] == list(range(1, len(order) + 1))
    assert ranks.ranked(df.filter("false"), [F.col("id")]).count() == 0


def test_equal_scores_spread_over_tasks(spark, many_parts):
    df = spark.range(100_000).withColumn("score", F.lit(0.5))
    sizes = ranks.in_ranges(df, [F.desc("score"), F.asc("id")]).groupBy("_range").count()
    assert sizes.count() == 16 and sizes.agg(F.max("count")).first()[0] < 20_000


def test_export_parts_are_in_order(spark, many_parts, tmp_path):
    sinks.write_review(spark.range(5_000).select((F.col("id") * 7919 % 5_000).alias("id")).orderBy(F.desc("id")), str(tmp_path / "out"))
    parts = sorted(Path(tmp_path, "out").glob("part-*.csv"))
    lines = [line for part in parts for line in part.read_text().split() if line != "id"]
    assert len(parts) > 1 and lines == [str(i) for i in range(4_999, -1, -1)]
