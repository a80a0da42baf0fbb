"""Physical-plan checks on the feature job: no Python UDF, no Expand, partial top-k before the shuffle."""

import os

import pytest
from pyspark.sql import functions as F
from riskframe.operators import evaluation as V
from riskframe.operators import features as FE
from riskframe.plans import feature_jobs as J
from riskframe.session import stored
from riskframe.sources.tables import load_transactions, load_users


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_and_no_expand(spark, data_root):
    plan = plan_text(J.user_features(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "Expand"):
        assert bad not in plan


def test_last_rows_limit_before_the_shuffle(spark, data_root):
    tx = FE.prepare_transactions(load_transactions(spark, os.path.join(data_root, "sf0.001")))
    plan = plan_text(FE.last_n_aggregates(tx))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan
    partial_at = plan.index("Partial")
    exchange_at = plan.rindex("Exchange hashpartitioning(id_user")
    assert exchange_at < partial_at


def test_scan_reads_only_needed_columns(spark, data_root):
    tx = FE.prepare_transactions(load_transactions(spark, os.path.join(data_root, "sf0.001")))
    plan = plan_text(FE.peak_aggregates(tx))
    scan = [ln for ln in plan.split("\n") if "FileScan parquet" in ln][0]
    assert "card_holder" not in scan and "amount" not in scan and "ingested_at" not in scan


def test_feature_table_reads_the_log_three_times(spark, data_root, monkeypatch):
    """Counted over the final plan and the plans of the two stored tables."""
    plans = []
    store = FE.stored
    monkeypatch.setattr(FE, "stored", lambda df, name: plans.append(plan_text(df)) or store(df, name))
    plans.append(plan_text(J.user_features(spark, os.path.join(data_root, "sf0.001"))))
    assert sum(plan.count("payment_tx.parquet") for plan in plans) == 3
    assert not any("Expand" in plan for plan in plans)


def test_peaks_send_the_log_once(spark, data_root):
    """Rows go to their block, then one row per block to its user."""
    tx = FE.prepare_transactions(load_transactions(spark, os.path.join(data_root, "sf0.001")))
    assert plan_text(FE.peak_aggregates(tx)).count("Exchange hashpartitioning") == 2


def test_peaks_hold_no_table_of_rows_or_events(spark, data_root):
    """Only blocks and users are aggregated; rows and their events are sorted, never hashed as well."""
    tx = FE.prepare_transactions(load_transactions(spark, os.path.join(data_root, "sf0.001")))
    assert plan_text(FE.peak_aggregates(tx)).count("HashAggregate(") == 4


def test_stored_tables_are_made_by_small_tasks(spark):
    """16 MB that do not compress are written by more than one task, though Spark would merge them into one."""
    name = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("a"), F.xxhash64("id", F.lit(1)).alias("b")).repartition("a")
    files = stored(rows, "small-tasks").inputFiles()
    spark.conf.set(name, before)
    assert len(files) > 1


def test_registration_join_sends_moments_as_numbers(spark):
    """Two users: one with rows before 1970, up to an hour after registration and later; one without registration."""
    hour = 3_600_000_000
    moments = [(-5, 1, 0), (hour, 0, 1), (hour + 1, 1, 1)]
    categories = [(0, "fraud", 3), (2, "b", 1), (2, "a", 2), (3, "a", 3)]
    blocks = spark.createDataFrame(
        [(1, moments, categories), (2, moments, categories)],
        "id_user long, moments array<struct<at: long, is_fail: int, is_fraud_error: int>>, "
        "categories array<struct<category: int, value: string, rows: long>>")
    users = spark.range(1, 2).select(F.col("id").alias("id_user"), F.timestamp_micros(F.lit(0)).alias("timestamp_reg"),
                                     F.lit("b").alias("reg_country"))
    totals = FE.registration_totals(blocks, users)
    above, found, _ = totals._jdf.queryExecution().optimizedPlan().toString().partition("transform(moments")
    assert found and "Join" in above
    assert "categories" not in above
    # By place, payment countries are third and card countries fourth.
    assert [tuple(r) for r in totals.orderBy("id_user").collect()] == [(1, 0.0, 1 / 3, 2, 1, 1), (2, 0.0, 0.0, 0, 0, 0)]


def test_summaries_hold_places_and_countries_only(spark, data_root, monkeypatch):
    """Heads and tails have places for their order, not ids; categories that the plain aggregates give are left out."""
    kept = {}
    store = FE.stored
    monkeypatch.setattr(FE, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    J.user_features(spark, os.path.join(data_root, "sf0.001"))
    blocks = kept["block-summaries"]
    for ends in ("head", "tail"):
        assert "tx_id" not in blocks.schema[ends].dataType.elementType.names
    assert "timestamp_tr" not in blocks.schema["tail"].dataType.elementType.names
    found = {r[0] for r in blocks.select(F.inline("categories")).select("category").distinct().collect()}
    assert found == {FE.CATEGORIES.index(c) for c in ("payment_country", "card_country")}


def test_log_aggregates_send_no_set_of_error_groups(spark, data_root):
    tx = FE.prepare_transactions(load_transactions(spark, os.path.join(data_root, "sf0.001")))
    found = FE.log_aggregates(tx).select("id_user", "unique_error_group_count")
    assert "collect_set" not in plan_text(found)
    expected = tx.groupBy("id_user").agg(F.countDistinct("error_group"))
    assert found.exceptAll(expected).isEmpty() and found.count() == expected.count()


def test_stored_tables_are_compressed_with_zstd(spark):
    assert all(f.endswith(".zstd.parquet") for f in stored(spark.range(10), "compressed").inputFiles())


def test_review_normalises_names_of_its_users_only(spark, data_root):
    """Names are normalised after the join that picks the reviewed users."""
    folder = os.path.join(data_root, "sf0.001")
    tx, users = FE.prepare_transactions(load_transactions(spark, folder)), FE.prepare_users(load_users(spark, folder))
    scored = users.filter("is_fraud = 0").select("id_user", "is_fraud", F.lit(0.9).alias("score"))
    plan = plan_text(V.false_positive_review(tx, users, scored))
    assert plan.index("miss|dr") < plan.index("Join")


def test_packed_cards_stay_different(spark):
    cards = ["00", "0", "", "0000", "ab", "AB", "missing", "\x00", "0001", "30", "3030", "é"]
    packed = FE.with_packed_cards(spark.createDataFrame([(c,) for c in cards * 2], "card_mask_hash string"))
    assert packed.distinct().count() == len(cards)
