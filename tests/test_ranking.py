"""Ranking helpers: a group bigger than one partition is ranked across many tasks, exactly."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditlens.functions.periods import with_billing_period
from creditlens.operators.usage import rank_all, rank_within
from creditlens.plans.usage_queries import usage_by_user
from creditlens.sources.tables import usage_events


def test_rank_all_spreads_a_hot_group_and_matches_a_plain_window(spark):
    # One hot group of 20,000 rows next to many single-row groups; values repeat to force ties.
    hot = spark.range(20000).select(F.lit("hot").alias("g"), F.format_string("k%05d", "id").alias("k"),
                                    (F.col("id") % 97 / 7.0).alias("v"))
    cold = spark.range(3000).select(F.format_string("g%04d", "id").alias("g"), F.lit("k").alias("k"), F.col("id").cast("double").alias("v"))
    df = hot.unionByName(cold).repartition(16)
    # Without adaptive coalescing the 8 range partitions stay apart, so the hot group is split.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = rank_all(df, ["g"], "v", "k", index_col="r", base=1, running_col="v", running_name="run", group_total_name="tot")
        got_rows = got.collect()
        spread = df.repartitionByRange("g", "v").where("g = 'hot'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert spread > 1
    want = {(r["g"], r["k"]): r["r"] for r in rank_within(df, ["g"], "v", "k", index_col="r", base=1, limit=10**9).collect()}
    assert {(r["g"], r["k"]): r["r"] for r in got_rows} == want
    hot_sorted = sorted((r for r in got_rows if r["g"] == "hot"), key=lambda r: r["r"])
    running, total = 0.0, sum(r["v"] for r in hot_sorted)
    for r in hot_sorted:
        running += r["v"]
        assert abs(r["run"] - running) < 1e-6 and abs(r["tot"] - total) < 1e-6


def test_rank_all_ascending(spark):
    df = spark.createDataFrame([("a", "x", 3.0), ("a", "y", 1.0), ("a", "z", 1.0), ("b", "x", 2.0)], "g string, k string, v double")
    got = {(r["g"], r["k"]): r["i"] for r in rank_all(df, ["g"], "v", "k", descending=False, index_col="i").collect()}
    assert got == {("a", "y"): 0, ("a", "z"): 1, ("a", "x"): 2, ("b", "x"): 0}


def test_rank_all_with_adaptive_coalescing(spark):
    hot = spark.range(30000).select(F.lit("hot").alias("g"), F.format_string("k%05d", "id").alias("k"),
                                    ((F.col("id") * 7919) % 1000 / 3.0).alias("v"))
    cold = spark.range(500).select(F.format_string("g%04d", "id").alias("g"), F.lit("k").alias("k"), F.col("id").cast("double").alias("v"))
    df = hot.unionByName(cold).repartition(16)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4096")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        got = rank_all(df, ["g"], "v", "k", index_col="r", base=1, running_col="v", running_name="run").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {(r["g"], r["k"]): r["r"] for r in rank_within(df, ["g"], "v", "k", index_col="r", base=1, limit=10**9).collect()}
    assert {(r["g"], r["k"]): r["r"] for r in got} == want
    hot_sorted = sorted((r for r in got if r["g"] == "hot"), key=lambda r: r["r"])
    running = 0.0
    for r in hot_sorted:
        running += r["v"]
        assert abs(r["run"] - running) < 1e-6


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_user_ranks_keep_every_row_over_many_partitions(spark, data_root, adaptive):
    events = usage_events(spark, os.path.join(data_root, "sf0.1"))
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        totals = usage_by_user(spark, os.path.join(data_root, "sf0.1"))
        key = Window.partitionBy("space_id", "service_period_start_ms").orderBy(F.round("total_usage", 6).desc(), "user_id")
        wrong = totals.withColumn("_want", F.row_number().over(key)).where("user_rank != _want").count()
        rows = totals.count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    users = events.where("space_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL")
    assert wrong == 0 and rows == with_billing_period(users).select("space_id", "service_period_start_ms", "user_id").distinct().count()
