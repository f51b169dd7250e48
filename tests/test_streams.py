"""Streaming jobs: restarts lose and repeat nothing, and the final answer equals the batch one."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditlens.operators import responses as R
from creditlens.sources import tables as T
from creditlens.streaming import response_streams as RS


def _land(df, folder, parts, order_col):
    """Split a table into ``parts`` files in ``order_col`` order, as if they landed one by one."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p:03d}"))


def _move_in(stage, landing, names):
    for n in names:
        src = os.path.join(stage, n)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"{n}-{f}"))


def _run(start, spark, landing, target, checkpoint):
    q = start(spark, landing, target, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None


def test_reply_ingest_restart_adds_nothing(spark, scratch, sf001):
    replies = T.usage_responses(spark, sf001)
    stage, landing = os.path.join(scratch, "stage"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(replies.unionByName(replies.limit(5)), stage, 3, "ingested_at")
    target, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    names = sorted(os.listdir(stage))
    _move_in(stage, landing, names[:2])
    _run(RS.start_ingest_stream, spark, landing, target, ckpt)
    _move_in(stage, landing, names[2:])
    _run(RS.start_ingest_stream, spark, landing, target, ckpt)
    _run(RS.start_ingest_stream, spark, landing, target, ckpt)
    got = RS.read_ingested_rows(spark, target)
    want = R.responses_to_rows(replies)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_reply_ingest_with_dedup_horizon(spark, scratch, sf001):
    replies = T.usage_responses(spark, sf001)
    stage, landing = os.path.join(scratch, "stage"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(replies.unionByName(replies.limit(5)), stage, 2, "ingested_at")
    target, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _move_in(stage, landing, sorted(os.listdir(stage)))
    q = RS.start_ingest_stream(spark, landing, target, ckpt, dedup_horizon="400 days")
    q.awaitTermination()
    assert q.exception() is None
    got = RS.read_ingested_rows(spark, target)
    want = R.responses_to_rows(replies)
    assert got.count() == want.count() and got.select(*want.columns).exceptAll(want).count() == 0


def _land_usage_table(spark, folder):
    """Made-up usage as a table of several files: event 1 is delivered twice, event 2 after its period closed."""
    rows = spark.sql("""
      SELECT id event_id, 's' space_id, 'workflow' entity_table, 'e' entity_id, 'u' user_id, ts, received_at, amount, '{}' detail
      FROM VALUES (1L, timestamp '2024-01-25', timestamp '2024-01-26', 9D), (1L, timestamp '2024-01-25', timestamp '2024-01-25', 1D),
                  (2L, timestamp '2024-01-26', timestamp '2024-04-01', 2D), (3L, timestamp '2024-03-30', timestamp '2024-03-30', 4D)
           AS t(id, ts, received_at, amount)""")
    rows.repartition(3, "received_at").write.parquet(T.table_path(folder, "usage_events"))
