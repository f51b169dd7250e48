"""Sketch-based queries hold their error bounds against exact answers."""

import math
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from creditlens.operators.approx import approx_heavy_hitters
from creditlens.plans import insight_queries as xq
from compare import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    import os
    return os.path.join(data_root, request.param)


def test_distinct_users_within_bound(spark, data_dir):
    _, exact = duckdb_rows(data_dir, """
      SELECT space_id, ((CAST(CAST(date_trunc('month', (DATE '1970-01-01' + CAST(floor(epoch_ms(ts) / 86400000) AS INTEGER)) - 21) AS DATE) + 21 AS DATE) - DATE '1970-01-01') * CAST(86400000 AS BIGINT)) AS s,
        count(DISTINCT user_id) FROM usage_events WHERE space_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL""")
    want = {(r[0], r[1]): r[2] for r in exact}
    got = {(r[0], r[1]): r[2] for r in xq.approx_distinct_users(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n


def _entity_totals(data_dir, positive_only=False):
    cond = "AND amount > 0" if positive_only else ""
    _, rows = duckdb_rows(data_dir, f"""
      WITH fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) rn FROM usage_events) WHERE rn = 1)
      SELECT ((CAST(CAST(date_trunc('month', (DATE '1970-01-01' + CAST(floor(epoch_ms(ts) / 86400000) AS INTEGER)) - 21) AS DATE) + 21 AS DATE) - DATE '1970-01-01') * CAST(86400000 AS BIGINT)) AS s,
        space_id, entity_id, sum(amount) FROM fd
      WHERE space_id IS NOT NULL AND entity_id IS NOT NULL AND amount IS NOT NULL {cond} GROUP BY ALL""")
    return rows


def test_quantiles_are_members_within_rank_tolerance(spark, data_dir):
    per = defaultdict(list)
    for s, _, _, t in _entity_totals(data_dir):
        per[s].append(t)
    got = {r["service_period_start_ms"]: r for r in xq.approx_usage_quantiles(spark, data_dir).collect()}
    assert set(got) == set(per)
    for s, values in per.items():
        v = sorted(values)
        n = len(v)
        assert got[s]["entity_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = got[s][col]
            ranks = [i + 1 for i, y in enumerate(v) if abs(y - x) <= 1e-9 * max(1, abs(y))]
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            assert ranks and any(lo <= r <= hi for r in ranks), (s, col, x)


def test_heavy_hitters_report_every_large_share(spark, data_dir):
    per_entity, per_period = defaultdict(float), defaultdict(float)
    for s, _, e, t in _entity_totals(data_dir, positive_only=True):
        per_entity[(s, e)] += t
        per_period[s] += t
    share = {k: v / per_period[k[0]] for k, v in per_entity.items()}
    got = {(r[0], r[1]): r[2] for r in xq.approx_heavy_hitters(spark, data_dir).collect()}
    for k, v in share.items():
        if v >= 0.011:
            assert k in got
    for k, v in got.items():
        assert share[k] >= 0.009 and abs(v - share[k]) <= 0.001


def test_heavy_hitters_are_found_with_few_counters(spark):
    # Made up for the test: two heavy entities among 3000 small ones, spread over many tasks.
    rows = [(k, f"small{k}", 1.0) for k in range(3000)] + [(3000 + k, "big", 10.0) for k in range(200)] + [(4000, "once", 1500.0)]
    events = spark.createDataFrame(rows, "event_id long, entity_id string, amount double").withColumns(
        {"space_id": F.lit("s"), "ts": F.lit("2024-01-01").cast("timestamp"), "received_at": F.lit("2024-01-01").cast("timestamp")})
    got = {r["entity_id"]: r["approx_share"] for r in approx_heavy_hitters(events, min_share=0.2, counters=50).collect()}
    assert set(got) == {"big", "once"}
    assert all(0 <= exact - got[k] <= 1 / 50 for k, exact in (("big", 2000 / 6500), ("once", 1500 / 6500)))


def test_duckdb_available():
    assert duckdb.__version__
