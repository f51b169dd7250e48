"""Physical plans: filters reach the scan, top lists trim before the shuffle, no Python UDFs."""

import contextlib
import io

import pytest

from creditlens.plans import history_queries as hq
from creditlens.plans import insight_queries as xq
from creditlens.plans import usage_queries as uq


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scope_filter_is_pushed_into_scan(spark, sf001):
    p = plan(uq.filter_scope(spark, sf001))
    pushed = [line for line in p.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(ts" in pushed[0] and "EqualTo(entity_table,workflow)" in pushed[0]


@pytest.mark.parametrize("fn", [uq.top_entities_by_usage, uq.top_entities_all_tables, uq.top_spaces_by_usage,
                                ])
def test_top_lists_are_trimmed_before_the_shuffle(spark, sf001, fn):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(fn(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in p and "Partial" in p


def test_first_delivery_dedup_combines_map_side(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(uq.usage_by_entity(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_min_by" in p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(uq.usage_by_entity(spark, sf001))
    schemas = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("detail" not in s and "user_id" not in s for s in schemas)


@pytest.mark.parametrize("fn", [uq.top_entities_by_usage, uq.usage_rollup, uq.usage_by_feature,
                                hq.latest_snapshot, hq.snapshot_entity_churn,
                                 xq.approx_distinct_users])
def test_no_python_in_the_plan(spark, sf001, fn):
    p = plan(fn(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_cluster_settings_scale_with_input():
    from creditlens.session import cluster_settings
    small = cluster_settings(10 * 2**30, cores=64)
    large = cluster_settings(100 * 2**40, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 100_000
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
