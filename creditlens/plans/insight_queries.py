"""Sketch-based summaries, the usage forecast and the parent-chain rollup over a data folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import approx as A
from creditlens.operators import hierarchy as H
from creditlens.session import configure
from creditlens.sources import tables as T

IDLE_SINCE = datetime(2024, 11, 22, tzinfo=timezone.utc)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct acting users per space and period from a bounded sketch, exact for small counts."""
    configure(spark)
    return A.approx_distinct_users(T.usage_events(spark, data_dir))


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of per-entity usage in each period."""
    configure(spark)
    return A.approx_usage_quantiles(T.usage_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities holding at least 1% of a period's positive usage, with their share."""
    configure(spark)
    return A.approx_heavy_hitters(T.usage_events(spark, data_dir))


def forecast_period_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each space's usage in the next period from a straight-line fit over its complete periods."""
    configure(spark)
    return A.forecast_period_usage(T.usage_events(spark, data_dir))


def usage_rollup_to_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's own usage and its whole subtree's usage up the parent chain."""
    configure(spark)
    return H.usage_rollup_to_ancestors(T.usage_events(spark, data_dir), T.entities(spark, data_dir))


def archive_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest groups of nested entities that nobody has used since ``IDLE_SINCE``."""
    configure(spark)
    return H.archive_candidates(T.usage_events(spark, data_dir), T.entities(spark, data_dir), IDLE_SINCE)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the same tables, for tests.

_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_ms(ts) / 86400000) AS INTEGER))"
_START_DATE = f"CAST(CAST(date_trunc('month', {_DAY} - 21) AS DATE) + 21 AS DATE)"

FORECAST_PERIOD_USAGE_SQL = f"""
WITH fd AS (
  SELECT *, {_START_DATE} AS sd FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM usage_events
  ) WHERE rn = 1 AND space_id IS NOT NULL
),
totals AS (SELECT space_id, sd, coalesce(sum(amount), 0) AS total_usage FROM fd GROUP BY ALL),
complete AS (
  SELECT * FROM totals
  WHERE (CAST(sd + INTERVAL 1 MONTH AS DATE) - DATE '1970-01-01') * CAST(86400000 AS BIGINT)
        <= (SELECT max(epoch_ms(ts)) FROM usage_events)
),
last AS (SELECT max(sd) AS last_sd FROM complete),
pts AS (SELECT *, date_diff('month', min(sd) OVER (PARTITION BY space_id), sd) AS k,
               min(sd) OVER (PARTITION BY space_id) AS first_sd FROM complete),
fit AS (
  SELECT space_id, count(*) AS periods_used, regr_slope(total_usage, k) AS slope,
    regr_intercept(total_usage, k) AS intercept, min(first_sd) AS first_sd
  FROM pts GROUP BY ALL HAVING count(*) >= 3
)
SELECT space_id, periods_used, slope,
  (CAST(last_sd + INTERVAL 1 MONTH AS DATE) - DATE '1970-01-01') * CAST(86400000 AS BIGINT) AS forecast_start_ms,
  intercept + slope * date_diff('month', first_sd, CAST(last_sd + INTERVAL 1 MONTH AS DATE)) AS forecast_usage
FROM fit, last
"""

USAGE_ROLLUP_TO_ANCESTORS_SQL = """
WITH RECURSIVE
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM usage_events) WHERE rn = 1),
own AS (
  SELECT e.entity_id, e.space_id, coalesce(sum(fd.amount), 0) AS own_usage
  FROM entities e LEFT JOIN fd ON fd.entity_id = e.entity_id GROUP BY e.entity_id, e.space_id
),
nodes AS (
  SELECT e.entity_id, p.entity_id AS parent FROM entities e LEFT JOIN entities p ON p.entity_id = e.parent_id
),
up(entity_id, ancestor, steps) AS (
  SELECT entity_id, entity_id, 0 FROM nodes
  UNION ALL
  SELECT up.entity_id, n.parent, up.steps + 1 FROM up JOIN nodes n ON n.entity_id = up.ancestor WHERE n.parent IS NOT NULL
),
depth AS (SELECT entity_id, CAST(max(steps) AS INTEGER) AS depth FROM up GROUP BY ALL),
sub AS (SELECT up.ancestor AS entity_id, sum(own.own_usage) AS subtree_usage FROM up JOIN own USING (entity_id) GROUP BY ALL)
SELECT own.entity_id, own.space_id, depth.depth, own.own_usage, sub.subtree_usage
FROM own JOIN depth USING (entity_id) JOIN sub USING (entity_id)
"""

ARCHIVE_CANDIDATES_SQL = """
WITH RECURSIVE
used AS (SELECT entity_id, max(ts) AS last_ts FROM usage_events GROUP BY ALL),
nodes AS (
  SELECT e.*, p.entity_id AS parent, u.last_ts, e.created_at >= TIMESTAMPTZ '2024-11-22 00:00:00+00' OR coalesce(u.last_ts >= TIMESTAMPTZ '2024-11-22 00:00:00+00', false) AS busy
  FROM entities e LEFT JOIN entities p ON p.entity_id = e.parent_id LEFT JOIN used u ON u.entity_id = e.entity_id
),
up(entity_id, ancestor) AS (
  SELECT entity_id, entity_id FROM nodes
  UNION ALL
  SELECT up.entity_id, n.parent FROM up JOIN nodes n ON n.entity_id = up.ancestor WHERE n.parent IS NOT NULL
),
idle AS (
  SELECT up.ancestor AS entity_id, count(*) AS entity_count, count(*) FILTER (WHERE n.archived IS NOT TRUE) AS unarchived_count, max(n.last_ts) AS last_used_at
  FROM up JOIN nodes n USING (entity_id) GROUP BY ALL HAVING NOT bool_or(n.busy)
)
SELECT entity_id, n.space_id, n.name, entity_count, unarchived_count, last_used_at FROM idle JOIN nodes n USING (entity_id)
WHERE unarchived_count > 0 AND (n.parent IS NULL OR n.parent NOT IN (SELECT entity_id FROM idle))
"""
