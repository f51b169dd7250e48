"""Queries over the snapshot history table (``usage_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import snapshots as S
from creditlens.operators import usage as U
from creditlens.session import configure, work_path
from creditlens.plans.usage_queries import TOP_ENTITIES_BY_USAGE_SQL
from creditlens.sources import tables as T
from creditlens.sources.sinks import append_table, read_table
from creditlens.sources.versions import read_version


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each ingest run appended to the history, and whether the run stored a fallback row."""
    configure(spark)
    return S.run_summary(T.usage_history(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the newest snapshot of each space and period, so usage is not counted twice."""
    configure(spark)
    return S.latest_snapshot(T.usage_history(spark, data_dir))


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, first and last run, stored and repeated rows and fallback runs per space and period."""
    configure(spark)
    return S.snapshot_counts(T.usage_history(spark, data_dir))


def snapshot_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each entity's position and credits moved since the preceding snapshot."""
    configure(spark)
    return S.snapshot_rank_changes(T.usage_history(spark, data_dir))


def snapshot_entity_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities entering, leaving and staying between consecutive snapshots."""
    configure(spark)
    return S.snapshot_entity_churn(T.usage_history(spark, data_dir))


def merge_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every snapshot of the history into a stored current-state table; returns that table."""
    configure(spark)
    table = work_path(spark, "current_usage")
    S.upsert_snapshots(T.usage_history(spark, data_dir), table)
    return S.current_entities(read_version(spark, table))


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the history into a table with a log and rewrite that with each distinct row once, in few files; returns the table."""
    configure(spark)
    table = work_path(spark, "compacted_history")
    append_table(T.usage_history(spark, data_dir), table)
    S.compact_history(spark, table)
    return read_table(spark, table)


def history_fallback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each space's ingest runs that found no entity."""
    configure(spark)
    return S.history_fallback_rate(T.usage_history(spark, data_dir))


def top_list_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the service's latest stored top-500 workflow list of each space and period agrees
    with the list computed from metered usage (sizes, common ids, Jaccard similarity)."""
    configure(spark)
    computed = U.top_workflow_entities(T.usage_events(spark, data_dir), limit=500)
    return S.top_list_agreement(T.usage_history(spark, data_dir), computed)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the same tables, for tests.

RUN_SUMMARY_SQL = """
SELECT ingested_at, space_id, service_period_start_ms, service_period_end_ms, count(*) AS row_count,
  bool_or(entity_index = -1) AS fallback
FROM usage_history GROUP BY ALL
"""

_DISTINCT_HISTORY = "(SELECT DISTINCT * FROM usage_history)"
_TOP_SQL = TOP_ENTITIES_BY_USAGE_SQL

LATEST_SNAPSHOT_SQL = f"""
WITH h AS {_DISTINCT_HISTORY},
latest AS (
  SELECT space_id, service_period_start_ms, arg_max(ingested_at, CAST(ingested_at AS TIMESTAMPTZ)) AS ingested_at
  FROM h GROUP BY ALL
)
SELECT h.* FROM h JOIN latest USING (space_id, service_period_start_ms, ingested_at)
"""

HISTORY_COMPACTION_SQL = "SELECT DISTINCT * FROM usage_history"

SNAPSHOT_COUNTS_SQL = f"""
WITH d AS (SELECT space_id, service_period_start_ms, count(*) AS n FROM {_DISTINCT_HISTORY} GROUP BY ALL)
SELECT h.space_id, h.service_period_start_ms, max(service_period_end_ms) AS service_period_end_ms,
  count(DISTINCT ingested_at) AS snapshots, min(CAST(ingested_at AS TIMESTAMPTZ)) AS first_run,
  max(CAST(ingested_at AS TIMESTAMPTZ)) AS last_run, count(*) AS stored_rows, count(*) - any_value(d.n) AS repeated_rows,
  count(DISTINCT CASE WHEN entity_index = -1 THEN ingested_at END) AS fallback_snapshots
FROM usage_history h JOIN d USING (space_id, service_period_start_ms) GROUP BY h.space_id, h.service_period_start_ms
"""

_SNAPSHOTS = """
snaps AS (
  SELECT *, row_number() OVER (PARTITION BY space_id, service_period_start_ms ORDER BY CAST(ingested_at AS TIMESTAMPTZ), ingested_at) AS seq,
    lag(ingested_at) OVER (PARTITION BY space_id, service_period_start_ms ORDER BY CAST(ingested_at AS TIMESTAMPTZ), ingested_at) AS prev_ingested_at
  FROM (SELECT space_id, service_period_start_ms, ingested_at, bool_or(entity_index = -1) AS is_fallback
        FROM usage_history GROUP BY ALL)
)"""

_LISTED = f"""
listed AS (
  SELECT space_id, service_period_start_ms, ingested_at, id, entity_index, usage_credits, name, usage_runs FROM (
    SELECT *, row_number() OVER (PARTITION BY space_id, service_period_start_ms, ingested_at, id
      ORDER BY entity_index, usage_credits NULLS FIRST, name NULLS FIRST, usage_runs NULLS FIRST) AS pick
    FROM {_DISTINCT_HISTORY} WHERE entity_index >= 0 AND id IS NOT NULL
  ) WHERE pick = 1
)"""

SNAPSHOT_RANK_CHANGES_SQL = f"""
WITH {_SNAPSHOTS}, {_LISTED}
SELECT c.space_id, c.service_period_start_ms, c.ingested_at, c.id, c.entity_index, p.entity_index AS prev_entity_index,
  p.entity_index - c.entity_index AS rank_change, c.usage_credits, p.usage_credits AS prev_credits,
  c.usage_credits - p.usage_credits AS credits_delta
FROM listed c JOIN snaps s USING (space_id, service_period_start_ms, ingested_at)
LEFT JOIN listed p ON p.space_id = c.space_id AND p.service_period_start_ms = c.service_period_start_ms
  AND p.ingested_at = s.prev_ingested_at AND p.id = c.id
WHERE s.prev_ingested_at IS NOT NULL
"""

SNAPSHOT_ENTITY_CHURN_SQL = f"""
WITH {_SNAPSHOTS},
ids AS (SELECT DISTINCT space_id, service_period_start_ms, ingested_at, id FROM usage_history WHERE id IS NOT NULL)
SELECT s.space_id, s.service_period_start_ms, s.ingested_at, s.prev_ingested_at,
  (SELECT count(*) FROM ids c WHERE c.space_id = s.space_id AND c.service_period_start_ms = s.service_period_start_ms
     AND c.ingested_at = s.ingested_at AND c.id NOT IN (SELECT p.id FROM ids p WHERE p.space_id = s.space_id
       AND p.service_period_start_ms = s.service_period_start_ms AND p.ingested_at = s.prev_ingested_at)) AS entered,
  (SELECT count(*) FROM ids p WHERE p.space_id = s.space_id AND p.service_period_start_ms = s.service_period_start_ms
     AND p.ingested_at = s.prev_ingested_at AND p.id NOT IN (SELECT c.id FROM ids c WHERE c.space_id = s.space_id
       AND c.service_period_start_ms = s.service_period_start_ms AND c.ingested_at = s.ingested_at)) AS dropped,
  (SELECT count(*) FROM ids c WHERE c.space_id = s.space_id AND c.service_period_start_ms = s.service_period_start_ms
     AND c.ingested_at = s.ingested_at AND c.id IN (SELECT p.id FROM ids p WHERE p.space_id = s.space_id
       AND p.service_period_start_ms = s.service_period_start_ms AND p.ingested_at = s.prev_ingested_at)) AS stayed
FROM snaps s WHERE s.prev_ingested_at IS NOT NULL
"""

MERGE_LATEST_SNAPSHOT_SQL = f"""
WITH {_SNAPSHOTS}, {_LISTED},
ranked AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.space_id, l.service_period_start_ms, l.id
                                 ORDER BY CAST(l.ingested_at AS TIMESTAMPTZ) DESC) AS rn FROM listed l
),
newest AS (SELECT space_id, service_period_start_ms, max(seq) AS last_seq FROM snaps GROUP BY ALL)
SELECT r.space_id, r.service_period_start_ms, r.id, r.entity_index, r.name, r.usage_credits, r.usage_runs,
  r.ingested_at AS last_seen_at, s.seq = n.last_seq AS in_latest
FROM ranked r JOIN snaps s USING (space_id, service_period_start_ms, ingested_at)
JOIN newest n USING (space_id, service_period_start_ms)
WHERE r.rn = 1
"""

HISTORY_FALLBACK_RATE_SQL = f"""
WITH {_SNAPSHOTS}
SELECT space_id, count(*) AS snapshots, count(*) FILTER (WHERE is_fallback) AS fallback_snapshots,
  count(*) FILTER (WHERE is_fallback) / count(*) AS fallback_share
FROM snaps GROUP BY ALL
"""

TOP_LIST_AGREEMENT_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOT_SQL}),
stored AS (SELECT DISTINCT space_id, service_period_start_ms, id AS entity_id FROM latest WHERE entity_index >= 0 AND id IS NOT NULL),
computed AS (SELECT DISTINCT space_id, service_period_start_ms, entity_id FROM ({_TOP_SQL})),
j AS (
  SELECT coalesce(s.space_id, c.space_id) AS space_id, coalesce(s.service_period_start_ms, c.service_period_start_ms) AS service_period_start_ms,
    s.entity_id IS NOT NULL AS in_s, c.entity_id IS NOT NULL AS in_c
  FROM stored s FULL OUTER JOIN computed c
    ON s.space_id = c.space_id AND s.service_period_start_ms = c.service_period_start_ms AND s.entity_id = c.entity_id
)
SELECT space_id, service_period_start_ms, count(*) FILTER (WHERE in_s) AS stored_entities,
  count(*) FILTER (WHERE in_c) AS computed_entities, count(*) FILTER (WHERE in_s AND in_c) AS common_entities,
  count(*) FILTER (WHERE in_s AND in_c) / count(*) AS jaccard
FROM j GROUP BY ALL
"""
