"""Billing and usage queries over a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.periods import (
    date_to_ms,
    period_bounds_ms,
    period_start_date,
    utc_date,
    with_period_dates,
)
from creditlens.operators import usage as U
from creditlens.sources import tables as T
from creditlens.session import configure

START, END = U.START, U.END

# Request parameters of the one-period scope query.
SCOPE_AS_OF = datetime(2024, 2, 29, 12, 0, 0, tzinfo=timezone.utc)
SCOPE_ENTITY_TABLE = "workflow"


def billing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing period of every distinct usage instant."""
    configure(spark)
    ts = T.usage_events(spark, data_dir).select("ts").distinct()
    start, end = period_bounds_ms("ts")
    return ts.select("ts", start.alias(START), end.alias(END))


def period_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar dates of the period bounds found in landed responses."""
    configure(spark)
    pairs = T.usage_responses(spark, data_dir).select(START, END).distinct()
    return with_period_dates(pairs)


def billing_period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every billing period from the first to the last usage instant, gaps included.

    The period list is generated from the global min/max (one tiny row), then left-joined
    with per-period distinct event counts.
    """
    configure(spark)
    ev = T.usage_events(spark, data_dir).select("event_id", "ts")
    per_period = (ev.withColumn("_d", period_start_date(utc_date("ts")))
                  .groupBy("_d").agg(F.countDistinct("event_id").alias("event_count")))
    bounds = ev.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    periods = bounds.select(F.explode(F.sequence(period_start_date(utc_date("lo")), period_start_date(utc_date("hi")),
                                                 F.expr("INTERVAL 1 MONTH"))).alias("_d"))
    out = periods.join(per_period, "_d", "left")
    return out.select(date_to_ms("_d").alias(START), date_to_ms(F.add_months("_d", 1)).alias(END),
                      F.col("_d").alias("period_start_date"),
                      F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"))


def filter_scope(spark: SparkSession, data_dir: str, *, as_of: datetime = SCOPE_AS_OF,
                 entity_table: str = SCOPE_ENTITY_TABLE, space_id: str | None = None) -> DataFrame:
    """Usage rows of one entity table inside the billing period of ``as_of``, as stored.

    The bounds are literals, so the ``ts`` range and the table equality are pushed into the scan.
    """
    configure(spark)
    scoped = U.filter_scope(T.usage_events(spark, data_dir), space_id=space_id, as_of=as_of, entity_table=entity_table)
    return scoped.select("event_id", "space_id", "entity_id", "user_id", "ts", "received_at", "amount")


def usage_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, event count and first/last instant per space, period, entity table (as stored) and entity."""
    configure(spark)
    return U.usage_by_entity(T.usage_events(spark, data_dir))


def usage_by_entity_table_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """``usage_by_entity`` with spelling variants of an entity table ('Workflow', 'workflow ') counted as one."""
    configure(spark)
    return U.usage_by_entity(T.usage_events(spark, data_dir), clean_tables=True)


def period_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing statements that never change once closed: late usage appears as an adjustment on the next one."""
    configure(spark)
    return U.period_statements(T.usage_events(spark, data_dir))


def top_entities_by_usage(spark: SparkSession, data_dir: str, *, limit: int = 500) -> DataFrame:
    """The ``limit`` workflow entities with the most usage per space and period, from 0."""
    configure(spark)
    return U.top_workflow_entities(T.usage_events(spark, data_dir), limit=limit, direction="desc")


def bottom_entities_by_usage(spark: SparkSession, data_dir: str, *, limit: int = 500) -> DataFrame:
    """The 500 workflow entities with the least usage per space and period (zero and negative totals included)."""
    configure(spark)
    return U.top_workflow_entities(T.usage_events(spark, data_dir), limit=limit, direction="asc")


def top_entities_all_tables(spark: SparkSession, data_dir: str, *, limit: int = 500) -> DataFrame:
    """Top 500 entities per space, period and entity table, spelling variants of a table kept apart."""
    configure(spark)
    return U.top_entities_all_tables(T.usage_events(spark, data_dir), limit=limit)


def top_entities_enriched(spark: SparkSession, data_dir: str, *, limit: int = 500) -> DataFrame:
    """The flagship top list with each entity's catalog name, parent, creator, creation time and archive flag."""
    configure(spark)
    return U.top_entities_enriched(T.usage_events(spark, data_dir), T.entities(spark, data_dir), limit=limit)


def top_spaces_by_usage(spark: SparkSession, data_dir: str, *, limit: int = 100) -> DataFrame:
    """The 100 spaces with the most usage in each period, with their plan and active entity count."""
    configure(spark)
    return U.top_spaces(T.usage_events(spark, data_dir), T.spaces(spark, data_dir), limit=limit)


def entity_share_of_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's share and running share of its space's usage in a period, in ranking order."""
    configure(spark)
    return U.entity_share_of_space(T.usage_events(spark, data_dir))


def pareto_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many top entities make up 80% of a space's usage in a period, and the top entity's share."""
    configure(spark)
    return U.pareto_entities(T.usage_events(spark, data_dir))


def usage_totals_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage, event and entity counts per space, period and entity table."""
    configure(spark)
    return U.usage_totals_by_table(T.usage_events(spark, data_dir))


def usage_daily_by_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage, event, entity and user counts per space and UTC day."""
    configure(spark)
    return U.usage_daily_by_space(T.usage_events(spark, data_dir))


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage at period/space/table, period/space, period and grand-total levels."""
    configure(spark)
    return U.usage_rollup(T.usage_events(spark, data_dir))


def usage_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage per period and workspace plan, with active spaces and usage per space."""
    configure(spark)
    return U.usage_by_plan(T.usage_events(spark, data_dir), T.spaces(spark, data_dir))


def late_usage_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage whose first delivery landed after its period closed, per space and period."""
    configure(spark)
    return U.late_usage_by_period(T.usage_events(spark, data_dir))


def period_over_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's total against the same entity in the immediately preceding period."""
    configure(spark)
    return U.period_over_period_change(T.usage_events(spark, data_dir))


def active_entities_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active entities, active users and active workflow entities per space and period."""
    configure(spark)
    return U.active_entities_per_period(T.usage_events(spark, data_dir))


def new_entities_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities active for the first time, and returning ones, per space and period."""
    configure(spark)
    return U.new_entities_per_period(T.usage_events(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who started in each billing period, how many were active in each period since."""
    configure(spark)
    return U.user_retention(T.usage_events(spark, data_dir))


def entity_lifetime_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime usage, event count, first and last use and active periods of every entity."""
    configure(spark)
    return U.entity_lifetime_usage(T.usage_events(spark, data_dir))


def usage_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage per acting user in each space and period, with the user's rank."""
    configure(spark)
    return U.usage_by_user(T.usage_events(spark, data_dir))


def usage_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage and tokens per period and AI feature read from the JSON detail of each event."""
    configure(spark)
    return U.usage_by_feature(T.usage_events(spark, data_dir))


def usage_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-to-date usage per space, one row per UTC day with usage."""
    configure(spark)
    return U.usage_running_total(T.usage_events(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the queries above return, over the same tables
# registered as views under their own names.  Tests compare each query with its statement.

DAY_SQL = "(DATE '1970-01-01' + CAST(floor(epoch_ms({ts}) / 86400000) AS INTEGER))"
_PSTART = "CAST(CAST(date_trunc('month', {d} - 21) AS DATE) + 21 AS DATE)"


def _period_sql(ts: str) -> tuple[str, str]:
    d = DAY_SQL.format(ts=ts)
    start = _PSTART.format(d=d)
    return (f"(({start} - DATE '1970-01-01') * CAST(86400000 AS BIGINT))",
            f"((CAST({start} + INTERVAL 1 MONTH AS DATE) - DATE '1970-01-01') * CAST(86400000 AS BIGINT))")


PERIOD_START_SQL = _S, _E = _period_sql("ts")

FIRST_DELIVERIES_SQL = f"""
first_delivery AS (
  SELECT * EXCLUDE (rn), {_S} AS service_period_start_ms, {_E} AS service_period_end_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM usage_events
  ) WHERE rn = 1
)"""

BILLING_PERIOD_SQL = f"""
SELECT DISTINCT ts, {_S} AS service_period_start_ms, {_E} AS service_period_end_ms FROM usage_events
"""

PERIOD_DATES_SQL = """
SELECT DISTINCT service_period_start_ms, service_period_end_ms,
  CAST(DATE '1970-01-01' + CAST(floor(service_period_start_ms / 86400000) AS INTEGER) AS DATE) AS period_start_date,
  CAST(DATE '1970-01-01' + CAST(floor(service_period_end_ms / 86400000) AS INTEGER) AS DATE) AS period_end_date,
  CAST(floor(service_period_end_ms / 86400000) - floor(service_period_start_ms / 86400000) AS INTEGER) AS days
FROM usage_responses
"""

USAGE_BY_ENTITY_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT space_id, service_period_start_ms, service_period_end_ms, entity_table, entity_id,
  sum(amount) AS total_usage, count(*) AS event_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM first_delivery
WHERE space_id IS NOT NULL AND entity_id IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
"""

USAGE_BY_ENTITY_TABLE_CLEANED_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT space_id, service_period_start_ms, service_period_end_ms,
  lower(regexp_replace(entity_table, '^\\s+|\\s+$', '', 'g')) AS entity_table, entity_id,
  sum(amount) AS total_usage, count(*) AS event_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM first_delivery
WHERE space_id IS NOT NULL AND entity_id IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
"""

PERIOD_STATEMENTS_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
billed AS (
  SELECT *, CAST(date_trunc('month', (received_at AT TIME ZONE 'UTC') - INTERVAL 21 DAY) AS DATE) + 21 AS first_day
  FROM first_delivery WHERE space_id IS NOT NULL
),
split AS (
  SELECT space_id, epoch_ms(CAST(first_day AS TIMESTAMP)) AS start_ms, epoch_ms(CAST(first_day + INTERVAL 1 MONTH AS TIMESTAMP)) AS end_ms,
    amount, epoch_ms(CAST(first_day AS TIMESTAMP)) <> service_period_start_ms AS late
  FROM billed
)
SELECT space_id, start_ms AS service_period_start_ms, end_ms AS service_period_end_ms,
  coalesce(sum(amount) FILTER (WHERE NOT late), 0) AS regular_usage, coalesce(sum(amount) FILTER (WHERE late), 0) AS adjustment_usage,
  count(*) FILTER (WHERE late) AS adjustment_events, coalesce(sum(amount), 0) AS billed_usage
FROM split GROUP BY ALL
"""

TOP_ENTITIES_BY_USAGE_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
totals AS (
  SELECT space_id, service_period_start_ms, service_period_end_ms, entity_id, sum(amount) AS total_usage
  FROM first_delivery
  WHERE space_id IS NOT NULL AND entity_id IS NOT NULL AND amount IS NOT NULL AND entity_table = 'workflow'
  GROUP BY ALL
)
SELECT * FROM (
  SELECT space_id, service_period_start_ms, service_period_end_ms,
    row_number() OVER (PARTITION BY space_id, service_period_start_ms
                       ORDER BY round(total_usage, 6) DESC, entity_id) - 1 AS entity_index,
    entity_id, total_usage
  FROM totals
) WHERE entity_index < 500
"""

BOTTOM_ENTITIES_BY_USAGE_SQL = TOP_ENTITIES_BY_USAGE_SQL.replace("round(total_usage, 6) DESC", "round(total_usage, 6) ASC")

TOP_ENTITIES_ALL_TABLES_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
totals AS (
  SELECT space_id, service_period_start_ms, service_period_end_ms, entity_table, entity_id, sum(amount) AS total_usage
  FROM first_delivery
  WHERE space_id IS NOT NULL AND entity_id IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM (
  SELECT space_id, service_period_start_ms, service_period_end_ms, entity_table,
    row_number() OVER (PARTITION BY space_id, service_period_start_ms, entity_table
                       ORDER BY round(total_usage, 6) DESC, entity_id) - 1 AS entity_index,
    entity_id, total_usage
  FROM totals
) WHERE entity_index < 500
"""

TOP_ENTITIES_ENRICHED_SQL = f"""
WITH top AS ({TOP_ENTITIES_BY_USAGE_SQL})
SELECT top.*, e.name, e.parent_id, e.created_by, e.created_at, e.archived
FROM top LEFT JOIN entities e USING (entity_id)
"""

FILTER_SCOPE_SQL = """
SELECT event_id, space_id, entity_id, user_id, ts, received_at, amount FROM usage_events
WHERE ts >= TIMESTAMPTZ '2024-02-22 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-22 00:00:00+00'
  AND entity_table = 'workflow'
"""

TOP_SPACES_BY_USAGE_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
per_space AS (
  SELECT service_period_start_ms, service_period_end_ms, space_id, sum(amount) AS total_usage,
    count(DISTINCT entity_id) AS entity_count
  FROM first_delivery WHERE space_id IS NOT NULL
  GROUP BY ALL HAVING count(amount) > 0
)
SELECT * FROM (
  SELECT p.service_period_start_ms, p.service_period_end_ms,
    row_number() OVER (PARTITION BY p.service_period_start_ms ORDER BY round(p.total_usage, 6) DESC, p.space_id) AS space_rank,
    p.space_id, s.plan, p.total_usage, p.entity_count
  FROM per_space p LEFT JOIN spaces s USING (space_id)
) WHERE space_rank <= 100
"""

ENTITY_SHARE_OF_SPACE_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
totals AS (
  SELECT space_id, service_period_start_ms, service_period_end_ms, entity_id, sum(amount) AS total_usage
  FROM first_delivery WHERE space_id IS NOT NULL AND entity_id IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT *, sum(total_usage) OVER (PARTITION BY space_id, service_period_start_ms) AS space_total,
    row_number() OVER (PARTITION BY space_id, service_period_start_ms ORDER BY round(total_usage, 6) DESC, entity_id) AS entity_rank
  FROM totals
),
shared AS (
  SELECT *, CASE WHEN space_total <> 0 THEN total_usage / space_total END AS share FROM ranked
)
SELECT space_id, service_period_start_ms, service_period_end_ms, entity_id, total_usage, space_total, share, entity_rank,
  sum(share) OVER (PARTITION BY space_id, service_period_start_ms ORDER BY entity_rank
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM shared
"""

PARETO_ENTITIES_SQL = f"""
WITH s AS ({ENTITY_SHARE_OF_SPACE_SQL})
SELECT space_id, service_period_start_ms, service_period_end_ms, count(*) AS entity_count,
  coalesce(min(CASE WHEN round(cumulative_share, 9) >= 0.8 THEN entity_rank END), count(*)) AS entities_for_80pct,
  max(CASE WHEN entity_rank = 1 THEN share END) AS top1_share
FROM s WHERE space_total > 0
GROUP BY ALL
"""

USAGE_TOTALS_BY_TABLE_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT space_id, service_period_start_ms, service_period_end_ms, entity_table, coalesce(sum(amount), 0) AS total_usage,
  count(*) AS event_count, count(DISTINCT entity_id) AS entity_count
FROM first_delivery WHERE space_id IS NOT NULL GROUP BY ALL
"""

USAGE_DAILY_BY_SPACE_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT space_id, CAST({DAY_SQL.format(ts="ts")} AS DATE) AS usage_date, coalesce(sum(amount), 0) AS total_usage,
  count(*) AS event_count, count(DISTINCT entity_id) AS entity_count, count(DISTINCT user_id) AS user_count
FROM first_delivery WHERE space_id IS NOT NULL GROUP BY ALL
"""

USAGE_ROLLUP_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
ev AS (SELECT * FROM first_delivery WHERE space_id IS NOT NULL)
SELECT 'table' AS level, service_period_start_ms, space_id, entity_table, coalesce(sum(amount), 0) AS total_usage, count(*) AS event_count
FROM ev GROUP BY service_period_start_ms, space_id, entity_table
UNION ALL
SELECT 'space', service_period_start_ms, space_id, NULL, coalesce(sum(amount), 0), count(*) FROM ev GROUP BY service_period_start_ms, space_id
UNION ALL
SELECT 'period', service_period_start_ms, NULL, NULL, coalesce(sum(amount), 0), count(*) FROM ev GROUP BY service_period_start_ms
UNION ALL
SELECT 'all', NULL, NULL, NULL, coalesce(sum(amount), 0), count(*) FROM ev
"""

USAGE_BY_PLAN_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT service_period_start_ms, service_period_end_ms, s.plan, sum(amount) AS total_usage,
  count(DISTINCT f.space_id) AS active_spaces, sum(amount) / count(DISTINCT f.space_id) AS usage_per_space
FROM first_delivery f LEFT JOIN spaces s USING (space_id)
WHERE f.space_id IS NOT NULL GROUP BY ALL
"""

LATE_USAGE_BY_PERIOD_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT space_id, service_period_start_ms, service_period_end_ms, coalesce(sum(amount), 0) AS total_usage,
  count(*) FILTER (WHERE epoch_ms(received_at) >= service_period_end_ms) AS late_events,
  coalesce(sum(amount) FILTER (WHERE epoch_ms(received_at) >= service_period_end_ms), 0) AS late_usage
FROM first_delivery WHERE space_id IS NOT NULL GROUP BY ALL
"""

PERIOD_OVER_PERIOD_CHANGE_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
totals AS (
  SELECT space_id, entity_id, service_period_start_ms, sum(amount) AS total_usage
  FROM first_delivery WHERE space_id IS NOT NULL AND entity_id IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL
),
prev AS (
  SELECT t.*, p.total_usage AS prev_total FROM totals t
  LEFT JOIN totals p ON p.space_id = t.space_id AND p.entity_id = t.entity_id
   AND ((CAST(CAST(DATE '1970-01-01' + CAST(t.service_period_start_ms / 86400000 AS INTEGER) AS DATE) - INTERVAL 1 MONTH AS DATE)
         - DATE '1970-01-01') * CAST(86400000 AS BIGINT)) = p.service_period_start_ms
)
SELECT space_id, entity_id, service_period_start_ms, total_usage, prev_total, total_usage - prev_total AS change,
  CASE WHEN prev_total <> 0 THEN (total_usage - prev_total) / prev_total END AS pct_change
FROM prev
"""

ACTIVE_ENTITIES_PER_PERIOD_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT space_id, service_period_start_ms, service_period_end_ms, count(DISTINCT entity_id) AS active_entities,
  count(DISTINCT user_id) AS active_users,
  count(DISTINCT CASE WHEN entity_table = 'workflow' THEN entity_id END) AS workflow_entities
FROM first_delivery WHERE space_id IS NOT NULL GROUP BY ALL
"""

NEW_ENTITIES_PER_PERIOD_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
ev AS (SELECT * FROM first_delivery WHERE space_id IS NOT NULL AND entity_id IS NOT NULL),
firsts AS (SELECT space_id, entity_id, min(service_period_start_ms) AS first_start FROM ev GROUP BY ALL),
active AS (SELECT DISTINCT space_id, entity_id, service_period_start_ms FROM ev)
SELECT a.space_id, a.service_period_start_ms,
  count(*) FILTER (WHERE f.first_start = a.service_period_start_ms) AS new_entities,
  count(*) AS active_entities,
  count(*) - count(*) FILTER (WHERE f.first_start = a.service_period_start_ms) AS returning_entities
FROM active a JOIN firsts f USING (space_id, entity_id) GROUP BY ALL
"""

ENTITY_LIFETIME_USAGE_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT space_id, entity_id, coalesce(sum(amount), 0) AS total_usage, count(*) AS event_count, min(ts) AS first_ts,
  max(ts) AS last_ts, count(DISTINCT service_period_start_ms) AS active_periods
FROM first_delivery WHERE space_id IS NOT NULL AND entity_id IS NOT NULL GROUP BY ALL
"""

USAGE_BY_USER_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
totals AS (
  SELECT space_id, service_period_start_ms, user_id, sum(amount) AS total_usage, count(*) AS event_count
  FROM first_delivery WHERE space_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY space_id, service_period_start_ms ORDER BY round(total_usage, 6) DESC, user_id) AS user_rank
FROM totals
"""

USAGE_RUNNING_TOTAL_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
daily AS (
  SELECT space_id, CAST({DAY_SQL.format(ts="ts")} AS DATE) AS usage_date, service_period_start_ms, coalesce(sum(amount), 0) AS day_usage
  FROM first_delivery WHERE space_id IS NOT NULL GROUP BY ALL
)
SELECT *, sum(day_usage) OVER (PARTITION BY space_id, service_period_start_ms ORDER BY usage_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period_to_date
FROM daily
"""

BILLING_PERIOD_CALENDAR_SQL = f"""
WITH per AS (
  SELECT {_S} AS service_period_start_ms, count(DISTINCT event_id) AS event_count FROM usage_events GROUP BY ALL
),
bounds AS (SELECT min(service_period_start_ms) AS lo, max(service_period_start_ms) AS hi FROM per),
cal AS (
  SELECT CAST(unnest(generate_series(CAST(DATE '1970-01-01' + CAST(lo / 86400000 AS INTEGER) AS TIMESTAMP),
                                     CAST(DATE '1970-01-01' + CAST(hi / 86400000 AS INTEGER) AS TIMESTAMP),
                                     INTERVAL 1 MONTH)) AS DATE) AS d FROM bounds
)
SELECT (d - DATE '1970-01-01') * CAST(86400000 AS BIGINT) AS service_period_start_ms,
  (CAST(d + INTERVAL 1 MONTH AS DATE) - DATE '1970-01-01') * CAST(86400000 AS BIGINT) AS service_period_end_ms,
  d AS period_start_date, coalesce(per.event_count, 0) AS event_count
FROM cal LEFT JOIN per ON per.service_period_start_ms = (d - DATE '1970-01-01') * CAST(86400000 AS BIGINT)
"""

USAGE_BY_FEATURE_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
parsed AS (
  SELECT service_period_start_ms, amount,
    CASE WHEN json_valid(detail) AND json_type(detail) = 'OBJECT' AND json_type(detail, '$.feature') = 'VARCHAR'
         THEN json_extract_string(detail, '$.feature') END AS feature,
    CASE WHEN json_valid(detail) AND json_type(detail) = 'OBJECT' THEN
      CASE WHEN json_type(detail, '$.tokens') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(detail, '$.tokens') AS BIGINT)
           WHEN json_type(detail, '$.tokens') = 'VARCHAR' AND regexp_full_match(json_extract_string(detail, '$.tokens'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(detail, '$.tokens') AS BIGINT) END END AS tokens
  FROM first_delivery
)
SELECT service_period_start_ms, feature, sum(amount) AS total_usage, count(*) AS event_count, sum(tokens) AS total_tokens
FROM parsed GROUP BY ALL
"""

USER_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, {_S} AS start FROM usage_events WHERE user_id IS NOT NULL),
cohort AS (SELECT user_id, min(start) AS cohort_start_ms FROM active GROUP BY ALL),
size AS (SELECT cohort_start_ms, count(*) AS cohort_users FROM cohort GROUP BY ALL),
listed AS (
  SELECT *, unnest(generate_series(0, date_diff('month', make_timestamp(cohort_start_ms * 1000), make_timestamp((SELECT max({_S}) FROM usage_events) * 1000)))) AS periods_later FROM size
),
counted AS (
  SELECT cohort_start_ms, date_diff('month', make_timestamp(cohort_start_ms * 1000), make_timestamp(start * 1000)) AS periods_later, count(*) AS n
  FROM active JOIN cohort USING (user_id) GROUP BY ALL
)
SELECT cohort_start_ms, periods_later, cohort_users, coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_users AS retention
FROM listed LEFT JOIN counted USING (cohort_start_ms, periods_later)
"""
