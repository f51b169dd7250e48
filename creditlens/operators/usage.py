"""Metered-usage operators: first-delivery dedup, billing totals and rankings.

Every operator is a DataFrame -> DataFrame function built from Catalyst expressions, so
filters and column pruning reach the Parquet scan and the work stays in whole-stage
codegen.  Two shuffles dominate:

* the first-delivery dedup, an aggregation on ``event_id`` whose map-side step already
  collapses each group of copies, so even a heavily redelivered event costs one row per task;
* the billing aggregates, which use partial (map-side) aggregation, so a hot space or
  entity leaves each map task as a single partial row instead of skewing a reducer.

Top-N rankings use ``row_number`` with a ``<= N`` filter; Spark turns that into a
``WindowGroupLimit`` that trims every group to N rows before the shuffle, which bounds the
rows a hot group sends to one task.  Full rankings (``rank_all``) range-partition each group
over many tasks and correct local positions with per-slice offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.periods import (
    ANCHOR_DAY,
    date_to_ms,
    ms_to_utc_date,
    period_bounds_ms,
    period_start_date,
    previous_period_start_ms,
    utc_date,
)
from creditlens.session import saved

START = "service_period_start_ms"
END = "service_period_end_ms"
ORDER_DECIMALS = 6


def first_deliveries(events: DataFrame, columns: Sequence[str] | None = None, *,
                     copies_col: str | None = None) -> DataFrame:
    """One row per ``event_id``: the copy with the earliest ``received_at``.

    An aggregation on ``event_id`` keeps, with ``min_by``, the values of the earliest copy and
    counts the copies.  Its partial (map-side) step already reduces every group of copies to
    one row per task, so even an event redelivered so often that it holds a large share of all
    rows reaches its reducer as one row per map task.  Only ``columns`` (plus the key and
    ``received_at``) travel through the shuffle.  Copies with equal ``received_at`` are
    identical, so ties are harmless.
    """
    keep = ["received_at"] + [c for c in (columns or events.columns) if c not in ("event_id", "received_at")]
    agg = [F.min_by(F.struct(*[F.col(c) for c in keep]), F.col("received_at")).alias("_first")]
    if copies_col:
        agg.append(F.count(F.lit(1)).alias(copies_col))
    out = events.groupBy("event_id").agg(*agg)
    return out.select("event_id", *[F.col("_first").getField(c).alias(c) for c in keep], *([copies_col] if copies_col else []))


def with_period(df: DataFrame, ts_col: str = "ts", anchor_day: int = ANCHOR_DAY) -> DataFrame:
    """Add the billing period start of ``ts_col`` (the end is added after aggregation)."""
    start, _ = period_bounds_ms(ts_col, anchor_day)
    return df.withColumn(START, start)


def add_period_end(df: DataFrame) -> DataFrame:
    """Add ``service_period_end_ms`` (one calendar month after the start) right after the start."""
    end = date_to_ms(F.add_months(ms_to_utc_date(START), 1))
    cols = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == START:
            cols.append(end.alias(END))
    return df.select(*cols)


def counted_events(events: DataFrame, columns: Sequence[str], *, need: Sequence[str] = ("space_id",),
                   ts_col: str | None = "ts", anchor_day: int = ANCHOR_DAY) -> DataFrame:
    """First deliveries carrying ``columns``, rows with a null in any of ``need`` left out,
    with the billing period start of ``ts_col`` added."""
    cols = list(dict.fromkeys(list(columns) + list(need) + ([ts_col] if ts_col else [])))
    ev = first_deliveries(events, cols)
    for c in need:
        ev = ev.where(F.col(c).isNotNull())
    if ts_col:
        ev = with_period(ev, ts_col, anchor_day)
    return ev


def rank_within(df: DataFrame, partition_cols: Sequence[str], value_col: str, key_col: str, *,
                descending: bool = True, limit: int | None = None, index_col: str = "entity_index",
                base: int = 0) -> DataFrame:
    """Number rows inside each partition by ``value_col`` rounded to 6 decimals, ties by
    ``key_col`` ascending (code-point order), starting at ``base``; keep ``limit`` rows.

    With a limit Spark trims each group to ``limit`` rows per task before the shuffle; without
    one the whole group must be ordered, which ``rank_all`` does across many tasks.
    """
    if limit is None:
        return rank_all(df, partition_cols, value_col, key_col, descending=descending, index_col=index_col, base=base)
    rounded = F.round(F.col(value_col), ORDER_DECIMALS)
    order = [rounded.desc() if descending else rounded.asc(), F.col(key_col).asc()]
    rn = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
    out = df.withColumn("_rn", rn).where(F.col("_rn") <= F.lit(limit))
    return out.withColumn(index_col, (F.col("_rn") + F.lit(base - 1)).cast("long")).drop("_rn")


def filter_scope(usage: DataFrame, *, space_id: str | None = None, as_of=None,
                 entity_table: str | None = "workflow") -> DataFrame:
    """Usage rows of one request scope: a space (None: all), the billing period of ``as_of``
    (a ``datetime``; None: all periods) and an entity table compared exactly (None: all).

    Bounds are literal comparisons on the raw ``ts`` column, so they reach the Parquet scan.
    """
    from creditlens.functions.periods import period_of_instant

    cond = F.lit(True)
    if as_of is not None:
        start, end = period_of_instant(as_of)
        cond = cond & (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    if entity_table is not None:
        cond = cond & (F.col("entity_table") == F.lit(entity_table))
    if space_id is not None:
        cond = cond & (F.col("space_id") == F.lit(space_id))
    return usage.where(cond)


def rank_all(df: DataFrame, partition_cols: Sequence[str], value_col: str, key_col: str, *,
             descending: bool = True, index_col: str = "entity_index", base: int = 0,
             running_col: str | None = None, running_name: str = "running_total",
             group_total_name: str | None = None) -> DataFrame:
    """Full ranking inside each group (order as in ``rank_within``) without any group in one task.

    Rows are range-partitioned on (group, order, key), so a group larger than a partition is
    spread over consecutive partitions.  Each (partition, group) slice is numbered locally (and,
    with ``running_col``, summed cumulatively); one row per slice then gives the counts and sums
    of all earlier slices of the same group, which are added back through an equi-join.  The
    slice table has one row per group and partition boundary, so it stays small.  The slices are
    saved first: Spark picks range bounds anew each time a plan runs, and both uses of a slice
    must agree on its rows.
    ``group_total_name`` adds the group's sum of ``running_col``.
    """
    groups = list(partition_cols)
    rounded = F.round(F.col(value_col), ORDER_DECIMALS)
    keyed = df.withColumn("_ord", -rounded if descending else rounded)
    x = saved(keyed.repartitionByRange(*[F.col(c) for c in groups], F.col("_ord"), F.col(key_col)).withColumn("_pid", F.spark_partition_id()), "ranked-slices")
    w = Window.partitionBy("_pid", *groups).orderBy("_ord", key_col)
    local = x.withColumn("_lrn", F.row_number().over(w))
    slice_aggs = [F.count(F.lit(1)).alias("_n")]
    if running_col:
        local = local.withColumn("_lsum", F.sum(running_col).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        slice_aggs.append(F.sum(running_col).alias("_s"))
    slices = local.groupBy("_pid", *groups).agg(*slice_aggs)
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n")]
    if running_col:
        offsets.append(F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_off_s"))
        if group_total_name:
            offsets.append(F.sum("_s").over(Window.partitionBy(*groups)).alias(group_total_name))
    off = slices.select("_pid", *groups, *offsets)
    out = local.join(off, ["_pid", *groups])
    out = out.withColumn(index_col, (F.col("_lrn") + F.col("_off_n") + F.lit(base - 1)).cast("long"))
    if running_col:
        out = out.withColumn(running_name, F.col("_lsum") + F.col("_off_s"))
    return out.drop("_ord", "_pid", "_lrn", "_lsum", "_off_n", "_off_s")


# ---------------------------------------------------------------------------------------------
# Entity totals and rankings


def entity_totals(events: DataFrame, *, by_table: bool = False, entity_table: str | None = None,
                  anchor_day: int = ANCHOR_DAY) -> DataFrame:
    """Sum of counted non-null amounts per space, period[, entity table] and entity.

    Events with a null space or entity are left out; an entity whose counted amounts are all
    null has no total.  ``entity_table`` keeps only rows whose table equals it exactly.
    """
    ev = counted_events(events, ["space_id", "entity_table", "entity_id", "amount"], need=("space_id", "entity_id", "amount"),
                        anchor_day=anchor_day)
    if entity_table is not None:
        ev = ev.where(F.col("entity_table") == F.lit(entity_table))
    keys = ["space_id", START] + (["entity_table"] if by_table else []) + ["entity_id"]
    return ev.groupBy(*keys).agg(F.sum("amount").alias("total_usage"))


def usage_by_entity(events: DataFrame, *, anchor_day: int = ANCHOR_DAY, clean_tables: bool = False) -> DataFrame:
    """Totals, counts and first/last instants per space, period, entity table and entity.

    With ``clean_tables``, table names that differ only in case or outer white space are one table.
    """
    ev = counted_events(events, ["space_id", "entity_table", "entity_id", "amount"], need=("space_id", "entity_id", "amount"),
                        anchor_day=anchor_day)
    if clean_tables:
        ev = ev.withColumn("entity_table", F.lower(F.btrim("entity_table", F.lit(" \t\n\x0b\f\r"))))
    out = ev.groupBy("space_id", START, "entity_table", "entity_id").agg(
        F.sum("amount").alias("total_usage"),
        F.count(F.lit(1)).alias("event_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return add_period_end(out).select("space_id", START, END, "entity_table", "entity_id", "total_usage",
                                      "event_count", "first_ts", "last_ts")


def top_entities(totals: DataFrame, *, limit: int | None = 500, direction: str = "desc",
                 group_cols: Sequence[str] = ("space_id", START)) -> DataFrame:
    """Rank entity totals inside each group and keep the first ``limit`` (0-based ``entity_index``)."""
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be 'asc' or 'desc', got {direction!r}")
    return rank_within(totals, list(group_cols), "total_usage", "entity_id",
                       descending=direction == "desc", limit=limit)


def top_workflow_entities(events: DataFrame, *, limit: int = 500, direction: str = "desc",
                          anchor_day: int = ANCHOR_DAY) -> DataFrame:
    """The ``limit`` workflow entities with the most (or least) usage per space and period."""
    ranked = top_entities(entity_totals(events, entity_table="workflow", anchor_day=anchor_day), limit=limit, direction=direction)
    return add_period_end(ranked).select("space_id", START, END, "entity_index", "entity_id", "total_usage")


def top_entities_all_tables(events: DataFrame, *, limit: int = 500) -> DataFrame:
    totals = entity_totals(events, by_table=True)
    ranked = top_entities(totals, limit=limit, group_cols=("space_id", START, "entity_table"))
    return add_period_end(ranked).select("space_id", START, END, "entity_table", "entity_index", "entity_id", "total_usage")


def top_entities_enriched(events: DataFrame, entities: DataFrame, *, limit: int = 500) -> DataFrame:
    """The top workflow list joined with the entity catalog (left join on ``entity_id``).

    The ranked side is bounded by ``limit`` per space and period; adaptive execution turns the
    join into a broadcast when the runtime size allows it.
    """
    top = top_workflow_entities(events, limit=limit)
    cat = entities.select("entity_id", "name", "parent_id", "created_by", "created_at", "archived")
    return top.join(cat, "entity_id", "left").select(
        "space_id", START, END, "entity_index", "entity_id", "total_usage",
        "name", "parent_id", "created_by", "created_at", "archived")


def top_spaces(events: DataFrame, spaces: DataFrame, *, limit: int = 100) -> DataFrame:
    """The ``limit`` spaces with the most usage per period, with their plan."""
    ev = counted_events(events, ["space_id", "entity_id", "amount"])
    per_space = (ev.groupBy(START, "space_id")
                 .agg(F.sum("amount").alias("total_usage"),
                      F.count("amount").alias("_n_amounts"),
                      F.countDistinct("entity_id").alias("entity_count"))
                 .where(F.col("_n_amounts") > 0))
    ranked = rank_within(per_space, [START], "total_usage", "space_id", limit=limit, index_col="space_rank", base=1)
    plans = spaces.select("space_id", "plan")
    out = ranked.join(plans, "space_id", "left")
    return add_period_end(out.select(START, "space_rank", "space_id", "plan", "total_usage", "entity_count")).select(
        START, END, "space_rank", "space_id", "plan", "total_usage", "entity_count")


def entity_share_of_space(events: DataFrame) -> DataFrame:
    """Each entity's share and running share of its space's usage in a period.

    Shares are ranked and summed with ``rank_all``, so a space with very many entities is
    spread over many tasks instead of one."""
    totals = entity_totals(events)
    with_total = rank_all(totals, ["space_id", START], "total_usage", "entity_id", index_col="entity_rank", base=1,
                          running_col="total_usage", running_name="_running_usage", group_total_name="space_total")
    share = F.when(F.col("space_total") != 0, F.col("total_usage") / F.col("space_total"))
    running = F.when(F.col("space_total") != 0, F.col("_running_usage") / F.col("space_total"))
    out = with_total.withColumn("share", share).withColumn("cumulative_share", running)
    return add_period_end(out).select("space_id", START, END, "entity_id", "total_usage", "space_total", "share",
                                      "entity_rank", "cumulative_share")


def pareto_entities(events: DataFrame, *, target: float = 0.8) -> DataFrame:
    """How many of the top entities reach ``target`` of a space's usage in each period."""
    shares = entity_share_of_space(events)
    reached = F.round(F.col("cumulative_share"), 9) >= F.lit(target)
    out = (shares.where(F.col("space_total") > 0)
           .groupBy("space_id", START, END)
           .agg(F.count(F.lit(1)).alias("entity_count"),
                F.min(F.when(reached, F.col("entity_rank"))).alias("_first_reach"),
                F.max(F.when(F.col("entity_rank") == 1, F.col("share"))).alias("top1_share")))
    return out.select("space_id", START, END, "entity_count",
                      F.coalesce("_first_reach", "entity_count").cast("long").alias("entities_for_80pct"),
                      "top1_share")


# ---------------------------------------------------------------------------------------------
# Space, table, day and user summaries


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def usage_totals_by_table(events: DataFrame) -> DataFrame:
    ev = counted_events(events, ["space_id", "entity_table", "entity_id", "amount"])
    out = ev.groupBy("space_id", START, "entity_table").agg(
        _sum0("amount").alias("total_usage"),
        F.count(F.lit(1)).alias("event_count"),
        F.countDistinct("entity_id").alias("entity_count"))
    return add_period_end(out).select("space_id", START, END, "entity_table", "total_usage", "event_count", "entity_count")


def usage_daily_by_space(events: DataFrame) -> DataFrame:
    ev = counted_events(events, ["space_id", "entity_id", "user_id", "amount", "ts"], ts_col=None)
    return (ev.withColumn("usage_date", utc_date("ts"))
            .groupBy("space_id", "usage_date")
            .agg(_sum0("amount").alias("total_usage"),
                 F.count(F.lit(1)).alias("event_count"),
                 F.countDistinct("entity_id").alias("entity_count"),
                 F.countDistinct("user_id").alias("user_count")))


def usage_rollup(events: DataFrame) -> DataFrame:
    """Totals at (period, space, table), (period, space), (period) and grand-total levels.

    The finest level is aggregated first; the rollup then runs over that small result, so
    the raw events are expanded only once.
    """
    ev = counted_events(events, ["space_id", "entity_table", "amount"])
    fine = ev.groupBy(START, "space_id", "entity_table").agg(
        F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    rolled = fine.rollup(START, "space_id", "entity_table").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("event_count"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "table").when(F.col("_gid") == 1, "space")
             .when(F.col("_gid") == 3, "period").otherwise("all"))
    return rolled.select(level.alias("level"), START, "space_id", "entity_table",
                         F.coalesce("_sum", F.lit(0.0)).alias("total_usage"), F.col("event_count").cast("long"))


def usage_by_plan(events: DataFrame, spaces: DataFrame) -> DataFrame:
    """Usage per period and plan.  Events are reduced to one row per space and period before
    the join, so the join input is spaces x periods rather than events."""
    ev = counted_events(events, ["space_id", "amount"])
    per_space = ev.groupBy(START, "space_id").agg(F.sum("amount").alias("_sum"))
    joined = per_space.join(spaces.select("space_id", "plan"), "space_id", "left")
    out = joined.groupBy(START, "plan").agg(F.sum("_sum").alias("total_usage"),
                                            F.count(F.lit(1)).alias("active_spaces"))
    out = out.withColumn("usage_per_space", F.col("total_usage") / F.col("active_spaces"))
    return add_period_end(out).select(START, END, "plan", "total_usage", "active_spaces", "usage_per_space")


def late_usage_by_period(events: DataFrame) -> DataFrame:
    """Usage whose first delivery landed at or after its period end, per space and period."""
    ev = counted_events(events, ["space_id", "amount"])
    ev = add_period_end(ev)
    late = (F.unix_millis("received_at") >= F.col(END))
    return ev.groupBy("space_id", START, END).agg(
        _sum0("amount").alias("total_usage"),
        F.count(F.when(late, F.lit(1))).alias("late_events"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0.0)).alias("late_usage"))


def period_statements(events: DataFrame) -> DataFrame:
    """What each space is billed per period, when usage is billed in the period in which it lands.

    Usage of an earlier period that lands late is an adjustment on the current statement, so the
    figures of a statement never change after its period ends.
    """
    landed, _ = period_bounds_ms("received_at")
    ev = counted_events(events, ["space_id", "amount"]).withColumn("_billed", landed)
    regular = F.col(START) == F.col("_billed")
    out = ev.groupBy("space_id", "_billed").agg(
        F.coalesce(F.sum(F.when(regular, F.col("amount"))), F.lit(0.0)).alias("regular_usage"),
        F.coalesce(F.sum(F.when(~regular, F.col("amount"))), F.lit(0.0)).alias("adjustment_usage"),
        F.count(F.when(~regular, F.lit(1))).alias("adjustment_events"))
    out = out.withColumnRenamed("_billed", START).withColumn("billed_usage", F.col("regular_usage") + F.col("adjustment_usage"))
    return add_period_end(out)


def period_over_period_change(events: DataFrame) -> DataFrame:
    """Each entity total against the same space and entity in the immediately preceding period."""
    totals = entity_totals(events)
    w = Window.partitionBy("space_id", "entity_id").orderBy(START)
    prev_start = F.lag(START).over(w)
    prev_total = F.lag("total_usage").over(w)
    out = totals.select("*", prev_start.alias("_prev_start"), prev_total.alias("_prev_total"))
    adjacent = F.col("_prev_start") == previous_period_start_ms(START)
    out = out.withColumn("prev_total", F.when(adjacent, F.col("_prev_total")))
    out = out.withColumn("change", F.col("total_usage") - F.col("prev_total"))
    out = out.withColumn("pct_change", F.when(F.col("prev_total") != 0, F.col("change") / F.col("prev_total")))
    return out.select("space_id", "entity_id", START, "total_usage", "prev_total", "change", "pct_change")


def active_entities_per_period(events: DataFrame) -> DataFrame:
    ev = counted_events(events, ["space_id", "entity_table", "entity_id", "user_id"])
    out = ev.groupBy("space_id", START).agg(
        F.countDistinct("entity_id").alias("active_entities"),
        F.countDistinct("user_id").alias("active_users"),
        F.countDistinct(F.when(F.col("entity_table") == "workflow", F.col("entity_id"))).alias("workflow_entities"))
    return add_period_end(out).select("space_id", START, END, "active_entities", "active_users", "workflow_entities")


def new_entities_per_period(events: DataFrame) -> DataFrame:
    """Entities active for the first time (within their space) in each period."""
    ev = counted_events(events, ["space_id", "entity_id"], need=("space_id", "entity_id"))
    active = ev.select("space_id", "entity_id", START).distinct()
    first = F.min(START).over(Window.partitionBy("space_id", "entity_id"))
    out = (active.withColumn("_first", first)
           .groupBy("space_id", START)
           .agg(F.sum(F.when(F.col("_first") == F.col(START), 1).otherwise(0)).cast("long").alias("new_entities"),
                F.count(F.lit(1)).alias("active_entities")))
    return out.select("space_id", START, "new_entities", "active_entities",
                      (F.col("active_entities") - F.col("new_entities")).alias("returning_entities"))


def user_retention(events: DataFrame) -> DataFrame:
    """How many of the users who started in a billing period were active in each period since.

    Every user is reduced to the set of their periods, which has one entry a month at most, so events
    are shuffled once and what follows has a row for each pair of periods.  Periods up to the latest
    instant in ``events`` are listed, also those without activity.
    """
    start, _ = period_bounds_ms("ts")
    users = (events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(start).alias("_active"))
             .withColumn("cohort_start_ms", F.array_min("_active")))

    def months_since(later: Column) -> Column:
        return F.months_between(ms_to_utc_date(later), ms_to_utc_date("cohort_start_ms")).cast("long")

    counts = saved(users.select("cohort_start_ms", F.explode("_active").alias("_start"))
                   .groupBy("cohort_start_ms", "_start").agg(F.count(F.lit(1)).alias("active_users"))
                   .select("cohort_start_ms", months_since(F.col("_start")).alias("periods_later"), "active_users"), "retention-counts")
    last = events.agg(F.max("ts").alias("ts")).select(start).first()[0]
    cohorts = counts.where("periods_later = 0").select("cohort_start_ms", F.col("active_users").alias("cohort_users"))
    listed = cohorts.withColumn("periods_later", F.explode(F.sequence(F.lit(0).cast("long"), months_since(F.lit(last)))))
    return (listed.join(counts, ["cohort_start_ms", "periods_later"], "left")
            .select("cohort_start_ms", "periods_later", "cohort_users", F.coalesce("active_users", F.lit(0)).alias("active_users"))
            .withColumn("retention", F.col("active_users") / F.col("cohort_users")))


def entity_lifetime_usage(events: DataFrame) -> DataFrame:
    ev = counted_events(events, ["space_id", "entity_id", "amount"], need=("space_id", "entity_id"))
    return ev.groupBy("space_id", "entity_id").agg(
        _sum0("amount").alias("total_usage"),
        F.count(F.lit(1)).alias("event_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.countDistinct(START).alias("active_periods"))


def usage_by_user(events: DataFrame) -> DataFrame:
    ev = counted_events(events, ["space_id", "user_id", "amount"], need=("space_id", "user_id", "amount"))
    totals = ev.groupBy("space_id", START, "user_id").agg(F.sum("amount").alias("total_usage"),
                                                         F.count(F.lit(1)).alias("event_count"))
    ranked = rank_all(totals, ["space_id", START], "total_usage", "user_id", index_col="user_rank", base=1)
    return ranked.select("space_id", START, "user_id", "total_usage", "event_count", "user_rank")


def detail_feature(detail: str | Column) -> Column:
    """The ``feature`` member of a JSON-object detail when it is a JSON string, else null."""
    v = F.try_parse_json(F.col(detail) if isinstance(detail, str) else detail)
    f = F.try_variant_get(v, "$.feature", "variant")
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def detail_tokens(detail: str | Column) -> Column:
    """The ``tokens`` member when a JSON integer or a string of decimal digits, else null."""
    v = F.try_parse_json(F.col(detail) if isinstance(detail, str) else detail)
    t = F.try_variant_get(v, "$.tokens", "variant")
    kind = F.schema_of_variant(t)
    as_text = F.try_variant_get(t, "$", "string")
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(t, "$", "bigint"))
            .when((kind == "STRING") & as_text.rlike(r"^[0-9]+$"), as_text.try_cast("bigint")))


def usage_by_feature(events: DataFrame) -> DataFrame:
    ev = counted_events(events, ["amount", "detail"], need=())
    ev = ev.select(START, "amount", detail_feature("detail").alias("feature"), detail_tokens("detail").alias("tokens"))
    return ev.groupBy(START, "feature").agg(F.sum("amount").alias("total_usage"),
                                            F.count(F.lit(1)).alias("event_count"),
                                            F.sum("tokens").alias("total_tokens"))


def usage_running_total(events: DataFrame) -> DataFrame:
    """Period-to-date usage per space, one row per UTC day with usage."""
    ev = counted_events(events, ["space_id", "amount", "ts"], ts_col=None)
    daily = (ev.withColumn("usage_date", utc_date("ts"))
             .groupBy("space_id", "usage_date").agg(_sum0("amount").alias("day_usage")))
    daily = daily.withColumn(START, date_to_ms(period_start_date("usage_date")))
    w = (Window.partitionBy("space_id", START).orderBy("usage_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("space_id", "usage_date", START, "day_usage", F.sum("day_usage").over(w).alias("period_to_date"))


def usage_spike_days(events: DataFrame, *, baseline_days: int = 28, least_active: int = 7, deviations: float = 3.0) -> DataFrame:
    """Days on which a space used more than the mean of the days before plus ``deviations`` standard deviations.

    Days without events count as 0 in the baseline but have no rows: mean and deviation are worked
    out from the days that do.  Such a day can only stand out itself after days of negative usage, so
    only there it gets a row.  The windows hold one row for each day of a space.
    """
    ev = counted_events(events, ["space_id", "amount"]).withColumn("usage_date", utc_date("ts"))
    daily = saved(ev.groupBy("space_id", "usage_date").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("daily_usage")), "daily-usage")
    last = daily.agg(F.max("usage_date")).first()[0]
    after = F.explode(F.sequence(F.date_add("usage_date", 1), F.date_add("usage_date", baseline_days)))
    quiet = (daily.where("daily_usage < 0").select("space_id", after.alias("usage_date")).distinct().where(F.col("usage_date") <= F.lit(last))
             .join(daily, ["space_id", "usage_date"], "left_anti"))
    days = daily.withColumn("_active", F.col("daily_usage")).unionByName(quiet.withColumn("daily_usage", F.lit(0.0)), allowMissingColumns=True)

    space = Window.partitionBy("space_id")
    before = space.orderBy(F.unix_date("usage_date")).rangeBetween(-baseline_days, -1)
    days = days.select("*", F.min("usage_date").over(space).alias("_first"), F.count("_active").over(before).alias("_n"),
                       F.avg("_active").over(before).alias("_mean"), F.var_pop("_active").over(before).alias("_var"))
    n, mean = F.col("_n"), F.col("_mean") * F.col("_n") / baseline_days
    squares = n * (F.col("_var") + (F.col("_mean") - mean) ** 2) + (baseline_days - n) * mean ** 2
    days = days.withColumn("baseline_mean", mean).withColumn("baseline_stddev", F.sqrt(squares / baseline_days))
    judged = (F.col("_first") <= F.date_sub("usage_date", baseline_days)) & (n >= least_active)
    return (days.where(judged & (F.col("daily_usage") > F.col("baseline_mean") + deviations * F.col("baseline_stddev")))
            .select("space_id", "usage_date", "daily_usage", "baseline_mean", "baseline_stddev"))
