"""Stored billing tables: top lists kept up to date, the nightly refresh, and repair of the snapshot history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.periods import iso_utc_text, period_bounds_ms
from creditlens.operators import usage as U
from creditlens.operators.validation import usage_event_reasons
from creditlens.session import saved
from creditlens.sources.sinks import append_table, read_table
from creditlens.sources.versions import Change, newest_version, read_version

START, END = U.START, U.END
GROUP = ["space_id", START]
EVENTS, TOTALS, LISTS = "known_events", "entity_totals", "top_lists"


def update_top_lists(landed: DataFrame, store: str, *, limit: int = 500) -> int | None:
    """Take newly landed usage into the top workflow lists stored at ``store``; returns the run's number.

    ``landed`` holds rows that no earlier run has seen.  Redeliveries of events that an earlier run
    counted add nothing.  A list is ranked anew only where an event adds to its totals, and only the
    billing periods of such lists are read and written, however long the history; of older usage only
    the event ids are read.  Ids, totals and lists become visible together, so a failed run can be
    repeated.  Without new events nothing is written and the result is None.
    """
    spark = landed.sparkSession
    base = newest_version(spark, store)
    run = base.number + 1
    new = U.first_deliveries(landed, ["space_id", "entity_table", "entity_id", "amount", "ts"])
    known = read_version(spark, store, base, table=EVENTS)
    new = saved(new if known is None else new.join(known, "event_id", "left_anti"), "new-usage")
    if new.isEmpty():
        return None
    counted = new.where("entity_table = 'workflow' AND space_id IS NOT NULL AND entity_id IS NOT NULL AND amount IS NOT NULL")
    added = saved(U.with_period(counted).groupBy(*GROUP, "entity_id").agg(F.sum("amount").alias("total_usage")), "added-usage")
    periods = [r[0] for r in added.select(START).distinct().collect()]  # one for each month concerned
    touched = added.select(*GROUP).distinct()

    totals, lists = (read_version(spark, store, base, table=t, parts=periods) for t in (TOTALS, LISTS))
    if totals is not None:
        added = added.unionByName(totals).groupBy(*GROUP, "entity_id").agg(F.sum("total_usage").alias("total_usage"))
    totals = saved(added, "updated-totals")
    ranked = U.top_entities(totals.join(touched, GROUP, "left_semi"), limit=limit).withColumn("computed_by_run", F.lit(run).cast("long"))
    if lists is not None:
        ranked = ranked.unionByName(lists.join(touched, GROUP, "left_anti"))
    change = Change(spark, store, base).append(new.select("event_id"), EVENTS)
    if periods:
        change.replace_parts(totals, START, TOTALS).replace_parts(ranked, START, LISTS)
    return change.commit("update").number


def stored_top_lists(spark: SparkSession, store: str) -> DataFrame:
    """The lists that ``update_top_lists`` keeps, with the run that computed each."""
    return U.add_period_end(read_version(spark, store, table=LISTS)).select(*GROUP, END, "entity_index", "entity_id", "total_usage", "computed_by_run")


def refresh_billing_tables(events: DataFrame, entities: DataFrame, store: str, *, limit: int = 500) -> DataFrame:
    """Write all billing tables anew from landed usage; returns the balance per billing period.

    The tables in ``store`` are ``quarantine`` (events that break a rule, with all their reasons),
    ``entity_totals`` (billed usage per space, period, entity table and entity), ``top_lists`` (the
    first ``limit`` workflow entities per space and period) and ``balance``.  They come from the same
    rows and become visible together, so a failed run leaves the tables of the last one in place.

    In the balance every landed row is a repeated delivery, a quarantined event or a billed event.
    Entity tables are compared without outer white space and case.
    """
    spark = events.sparkSession
    clean_table = F.lower(F.btrim("entity_table", F.lit(" \t\n\x0b\f\r")))
    first = U.with_period(U.first_deliveries(events, events.columns)).withColumn("entity_table", clean_table)
    checked = saved(usage_event_reasons(saved(first, "first-deliveries"), entities), "checked-usage")
    billed = checked.where(F.size("reasons") == 0)
    totals = saved(billed.groupBy(*GROUP, "entity_table", "entity_id").agg(F.sum("amount").alias("total_usage")), "billed-totals")
    lists = U.top_entities(totals.where("entity_table = 'workflow'").drop("entity_table"), limit=limit)

    is_billed = F.size("reasons") == 0
    counted = checked.groupBy(START).agg(
        F.count(F.lit(1)).alias("_events"), F.count(F.when(is_billed, 1)).alias("billed_events"),
        F.coalesce(F.sum(F.when(is_billed, F.col("amount"))), F.lit(0.0)).alias("billed_usage"))
    landed = events.groupBy(period_bounds_ms("ts")[0].alias(START)).agg(F.count(F.lit(1)).alias("landed_rows"))
    n, billed_events = (F.coalesce(c, F.lit(0)) for c in ("_events", "billed_events"))
    balance = U.add_period_end(landed.join(counted, START, "left").select(
        START, "landed_rows", (F.col("landed_rows") - n).alias("repeated_rows"), (n - billed_events).alias("quarantined_events"),
        billed_events.alias("billed_events"), F.coalesce("billed_usage", F.lit(0.0)).alias("billed_usage")))
    done = (Change(spark, store).replace(checked.where(~is_billed), "quarantine").replace(totals, "entity_totals")
            .replace(lists, "top_lists").replace(balance, "balance").commit("refresh"))
    return read_version(spark, store, done, table="balance")


def repair_history_gaps(table: str, events: DataFrame, entities: DataFrame, run_at: datetime) -> DataFrame:
    """Append the metered top list of every space and period that the history table has no entities for.

    Such gaps come from ingest runs that failed or never ran; a stored reply without entities leaves
    the gap open.  All rows carry the one run instant, so each list is a snapshot like any other.
    Returns the appended rows.  A second run finds no gap and appends nothing.
    """
    spark = events.sparkSession
    listed = read_table(spark, table).where(F.col("id").isNotNull()).select(*GROUP).distinct()
    missing = U.top_workflow_entities(events).join(listed, GROUP, "left_anti")
    named = missing.join(entities.select("entity_id", "name"), "entity_id", "left")
    rows = saved(named.select(
        iso_utc_text(F.lit(run_at)).alias("ingested_at"), *GROUP, END, "entity_index", F.col("entity_id").alias("id"), "name",
        F.col("total_usage").alias("usage_credits")), "gap-rows")
    append_table(rows, table)
    return rows
