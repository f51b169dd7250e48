"""Approximate and model-based usage summaries: distinct users, quantiles, heavy hitters and a
per-space trend forecast."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.periods import date_to_ms, ms_to_utc_date, period_bounds_ms
from creditlens.operators import usage as U
from creditlens.session import saved

START, END = U.START, U.END
# A theta sketch of 2**14 entries is exact up to that many users, then about 0.8% off.
SKETCH_LOG_ENTRIES = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_users(events: DataFrame) -> DataFrame:
    """Distinct acting users per space and period.

    Every group gets one theta sketch of bounded size (partial sketches merge map-side, so a hot
    space costs one sketch per task).  A sketch that isn't full yet counts exactly.
    """
    start, _ = period_bounds_ms("ts")
    ev = (events.where(F.col("space_id").isNotNull() & F.col("user_id").isNotNull())
          .select("space_id", "user_id", start.alias(START)))
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", SKETCH_LOG_ENTRIES))
    return ev.groupBy("space_id", START).agg(users.cast("long").alias("approx_users"))


def approx_usage_quantiles(events: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of per-entity totals in each period.

    ``percentile_approx`` keeps a bounded quantile summary per period and always returns a
    value present in the data, with rank error at most n / ``QUANTILE_ACCURACY``."""
    totals = U.entity_totals(events)
    qs = F.percentile_approx("total_usage", list(QUANTILES), QUANTILE_ACCURACY)
    out = totals.groupBy(START).agg(F.count(F.lit(1)).alias("entity_count"), qs.alias("_q"))
    return out.select(START, "entity_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def _heavy_counters(size: int):
    """Reduce (period, entity, amount) batches to the period's total and at most ``size`` counters a period."""
    keys = [START, "entity_id"]

    def trimmed(kept: pd.Series) -> pd.Series:
        for start, n in kept.groupby(level=0).size().items():
            if n > size:
                own = kept.index.get_level_values(0) == start
                least = np.partition(kept[own].to_numpy(), n - size - 1)[n - size - 1]
                kept = kept.where(~own, kept - least)
        return kept[kept > 0]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, totals = None, None
        for frame in frames:
            new, all_new = frame.groupby(keys)["amount"].sum(), frame.groupby(START)["amount"].sum()
            kept = trimmed(new if kept is None else pd.concat([kept, new]).groupby(level=[0, 1]).sum())
            totals = all_new if totals is None else totals.add(all_new, fill_value=0.0)
        if kept is not None:
            yield kept.reset_index()
            yield totals.reset_index().assign(entity_id=None)[[*keys, "amount"]]

    return run


def approx_heavy_hitters(events: DataFrame, *, min_share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Entities whose positive usage is about ``min_share`` or more of their period's positive usage.

    Each task keeps a weighted Misra-Gries summary: the ``counters`` largest entities of a period, less
    what the others took from them.  Summaries add up, so neither a task nor the shuffle behind it
    holds a counter for every entity.  A share is at most 1 / ``counters`` too low and never too high.
    """
    ev = U.counted_events(events, ["space_id", "entity_id", "amount"], need=("space_id", "entity_id", "amount"))
    ev = ev.where(F.col("amount") > 0).select(START, "entity_id", "amount")
    found = ev.mapInPandas(_heavy_counters(counters), ev.schema).groupBy(START, "entity_id").agg(F.sum("amount").alias("_t"))
    found = saved(found, "heavy-counters")
    periods = found.where("entity_id IS NULL").select(START, F.col("_t").alias("_p"))
    out = found.where("entity_id IS NOT NULL").join(periods, START).withColumn("approx_share", F.col("_t") / F.col("_p"))
    return out.where(F.col("approx_share") >= F.lit(min_share)).select(START, "entity_id", "approx_share")


def space_period_totals(events: DataFrame) -> DataFrame:
    """Usage per space and period over counted events (0 when all amounts are null)."""
    ev = U.counted_events(events, ["space_id", "amount"])
    return ev.groupBy("space_id", START).agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_usage"))


def forecast_period_usage(events: DataFrame, *, min_periods: int = 3) -> DataFrame:
    """Straight-line forecast of each space's usage for the period after the last complete one.

    Complete periods end at or before the largest ``ts``; k is the number of periods since the
    space's earliest complete period with usage (periods without usage give no point).  The
    fit uses the ``regr_slope`` / ``regr_intercept`` aggregates, one pass per space.
    """
    totals = saved(U.add_period_end(space_period_totals(events)), "space-period-totals")
    # Two scalars steer the fit: the largest instant (which periods are complete), from one
    # column of the events, and the last complete period, from the saved totals.
    max_ms = events.agg(F.max(F.unix_millis("ts"))).first()[0]
    complete = totals.where(F.col(END) <= F.lit(max_ms))
    last_start = complete.agg(F.max(START)).first()[0]
    first = F.min(START).over(Window.partitionBy("space_id"))
    k = F.months_between(ms_to_utc_date(START), ms_to_utc_date(F.col("_first"))).cast("int")
    pts = complete.withColumn("_first", first).withColumn("k", k)
    fit = pts.groupBy("space_id").agg(
        F.count(F.lit(1)).alias("periods_used"), F.min("_first").alias("_first"),
        F.regr_slope("total_usage", "k").alias("slope"), F.regr_intercept("total_usage", "k").alias("_intercept"))
    fit = fit.where(F.col("periods_used") >= min_periods)
    forecast_start = date_to_ms(F.add_months(ms_to_utc_date(F.lit(last_start)), 1))
    k_next = F.months_between(ms_to_utc_date(forecast_start), ms_to_utc_date("_first")).cast("int")
    return fit.select("space_id", "periods_used", "slope", forecast_start.alias("forecast_start_ms"),
                      (F.col("_intercept") + F.col("slope") * k_next).alias("forecast_usage"))
