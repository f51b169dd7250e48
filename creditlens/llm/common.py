"""Helpers the operators share: working tables, words, running totals and connected components."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import saved

# A word is a run of characters other than space and the control characters tab to carriage
# return.  ``bytes.split()`` cuts at the same characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, group: Sequence[str], slice_col: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the group.

    ``slice_col`` must rise with ``order`` inside a group.  Rows are summed inside their slice,
    and the totals of earlier slices, one row each, are added by an equi-join, so a group that
    holds most of the table still spreads over as many tasks as it has slices.
    """
    keys = [*group, slice_col]
    before = Window.partitionBy(*group).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
               .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(offsets, keys)
            .withColumn(name, F.col("_inside") + F.col("_offset")).drop("_inside", "_offset"))


def meeting_groups(rows: DataFrame, cell: Sequence[str], item: str, block_rows: int) -> DataFrame:
    """Add ``part``, ``lo`` and ``hi`` so that any two rows of a cell meet in a bounded group.

    A cell of up to ``block_rows`` rows is one group.  A larger one is dealt into parts of about
    that size by the hash of ``item``, and each part is copied to the groups (lo, hi) that pair it
    with every part of the cell, itself included.  No task then holds more than two parts.
    """
    large = saved(rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > block_rows)
                  .select(*cell, F.ceil(F.col("_rows") / block_rows).cast("int").alias("_parts")), "large-cells")
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    dealt = (rows.join(large, list(cell), "left")
             .withColumn("part", F.pmod(F.xxhash64(item), parts).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1))))
    return (dealt.withColumn("lo", F.least("part", "_other")).withColumn("hi", F.greatest("part", "_other"))
            .drop("_parts", "_other"))


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union of the sets that hold ``i[n]`` and ``j[n]`` for every n; ``root`` maps to the least member."""
    while True:
        a, b = root[i], root[j]
        if (apart := a != b).any():
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while ((up := root[root]) != root).any():
                root = up
        else:
            return root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: longs); component is the least node reachable.

    Each round points all larger neighbours of a node at its least neighbour, then all smaller
    ones, until every node hangs on the least node of its component.  Minima are combined before
    the shuffle and saved before they are joined, so that Spark can split the join of a node with very
    many links.  Each round is a saved table, so lineage stays short.
    """
    def state(table: DataFrame):
        return table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = saved(both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m")), "least-neighbours")
        high = saved(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        low = saved(high.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
        edges = saved(high.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .union(low.select("u", "m")).distinct(), "links")
        if (now := state(edges)) == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of up to ``rows`` labelled documents, picked by the hash of their doc_id.

    Where fewer than an eighth of these have label 0 or 1, more of that label are added, up to an
    eighth of ``rows``, so that a rare label is learned too.  Documents are found by a broadcast of the
    picked labels, whose number is bounded so.  Null labels are left out, the larger of several labels
    counts, and null texts are empty.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))

    def first(labelled: DataFrame, count: int) -> DataFrame:
        return labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)

    picked = first(known, rows).union(first(known.where("label = 0"), rows // 8)).union(first(known.where("label = 1"), rows // 8)).distinct()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
