"""Totals over entities and all they contain: usage up the parent chain, and idle groups to archive.

Depth comes from pointer jumping: every round each entity replaces its ancestor pointer with
its ancestor's pointer and adds the distance, so a chain of depth D is resolved in log2(D)
rounds of one equi-join each.  Subtree sums use the same doubling: partial sums move up to the
2^r-th ancestor in round r (an aggregation by ancestor, so a container with very many children
combines map-side).  Each round is saved with ``checkpoint()`` to keep plans short.  No
ancestor/descendant pairs are ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators import usage as U
from creditlens.session import checkpoint_dir


def _round_limit(n_entities: int) -> int:
    """Doubling resolves any acyclic chain among ``n_entities`` within this many rounds."""
    return max(1, int(n_entities).bit_length()) + 2


def _next_round(rounds: int, limit: int) -> int:
    if rounds >= limit:
        raise ValueError("parent chains do not end: the entity catalog has a parent cycle")
    return rounds + 1


def own_usage(events: DataFrame) -> DataFrame:
    """Counted usage per entity id over all spaces, periods and tables."""
    ev = U.first_deliveries(events, ["entity_id", "amount"]).where(F.col("entity_id").isNotNull())
    return ev.groupBy("entity_id").agg(F.sum("amount").alias("_own"))


def with_parents(entities: DataFrame, *values: str) -> DataFrame:
    """(entity_id, space_id, parent, values...): ``parent`` is the parent id when that entity exists."""
    ids = entities.select(F.col("entity_id").alias("_pid"))
    base = entities.select("entity_id", "space_id", "parent_id", *values)
    # Top-level rows (null parent) skip the join, so they do not all hash to one reducer.
    with_parent = (base.where(F.col("parent_id").isNotNull())
                   .join(ids, F.col("parent_id") == F.col("_pid"), "left")
                   .select("entity_id", "space_id", F.col("_pid").alias("parent"), *values))
    top = base.where(F.col("parent_id").isNull()).select("entity_id", "space_id", F.lit(None).cast("string").alias("parent"), *values)
    return with_parent.unionByName(top)


def entity_depths(entities: DataFrame) -> DataFrame:
    """(entity_id, space_id, parent, depth) of every entity; see ``with_parents``."""
    checkpoint_dir(entities.sparkSession)
    nodes = with_parents(entities).checkpoint()
    limit = _round_limit(nodes.count())
    cur = nodes.select("entity_id", F.col("parent").alias("anc"),
                       F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"))
    rounds = 0
    while not cur.where(F.col("anc").isNotNull()).isEmpty():
        rounds = _next_round(rounds, limit)
        done = cur.where(F.col("anc").isNull())
        b = cur.select(F.col("entity_id").alias("_b_id"), F.col("anc").alias("_b_anc"), F.col("dist").alias("_b_dist"))
        j = cur.where(F.col("anc").isNotNull()).join(b, F.col("anc") == F.col("_b_id"), "left")
        step = j.select("entity_id", F.col("_b_anc").alias("anc"),
                        (F.col("dist") + F.coalesce(F.col("_b_dist"), F.lit(0))).alias("dist"))
        cur = step.unionByName(done).checkpoint()
    return nodes.join(cur.select("entity_id", F.col("dist").cast("int").alias("depth")), "entity_id")


def subtree_totals(nodes: DataFrame, sums: Sequence[str] = (), maxima: Sequence[str] = ()) -> DataFrame:
    """(entity_id, columns...): each column summed, or its maximum, over the entity and all its descendants.

    By doubling: after round r each entity holds the totals over its descendants less than 2^r steps
    below it; each round adds those partial totals to the 2^r-th ancestors and doubles the pointers,
    so log2(depth) rounds finish any chain.  Sums must not be null; nulls don't count in a maximum.
    """
    values = [*sums, *maxima]
    cur = nodes.select("entity_id", F.col("parent").alias("anc"), *values)
    limit = _round_limit(nodes.count())
    rounds = 0
    while not cur.where(F.col("anc").isNotNull()).isEmpty():
        rounds = _next_round(rounds, limit)
        lifted = (cur.where(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("_to"))
                  .agg(*[F.sum(c).alias(f"_add_{c}") for c in sums], *[F.max(c).alias(f"_add_{c}") for c in maxima]))
        jump = cur.select(F.col("entity_id").alias("_via"), F.col("anc").alias("_next"))
        done = cur.where(F.col("anc").isNull()).withColumns({"_via": F.lit(None).cast("string"), "_next": F.lit(None).cast("string")})
        with_jump = cur.where(F.col("anc").isNotNull()).join(jump, F.col("anc") == F.col("_via"), "left").unionByName(done)
        nxt = with_jump.join(lifted, F.col("entity_id") == F.col("_to"), "left")
        cur = nxt.select("entity_id", F.col("_next").alias("anc"),
                         *[(F.col(c) + F.coalesce(F.col(f"_add_{c}"), F.lit(0))).alias(c) for c in sums],
                         *[F.greatest(c, f"_add_{c}").alias(c) for c in maxima]).checkpoint()
    return cur.select("entity_id", *values)


def usage_rollup_to_ancestors(events: DataFrame, entities: DataFrame) -> DataFrame:
    """Each entity's own usage and the usage of its whole subtree, with its depth."""
    depths = entity_depths(entities)
    nodes = (depths.join(own_usage(events), "entity_id", "left")
             .withColumn("own_usage", F.coalesce(F.col("_own"), F.lit(0.0))).drop("_own")).checkpoint()
    sums = subtree_totals(nodes.withColumn("subtree_usage", F.col("own_usage")), ["subtree_usage"])
    return nodes.join(sums, "entity_id").select("entity_id", "space_id", "depth", "own_usage", "subtree_usage")


def archive_candidates(events: DataFrame, entities: DataFrame, cutoff: datetime) -> DataFrame:
    """The largest groups of nested entities that nobody has used since ``cutoff``.

    A group is an entity with all its descendants.  It is idle if all of them were created before the
    cut-off and have no usage at or after it.  A group inside a larger idle one is not listed, nor is one
    whose entities are all archived.
    """
    checkpoint_dir(entities.sparkSession)
    used = events.where(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(F.max("ts").alias("last_used_at"))
    known = with_parents(entities, "name", "created_at", "archived").join(used, "entity_id", "left")
    busy = (F.col("created_at") >= F.lit(cutoff)) | F.coalesce(F.col("last_used_at") >= F.lit(cutoff), F.lit(False))
    nodes = known.select("entity_id", "space_id", "parent", "name", "last_used_at", busy.cast("int").alias("busy"), F.lit(1).cast("long").alias("entity_count"),
                         (~F.coalesce("archived", F.lit(False))).cast("long").alias("unarchived_count")).checkpoint()
    idle = subtree_totals(nodes, ["entity_count", "unarchived_count"], ["busy", "last_used_at"]).where("busy = 0").drop("busy").checkpoint()
    groups = nodes.select("entity_id", "space_id", "parent", "name").join(idle, "entity_id")
    inside = groups.where("parent IS NOT NULL").join(idle.select(F.col("entity_id").alias("parent")), "parent", "left_anti")
    return (groups.where("parent IS NULL").unionByName(inside).where("unarchived_count > 0")
            .select("entity_id", "space_id", "name", "entity_count", "unarchived_count", "last_used_at"))
