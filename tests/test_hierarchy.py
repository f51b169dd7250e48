"""Parent-chain rollup on a hand-built tree (made up for the test): deep chain, fan-out, dangling parent."""

import datetime as dt

from creditlens.operators.hierarchy import archive_candidates, entity_depths, subtree_totals


def test_depths_and_subtree_sums_match_brute_force(spark):
    parents = {"root": None, "lonely": "deleted-parent"}
    for i in range(1, 21):
        parents[f"c{i}"] = "root" if i == 1 else f"c{i - 1}"
    for j in range(30):
        parents[f"leaf{j}"] = f"c{1 + j % 20}"
    own = {k: float(n + 1) for n, k in enumerate(sorted(parents))}
    ents = spark.createDataFrame([(k, "s", p) for k, p in parents.items()], "entity_id string, space_id string, parent_id string")
    depths = {r["entity_id"]: (r["depth"], r["parent"]) for r in entity_depths(ents).collect()}

    def valid(p):
        return p if p in parents else None

    def depth(k):
        d, p = 0, valid(parents[k])
        while p is not None:
            d, p = d + 1, valid(parents[p])
        return d

    assert {k: v[0] for k, v in depths.items()} == {k: depth(k) for k in parents}
    nodes = spark.createDataFrame([(k, depths[k][1], own[k]) for k in parents], "entity_id string, parent string, own double")
    got = {r["entity_id"]: r["own"] for r in subtree_totals(nodes, ["own"]).collect()}
    want = {k: 0.0 for k in parents}
    for k in parents:
        x = k
        while x is not None:
            want[x] += own[k]
            x = valid(parents[x])
    assert got == want


def test_parent_cycle_is_reported(spark):
    import pytest
    ents = spark.createDataFrame([("a", "s", "b"), ("b", "s", "a")], "entity_id string, space_id string, parent_id string")
    with pytest.raises(ValueError):
        entity_depths(ents)


def test_only_the_largest_idle_groups_are_listed(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    rows = [("top", None, old, None), ("busy", "top", old, None), ("idle", "busy", old, None), ("child", "idle", old, True),  # one chain
            ("archived", None, old, True), ("late", None, new, None), ("under-late", "late", old, False), ("orphan", "deleted", old, None)]
    entities = spark.createDataFrame([(i, "s", p, i.upper(), at, a) for i, p, at, a in rows],
                                     "entity_id string, space_id string, parent_id string, name string, created_at timestamp, archived boolean")
    events = spark.createDataFrame([("busy", new), ("child", old), ("child", dt.datetime(2024, 2, 1)), (None, new)], "entity_id string, ts timestamp")
    got = archive_candidates(events, entities, dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)).collect()
    assert {tuple(r) for r in got} == {("idle", "s", "IDLE", 2, 1, dt.datetime(2024, 2, 1)), ("under-late", "s", "UNDER-LATE", 1, 1, None),
                                       ("orphan", "s", "ORPHAN", 1, 1, None)}
