"""The conversation trie against one built in memory.  All turns are made up."""

import random
from hashlib import sha256

import pytest

from creditlens.llm.turn_trie import ordered_turns, trie_nodes

SCHEMA = "conv_id long, turn long, role string, text string, node string, path int, top int"


def _conversations():
    draw = random.Random(3)
    found = {}
    for c in range(150):
        start = [("user", "hello")] * (c % 3 > 0) + [("assistant", "hé")] * (c % 3 > 1)
        found[c] = start + [("user", draw.choice("abc")) for _ in range(draw.randrange(5))]
    found |= {c: found[7] for c in range(200, 260)}  # copies
    found[300] = [("user", str(k)) for k in range(900)]
    found[301] = found[300][:600] + [("user", "other end")]
    found[302] = [("", "")]
    found[-4] = found[300][:2]
    return found


def _expected(found):
    members, children = {}, {}
    for c, turns in found.items():
        for k in range(len(turns) + 1):
            members.setdefault(tuple(turns[:k]), []).append(c)
    for node in sorted(members, key=len, reverse=True):
        if node:
            children.setdefault(node[:-1], []).append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        parts = [below[k] for k in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (sum(p[0] for p in parts) or 1, sum(p[1] for p in parts) + own)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(found[c]) == len(node))
        yield (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children.get(node, [])),
               *below[node], sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("container_rows", [1, 6, 10_000])
def test_nodes_match_a_trie_in_memory(spark, container_rows):
    found = {c: turns for c, turns in _conversations().items() if turns}
    rows = [(c, k or None, role or None, text or None, "x", 1, 1) for c, turns in found.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x", 1, 1)], SCHEMA)
    got = [tuple(r) for r in trie_nodes(ordered_turns(table), container_rows).collect()]
    assert sorted(map(str, got)) == sorted(map(str, _expected(found)))


def test_conversations_without_turns_end_at_the_root(spark):
    turns = spark.createDataFrame([(2, []), (1, [])], "conv_id long, turns array<struct<id:binary,n_bytes:long>>")
    assert [tuple(r) for r in trie_nodes(turns).collect()] == [(1, 0, None, 2, 0, 1, 0, sha256(b"1,2").hexdigest())]
    assert trie_nodes(turns.where("false")).count() == 0


def test_repeated_and_unnumbered_turns(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "b"), (1, None, "user", "a")]
    turns = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()["turns"]
    assert len(turns) == 3 and turns[1] == turns[2] != turns[0]
