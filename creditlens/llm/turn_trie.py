"""The trie of conversations: which share their first turns, how far, and what storing those once saves."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b, sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import saved

CONTAINER_ROWS = 1024
NO_MEMBERS = sha256(b"").hexdigest()
PATH = "path array<binary>, n_bytes array<long>"
STATS = "conv_id long, n_convs long, ends_sha256 string"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): the turns of each conversation in order, each as its digest and UTF-8 bytes.

    Turns without a number come first.  Turns that share a number stand in the order of role and
    digest.  Null roles and texts are empty.  Repeated rows are repeated turns, and rows without a
    conv_id belong to no conversation.  A conversation is handled as one row of digests.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)))
    turn = F.struct("turn", role.alias("role"), digest.alias("id"), F.octet_length(text).cast("long").alias("n_bytes"))
    return (conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["n_bytes"].alias("n_bytes"))).alias("turns")))


def _paths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes each conversation passes, from the root down: a digest of all turns so far, and the last turn's bytes."""
    for frame in frames:
        paths, sizes = [], []
        for turns in frame["turns"]:
            path = [b""]
            for t in turns:
                path.append(blake2b(path[-1] + t["id"], digest_size=16).digest())
            paths.append(path)
            sizes.append([0, *(t["n_bytes"] for t in turns)])
        yield pd.DataFrame({"conv_id": frame["conv_id"], "node": [p[-1] for p in paths], "path": paths, "n_bytes": sizes})


def _joined_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of conversations with the same turns as one row each, their ids joined by commas."""
    for frame in frames:
        ids = frame["conv_id"].astype(str)
        runs = (frame["node"] != frame["node"].shift()).cumsum()
        by = frame.groupby(runs)
        yield pd.DataFrame({"node": by["node"].first(), "conv_id": by["conv_id"].first(), "n_convs": by.size(), "ids": ids.groupby(runs).agg(",".join)})


def _id_digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each sequence of turns: smallest conv_id, conversations, and the SHA-256 of all their ids.

    The runs of ids stream into the hash in order, so a sequence may have any number of them.
    """
    node, row, digest = None, None, None
    for frame in frames:
        done = []
        for key, conv_id, n, ids in zip(*(frame[c] for c in ("node", "conv_id", "n_convs", "ids"))):
            if key != node:
                if row:
                    done.append((*row, digest.hexdigest()))
                node, row, digest = key, [conv_id, 0], sha256()
            else:
                digest.update(b",")
            row[1] += n
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["conv_id", "n_convs", "ends_sha256"])
    if row:
        yield pd.DataFrame([(*row, digest.hexdigest())], columns=["conv_id", "n_convs", "ends_sha256"])


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of turns: its path and n_bytes, and the conversations that have it.

    Copies are listed in slices of bounded size, so a conversation with very many copies never
    stands in one task.
    """
    paths = saved(conversations.mapInPandas(_paths, f"conv_id long, node binary, {PATH}"), "turn-paths")
    order = ["node", "conv_id"]
    runs = (paths.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(_joined_ids, "node binary, conv_id long, n_convs long, ids string"))
    copies = runs.repartition("node").sortWithinPartitions(*order).mapInPandas(_id_digests, STATS)
    return saved(copies.join(paths.drop("node"), "conv_id"), "turn-sequences")


def burst_containers(sequences: DataFrame, container_rows: int) -> DataFrame:
    """``sequences`` with ``top``: how many nodes of the path lie above the container that holds it.

    All sequences start in the root's container.  One with more than ``container_rows`` bursts: the
    nodes that all its sequences share become trie heads, and its sequences go on to a container for
    each next turn.  A sequence that ends at a head stays there, with its whole path above.  Each
    round is a saved table and handles only what is in containers that are still too large.
    """
    moving, settled = sequences.withColumn("top", F.lit(0)), []
    node = F.col("path")[F.col("top")]
    while True:
        ends = moving.groupBy(node.alias("node")).agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
        same = F.transform(F.arrays_zip("low", "high"), lambda x: x["low"].eqNullSafe(x["high"]))
        large = saved(ends.where(F.col("n") > container_rows).select("node", (F.array_position(same, False) - 1).cast("int").alias("shared")), "large-containers")
        if large.isEmpty():
            return reduce(DataFrame.union, settled, moving)
        burst = saved(moving.join(large, node == F.col("node"), "left").drop("node"), "containers")
        settled.append(burst.where("shared IS NULL").drop("shared"))
        burst = burst.where("shared IS NOT NULL").withColumn("top", F.col("shared")).drop("shared")
        settled.append(burst.where(F.size("path") == F.col("top")))
        moving = burst.where(F.size("path") > F.col("top"))


class _Node:
    """A node whose subtree is being read."""

    def __init__(self, n_bytes: int):
        self.n_bytes, self.conv_id, self.n_convs, self.n_leaves, self.saved, self.ends = n_bytes, None, 0, 0, 0, NO_MEMBERS
        self.children: list[list] = []

    def add(self, conv_id: int, n_convs: int, n_leaves: int = 0, saved_bytes: int = 0) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_leaves += n_leaves
        self.saved += saved_bytes


NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of containers whose sequences arrive sorted by path.

    Only the nodes on the way to the current sequence are open.  A node is written when its parent
    closes, which knows its smallest conversation then.  The top of a container has no parent here
    and comes with the nodes above it instead.
    """
    names = [*NODE_COLUMNS, "above", "above_bytes"]
    open_nodes: list[_Node] = []
    path, sizes, top = [], [], 0
    out: list[list] = []

    def close(depth: int) -> None:
        """Close all open nodes from ``depth`` on, the deepest first."""
        while open_nodes and top + len(open_nodes) > depth:
            node, at = open_nodes.pop(), top + len(open_nodes)
            node.saved += (node.n_convs - 1) * node.n_bytes
            node.n_leaves = node.n_leaves or 1
            for child in node.children:
                child[2] = node.conv_id
            out.extend(node.children)
            row = [node.conv_id, at, None, node.n_convs, len(node.children), node.n_leaves, node.saved, node.ends, None, None]
            if open_nodes:
                open_nodes[-1].add(node.conv_id, node.n_convs, node.n_leaves, node.saved)
                open_nodes[-1].children.append(row)
            else:
                out.append([*row[:-2], path[:top], sizes[:top]])

    for frame in frames:
        for next_path, next_sizes, next_top, conv_id, n_convs, ends in zip(*(frame[c] for c in ("path", "n_bytes", "top", "conv_id", "n_convs", "ends_sha256"))):
            next_path, next_sizes = next_path.tolist(), next_sizes.tolist()
            shared = next((k for k, (a, b) in enumerate(zip(path, next_path)) if a != b), min(len(path), len(next_path)))
            close(shared)
            path, sizes, top = next_path, next_sizes, next_top
            open_nodes.extend(_Node(n) for n in sizes[top + len(open_nodes):])
            open_nodes[-1].add(conv_id, n_convs)
            open_nodes[-1].ends = ends
        yield pd.DataFrame(out, columns=names)
        out = []
    close(0)
    yield pd.DataFrame(out, columns=names)


def trie_nodes(conversations: DataFrame, container_rows: int = CONTAINER_ROWS) -> DataFrame:
    """The nodes of the trie over (conv_id, turns), as ``ordered_turns`` gives them.

    A node stands for all conversations that start with the same ``depth`` turns; the root has
    depth 0.  Per node: conv_id, the smallest of them; parent_conv_id, that of the node above (root:
    null); n_convs, how many they are; n_children; n_leaves, the childless nodes in its subtree,
    itself included; saved_tokens, the bytes that storing each turn of the subtree once saves; and
    ends_sha256, the SHA-256 of the ascending, comma-joined ids of those that end here.

    conv_id must be unique.  Conversations without turns end at the root.  An empty table has no nodes.
    """
    rows = saved(burst_containers(distinct_sequences(conversations), container_rows), "contained")
    held = rows.where(F.size("path") > F.col("top"))
    swept = saved(held.repartition(F.col("path")[F.col("top")]).sortWithinPartitions("path").mapInPandas(_sweep, (
        "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, above array<binary>, above_bytes array<long>")), "trie-nodes")

    tops = swept.where("above IS NOT NULL")
    ended = rows.where(F.size("path") == F.col("top")).select(
        "conv_id", "n_convs", F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), "ends_sha256", F.col("path").alias("above"), F.col("n_bytes").alias("above_bytes"))
    below = (tops.select("conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(None).alias("ends_sha256"), "above", "above_bytes").union(ended)
             .select("*", F.posexplode("above").alias("depth", "node")))
    last = F.col("depth") == F.size("above") - 1
    heads = saved(below.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"),
        F.max(F.when(last, F.col("ends_sha256"))).alias("ends_sha256"), F.min(F.slice("above", F.lit(1), F.col("depth") + 1)).alias("line"),
        F.max(F.col("above_bytes")[F.col("depth")]).alias("n_bytes")), "trie-heads")
    own = (heads.select(F.explode("line").alias("node"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("own"))
           .groupBy("node").agg(F.sum("own").alias("own")))
    parent = F.try_element_at("line", F.lit(-2)).alias("node")
    children = tops.select(F.try_element_at("above", F.lit(-1)).alias("node")).union(heads.select(parent)).groupBy("node").agg(F.count(F.lit(1)).alias("n_children"))
    above = heads.select(F.col("node").alias("_parent"), F.col("conv_id").alias("_parent_conv_id"))

    heads = heads.join(own, "node").join(children, "node").withColumn("_parent", F.try_element_at("line", F.lit(-2)))
    heads = heads.withColumn("saved_tokens", F.col("below") + F.col("own")).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_MEMBERS)))
    tops = tops.withColumn("_parent", F.try_element_at("above", F.lit(-1)))
    linked = [x.join(above, "_parent", "left").withColumn("parent_conv_id", F.col("_parent_conv_id")).select(*NODE_COLUMNS) for x in (heads, tops)]
    return swept.where("above IS NULL").select(*NODE_COLUMNS).union(linked[0]).union(linked[1]).select(
        *[F.col(c) if c == "ends_sha256" else F.col(c).cast("long") for c in NODE_COLUMNS])
