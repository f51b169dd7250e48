"""Search and near-duplicates over embedding tables (vec_id, embedding)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.common import connected_components, join_roots, meeting_groups
from creditlens.session import saved

SAMPLE_ROWS = 16_384  # rows a rotation or the cells of an index are fitted on


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, v): one row per vec_id, v an array of doubles.

    Left out: rows without a vec_id, and vectors that are null, empty or hold null or non-finite
    components.  Rows that repeat a vec_id count once, with the least of their vectors.
    """
    v = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.select("vec_id", v.alias("v")).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull()).where(~bad & (F.size("v") > 0))
    return rows.groupBy("vec_id").agg(F.min("v").alias("v"))


def of_usual_length(rows: DataFrame) -> DataFrame:
    """Those of ``rows`` whose vector has the commonest length; of equally common ones, the shortest."""
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual["n"] if usual else 0))


def _sample(rows: DataFrame, limit: int = SAMPLE_ROWS) -> np.ndarray:
    """Up to ``limit`` vectors, picked by the hash of their vec_id."""
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(limit).select("v").toPandas()["v"]
    return np.stack(picked.to_list()).astype(np.float64)


# ---------------------------------------------------------------------------------------------
# Exact top-k by inner product


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k best entries of each query: highest score, then smallest id; in that order."""
    order = np.lexsort((ids, -scores, queries))
    q = queries[order]
    return order[np.arange(len(q)) - np.searchsorted(q, q) < k]


def _search(rotation: np.ndarray, k: int, lead: int, chunk: int = 1024):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The k best of one stripe of vectors for one block of queries."""
        names = ["query_id", "vec_id", "score"]
        if not len(vectors) or not len(queries):
            return pd.DataFrame(columns=names)
        v, q = np.stack(vectors["v"].to_list()), np.stack(queries["v"].to_list())
        length = np.sqrt((v.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        v, length, ids, asked = v[order], length[order], vectors["vec_id"].to_numpy()[order], queries["vec_id"].to_numpy()
        turned, q_turned = v @ rotation, q @ rotation
        rest, q_rest = (np.sqrt((x[:, lead:] ** 2).sum(axis=1)) for x in (turned, q_turned))
        q_length = np.sqrt((q.astype(np.float64) ** 2).sum(axis=1))
        slack = 1e-9 * q_length * length[0] + 1e-6  # rounding of the partial sums
        floor = np.full(len(q), -np.inf)  # k-th best score so far
        found = np.zeros((3, 0), np.int64)
        for at in range(0, len(v), chunk):
            if (q_length * length[at] + slack < floor).all():
                break  # all that follow are shorter still
            part = slice(at, at + chunk)
            bound = q_turned[:, :lead] @ turned[part, :lead].T + np.outer(q_rest, rest[part]) + slack[:, None]
            i, j = np.nonzero((bound >= floor[:, None]) & (asked[:, None] != ids[None, part]))
            score = np.concatenate([np.einsum("nd,nd->n", q[i[s:s + 65536]], v[at + j[s:s + 65536]]) for s in range(0, len(i), 65536)] or [np.zeros(0, np.int64)])
            found = np.concatenate((found, np.stack((i, ids[at + j], score))), axis=1)
            found = found[:, _best(*found, k)]
            full, first = np.bincount(found[0], minlength=len(q)) == k, np.searchsorted(found[0], np.arange(len(q)))
            floor[full] = found[2][first[full] + k - 1]
        return pd.DataFrame(dict(zip(names, (asked[found[0]], found[1], found[2]))))

    return run


def top_inner_products(table: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, lead: int = 16,
                       stripe_rows: int = 8192, block_queries: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly: query_id, rank, vec_id, score.

    Components count as floor(scale * x).  Queries are the rows for which ``is_query`` holds, and a
    query never finds itself; ties go to the smaller vec_id.  Scores must fit 64 bits.  Vectors of another
    length than most have no product with the others and take no part, nor does what ``usable_vectors`` leaves out.  A query in a table of one finds nothing.

    Vectors are dealt into stripes of ``stripe_rows`` and queries into blocks; each pair of them
    is one task.  It takes its vectors from the longest to the shortest.  The vectors are rotated
    by the singular vectors of a sample, so that the first ``lead`` components hold most of an
    inner product; by the Cauchy-Schwarz inequality the lengths of the rest bound what is missing.
    Only vectors whose bound reaches the k-th best score so far get their exact integer score.
    """
    whole = F.transform("v", lambda x: F.floor(x * scale))
    rows = of_usual_length(saved(usable_vectors(table).select("vec_id", whole.alias("v")), "vectors"))
    queries = rows.where(is_query)
    n, asked = rows.count(), queries.count()
    if not asked:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = _sample(rows)
    rotation = np.linalg.svd(sample.T @ sample)[0]
    stripes, blocks = -(-n // stripe_rows), -(-asked // block_queries)

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    left = dealt(rows, "stripe", stripes, "block", blocks).groupBy("stripe", "block")
    right = dealt(queries, "block", blocks, "stripe", stripes).groupBy("stripe", "block")
    found = left.cogroup(right).applyInPandas(_search(np.ascontiguousarray(rotation), k, lead), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


# ---------------------------------------------------------------------------------------------
# Near-duplicates by cosine


def _unit(v: np.ndarray) -> np.ndarray:
    most = np.abs(v).max(axis=1, keepdims=True)
    v = v / np.where(most > 0, most, 1)  # so that squares neither vanish nor overflow
    return v / np.maximum(np.sqrt((v * v).sum(axis=1, keepdims=True)), 1)  # at least one component is 1


def spherical_kmeans(unit: np.ndarray, cells: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Unit centres of ``cells`` cells; a cell that runs empty keeps its centre."""
    centres = unit[np.random.default_rng(seed).choice(len(unit), cells, replace=False)]
    for _ in range(rounds):
        own = np.concatenate([(unit[k:k + 4096] @ centres.T).argmax(axis=1) for k in range(0, len(unit), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, own, unit)
        size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres


def _of_length(vectors: list[np.ndarray], length: int) -> np.ndarray:
    """The vectors as rows of ``length`` components: longer ones are cut, shorter ones end in zeros."""
    out = np.zeros((len(vectors), length))
    for row, v in zip(out, vectors):
        row[:len(v)] = v[:length]
    return out


def _nearest_cells(centres: np.ndarray, count: int):
    def run(frames):
        for frame in frames:
            if len(frame):
                near = _unit(_of_length(frame["v"].to_list(), centres.shape[1])) @ centres.T
                top = np.sort(np.argpartition(-near, count - 1, axis=1)[:, :count], axis=1)
                yield frame.assign(cells=list(top.astype(np.int64)))

    return run


def _compare(min_cosine: float, block: int = 256):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Link counts and a tree of links among the vectors of one group."""
        unit, weight, part = _unit(np.stack(rows["v"].to_list())), rows["copies"].to_numpy(np.float64), rows["part"].to_numpy()
        cells, cell = np.stack(rows["cells"].to_list()), rows["cell"].iloc[0]
        seen = np.unique(cells[cells < cell])  # a pair counts in the first cell that its vectors share
        member = np.zeros((len(rows), len(seen) + 1), np.float32)
        for column in cells.T:
            earlier = np.flatnonzero(column < cell)
            member[earlier, np.searchsorted(seen, column[earlier])] = 1
        root, links = np.arange(len(rows)), np.zeros(len(rows))
        one_part = rows["lo"].iloc[0] == rows["hi"].iloc[0]
        for at in range(0, len(rows), block):
            own = np.arange(at, min(at + block, len(rows)))
            near = unit[own] @ unit.T >= min_cosine
            near[own - at, own] = False
            if not one_part:
                near &= part[own][:, None] != part
            if near.any():
                links[own] += (near & (member[own] @ member.T == 0)) @ weight
                i, j = np.nonzero(near)
                root = join_roots(root, own[i], j)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[root], "links": links.astype(np.int64)})[(links > 0) | (root != np.arange(len(root)))]

    return run


def near_duplicate_vectors(table: DataFrame, min_cosine: float = 0.9, overlap: int = 4, block_rows: int = 4096) -> DataFrame:
    """Per vec_id of ``table``: n_links, component_id and kept.

    Vectors whose cosine is at least ``min_cosine`` are linked; n_links counts the vectors that a
    vector is linked with, component_id is the smallest vec_id reachable, and kept marks the one
    vector that stands for its group.  Vectors of different lengths are not linked.  Vectors that are
    zero, or that ``usable_vectors`` leaves out, link with nothing.  Rows without a vec_id are not returned.

    Equal vectors are compared once.  Spherical k-means on a sample of ``SAMPLE_ROWS`` vectors gives
    about as many cells as the square root of the table's rows, up to one for each 16 sampled
    vectors.  Every vector joins its ``overlap`` nearest cells and is compared with all others there,
    in blocks of a bounded size.  Links found are exact; one is missed only if its two vectors
    share none of those cells.
    """
    rows = usable_vectors(table).where(F.exists("v", lambda x: x != 0))
    rows = saved(rows.withColumn("h1", F.xxhash64("v")).withColumn("h2", F.xxhash64(F.lit(1), "v")), "vectors")
    distinct = saved(rows.groupBy("h1", "h2").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min("v").alias("v")), "distinct-vectors")
    every = table.select("vec_id").where("vec_id IS NOT NULL").distinct()
    n = distinct.count()
    if n:
        unit = _unit(_sample(of_usual_length(distinct.withColumnRenamed("id", "vec_id"))))
        cells = max(1, min(int(n ** 0.5), len(unit) // 16))
        near = distinct.select("id", "copies", "v").mapInPandas(_nearest_cells(spherical_kmeans(unit, cells), min(overlap, cells)), "id long, copies long, v array<double>, cells array<long>")
        near = near.withColumn("length", F.size("v")).withColumn("cell", F.explode("cells"))
        met = meeting_groups(near, ["length", "cell"], "id", block_rows)
        links = saved(met.groupBy("length", "cell", "lo", "hi").applyInPandas(_compare(min_cosine), "a long, b long, links long"), "vector-links")
    else:
        links = table.sparkSession.createDataFrame([], "a long, b long, links long")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("_links"))
    groups = connected_components(links).withColumnRenamed("node", "id")
    named = (distinct.select("h1", "h2", "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
             .select("h1", "h2", (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    found = rows.select("vec_id", "h1", "h2").join(named, ["h1", "h2"]).drop("h1", "h2")
    return (every.join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
