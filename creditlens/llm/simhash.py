"""Near-duplicate documents by SimHash: fingerprints a few bits apart belong to one group."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import connected_components, join_roots, meeting_groups
from creditlens.session import saved

LOW_BITS = 0x5555555555555555  # the lower bit of each 2-bit segment
BLOCK_ROWS = 8192
COPY_COST = 100


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text, as an unsigned integer.

    A-Z are lower-cased.  Each bit is the majority of that bit over the XXH64 hashes (seed 42) of
    all runs of ``shingle_words`` words; a shorter text is one run, and one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[k:k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """``text_fingerprint`` of a column, as a signed long with the same bits."""
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return signed(text)


def _equal_zones(rows: int, bits: int) -> int:
    """How many zones must have equal counts, so that ``rows`` fingerprints take the least work.

    More zones make finer cells, so that comparisons don't grow with the square of the rows, but more
    copies of each row.  A copy costs about as much as ``COPY_COST`` comparisons.
    """
    def work(equal: int) -> float:
        cells = 2.0 ** (1.5 * 32 * equal / (bits + equal))  # the count of a 2-bit segment holds 1.5 bits
        return comb(bits + equal, equal) * (COPY_COST + rows / cells)

    return min(range(2, 7), key=work)


def _masks(bits: int, equal: int) -> list[int]:
    """Bit masks of the grid's cells: every choice of ``equal`` zones out of ``bits`` + ``equal``, as signed longs.

    Two fingerprints that differ in at most ``bits`` bits have at least ``equal`` zones without a difference.
    """
    edges = np.linspace(0, 32, bits + equal + 1).round().astype(int) * 2
    zones = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(zones, equal)]


def _segment_counts(f):
    """Number of ones in each 2-bit segment, side by side in one word."""
    low = np.uint64(LOW_BITS)
    return (f & low) + ((f >> np.uint64(1)) & low)


def _manhattan(a, b):
    """Sum of the differences of two words of segment counts (0 to 2 each)."""
    x, low = a ^ b, np.uint64(LOW_BITS)
    odd, two = x & low, (x >> np.uint64(1)) & low  # 01 and 11: the counts differ by 1; 10: by 2
    return np.bitwise_count(odd) + 2 * np.bitwise_count(two & ~odd)


def _linked(groups: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    """For rows sorted by group: the first row that each row is linked with, over any chain inside its group."""
    root, counts = np.arange(len(prints)), _segment_counts(prints)
    end = np.searchsorted(groups, groups, "right")
    i, step = root.copy(), 0
    while len(i):
        step += 1
        i = i[i + step < end[i]]
        near = i[_manhattan(counts[i], counts[i + step]) <= bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= bits]
        root = join_roots(root, near, near + step)
    return root


def _links(bits: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by group; a group that may go on in the next frame waits for it."""
        held: list[pd.DataFrame] = []
        keys = ["mask", "cell", "lo", "hi"]

        def found() -> pd.DataFrame:
            x = pd.concat(held, ignore_index=True)
            group = (x[keys] != x[keys].shift()).any(axis=1).cumsum().to_numpy()
            prints = x["print"].to_numpy()
            root = _linked(group, prints.view(np.uint64), bits)
            own = root != np.arange(len(root))
            return pd.DataFrame({"a": prints[own], "b": prints[root[own]]})

        for frame in frames:
            if not len(frame):
                continue
            same = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
            if same.all() and held and (held[-1][keys].iloc[-1] == frame[keys].iloc[0]).all():
                held.append(frame)
                continue
            cut = int(same.argmax())
            held.append(frame[:cut])
            yield found()
            held = [frame[cut:]]
        if held:
            yield found()

    return run


def fingerprint_groups(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(node, component) of the distinct ``print`` values that have another within ``max_bits`` bits.

    Each fingerprint becomes the bit counts of its 2-bit segments, which is a point whose
    Manhattan distance to another is never more than the number of differing bits.  Points meet
    in the grid cells in which some zones of their counts agree, see ``_equal_zones``; there the Manhattan distance
    rules pairs out and the differing bits decide.  A cell gives a tree over its linked
    fingerprints, not all pairs, so the links grow with the fingerprints.
    """
    even = F.col("print").bitwiseAND(F.lit(LOW_BITS))
    odd = F.shiftrightunsigned("print", 1).bitwiseAND(F.lit(LOW_BITS))
    counts = even.bitwiseXOR(odd).bitwiseOR(F.shiftleft(even.bitwiseAND(odd), 1))  # even + odd in each segment
    masks = F.explode(F.array(*[F.lit(m) for m in _masks(max_bits, _equal_zones(prints.count(), max_bits))]))
    points = prints.select("print", counts.alias("counts"), masks.alias("mask"))
    cells = points.select("print", "mask", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"))
    keys = ["mask", "cell", "lo", "hi"]
    met = meeting_groups(cells, ["mask", "cell"], "print", BLOCK_ROWS).select(*keys, "print")
    links = met.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_links(max_bits), "a long, b long")
    return connected_components(links)


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and component_id
    is the smallest doc_id reachable over links.  Null and empty texts have fingerprint 0 and are
    linked like any other.  Rows without a doc_id link too but never name a component, which is
    null where no member has a doc_id.  Repeated rows are each returned.
    """
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "fingerprints")
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = fingerprint_groups(distinct.select("print"), max_bits).withColumnRenamed("node", "print")
    named = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = saved(named.groupBy("component").agg(F.min("first").alias("component_id")), "first-of-components")
    ids = named.join(least, "component").select("print", "component_id")
    return prints.join(ids, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of ``simhash_groups``, with the columns of ``docs``: the one with the smallest doc_id.

    Of rows that share that doc_id one stays, and one for each distinct text of rows without a doc_id.
    """
    groups = simhash_groups(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id OR doc_id IS NULL").select(F.col("doc_id").alias("_kept")).distinct()
    text_if_unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
            .withColumn("_text_key", text_if_unnamed).dropDuplicates(["doc_id", "_text_key"]).drop("_text_key"))
