"""Remove passages that an earlier document already holds, word for word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from creditlens.llm.common import word_count
from creditlens.session import saved

SEED_WORDS = 16
RUN_ANCHORS = 64  # most anchors looked up together
STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
STEP_BACK = pow(STEP, -1, 1 << 64)


def _runs(words: list[bytes]):
    """A function (first, n) -> hash of the n words from ``first`` on; both may be arrays."""
    up, back = np.ones((2, len(words) + 1), np.uint64)
    up[1:], back[1:] = STEP, STEP_BACK
    up, back = np.multiply.accumulate(up), np.multiply.accumulate(back)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(each * up[:-1], dtype=np.uint64)))

    def run(first, count):
        x = (upto[first + count] - upto[first]) * back[first]
        return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)

    return run


def _anchors(words: list[bytes], window: int):
    """Winnowed anchors of a text: arrays (anchor, region, first, windows).

    Every window of ``window`` words picks the run of ``SEED_WORDS`` words in it with the least
    hash, so equal windows pick equal anchors, wherever they stand.  ``first`` and ``windows`` are
    the consecutive windows that pick the anchor; region is a hash of all the words they cover.
    """
    run = _runs(words)
    seeds = run(np.arange(len(words) - SEED_WORDS + 1), SEED_WORDS)
    starts = len(words) - window + 1
    picked = np.arange(starts) + np.lib.stride_tricks.sliding_window_view(seeds, window - SEED_WORDS + 1).argmin(axis=1)
    first = np.flatnonzero(np.diff(picked, prepend=-1))
    windows = np.diff(first, append=starts)
    region = run(first, windows + window - 1) + (picked[first] - first).astype(np.uint64)
    return seeds[picked[first]], region, first, windows


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    """One frame of (row_key, doc_id, array, ...) tuples, a row for each place in the arrays."""
    n = [len(r[2]) for r in rows]
    out = {name: np.repeat(np.array([r[k] for r in rows], np.int64), n) for k, name in enumerate(("row_key", "doc_id"))}
    return pd.DataFrame(out | {name: np.concatenate([r[k] for r in rows]).astype(np.uint64).view(np.int64) for k, name in enumerate(names, 2)})


def _all_anchors(window: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            split = ((k, d, t.encode().split()) for k, d, t in zip(frame["row_key"], frame["doc_id"], frame["text"]))
            rows = [(k, d, *_anchors(words, window)) for k, d, words in split if len(words) >= window]
            if rows:
                yield _frame(rows, ["anchor", "region", "first", "windows"])

    return run


def _open_windows(window: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, doc, text, stretches in zip(frame["row_key"], frame["doc_id"], frame["text"], frame["stretches"]):
                at = [(s["anchor"], s["first"], s["windows"]) for s in stretches]
                anchor, first, n = map(np.array, zip(*at))
                start = np.repeat(first - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
                rows.append((key, doc, np.repeat(anchor, n), _runs(text.encode().split())(start, window), start))
            if rows:
                yield _frame(rows, ["anchor", "words", "first"])

    return run


RUN = "array<struct<anchor:long,region:long,first:long,windows:long>>"


def _runs_of_anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of up to ``RUN_ANCHORS`` consecutive repeated anchors of a document, with the least anchor as pivot."""
    for frame in frames:
        rows = []
        for key, doc, found in zip(frame["row_key"], frame["doc_id"], frame["seeds"]):
            found = sorted(((s["first"], s["anchor"], s["region"], s["windows"]) for s in found))
            run: list[tuple] = []
            for seed in [*found, None]:
                if run and (seed is None or len(run) == RUN_ANCHORS or seed[0] != run[-1][0] + run[-1][3]):
                    pivot = min(range(len(run)), key=lambda k: run[k][1])
                    rows.append((key, doc, run[pivot][1], pivot, [dict(zip(("first", "anchor", "region", "windows"), s)) for s in run]))
                    run = []
                run.append(seed)
        yield pd.DataFrame(rows, columns=["row_key", "doc_id", "pivot", "at", "run"])


def _extended(window: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """From the pivot both ways, as far as a run equals that of the first document: one span.  The other anchors follow as they are."""
        for frame in frames:
            rows = []
            for key, doc, at, own, source, source_at, other in zip(*(frame[c] for c in ("row_key", "doc_id", "at", "run", "source", "source_at", "source_run"))):
                lo = hi = at
                if source < doc:
                    mine, theirs = [s["region"] for s in own], [s["region"] for s in other]
                    shift = source_at - at
                    while hi < len(mine) and hi + shift < len(theirs) and mine[hi] == theirs[hi + shift]:
                        hi += 1
                    while hi > at and lo > 0 and lo + shift > 0 and mine[lo - 1] == theirs[lo + shift - 1]:
                        lo -= 1
                if lo < hi:
                    rows.append((key, doc, None, None, own[lo]["first"], own[hi - 1]["first"] + own[hi - 1]["windows"] + window - 1 - own[lo]["first"]))
                rows += [(key, doc, s["anchor"], s["region"], s["first"], s["windows"]) for s in [*own[:lo], *own[hi:]]]
            yield pd.DataFrame(rows, columns=["row_key", "doc_id", "anchor", "region", "first", "length"]).astype("Int64")

    return run


def repeated_spans(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Stretches of words that a document with a smaller doc_id also holds: (row_key, first, until).

    ``docs`` has row_key, doc_id and text, none null.  Documents meet on winnowed anchors; from
    an anchor that several documents share, the match is extended both ways.  Consecutive anchors
    that are shared form a run, which is compared with the run of the first document that has the
    same least anchor; as far as both agree they are one span.  Anchors outside it are looked up
    one by one.  Where the whole surroundings of an anchor are found in an earlier document, they
    are repeated as a whole.  Else the match ends close by, and each window around the anchor is
    looked up by itself, once for each distinct surroundings.  All look-ups ask for the smallest
    doc_id per content, so a passage in very many documents costs a few rows for each and no pairs.
    """
    anchors = saved(docs.mapInPandas(_all_anchors(window_words), "row_key long, doc_id long, anchor long, region long, first long, windows long"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("_least"), F.max("doc_id").alias("_most")).where("_least < _most").select("anchor")
    shared = saved(shared, "repeated-anchors")
    seeds = anchors.join(shared, "anchor").groupBy("row_key", "doc_id").agg(F.collect_set(F.struct("anchor", "region", "first", "windows")).alias("seeds"))
    runs = saved(seeds.mapInPandas(_runs_of_anchors, f"row_key long, doc_id long, pivot long, at int, run {RUN}"), "anchor-runs")
    earliest = runs.groupBy("pivot").agg(F.min(F.struct("doc_id", "at", "run")).alias("_e"))
    earliest = saved(earliest.select("pivot", F.col("_e.doc_id").alias("source"), F.col("_e.at").alias("source_at"), F.col("_e.run").alias("source_run")), "first-runs")
    found = saved(runs.join(earliest, "pivot").mapInPandas(_extended(window_words), "row_key long, doc_id long, anchor long, region long, first long, length long"), "extended-runs")
    extended = found.where("anchor IS NULL").select("row_key", "first", (F.col("first") + F.col("length")).alias("until"))
    seeds = found.where("anchor IS NOT NULL").withColumnRenamed("length", "windows")

    regions = saved(seeds.groupBy("anchor", "region").agg(F.min("doc_id").alias("source")), "regions")
    partial = saved(regions.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("open")), "open-anchors")
    seeds = seeds.join(saved(regions.join(partial, "anchor"), "sources"), ["anchor", "region"])
    whole = seeds.where("source < doc_id").select("row_key", "first", (F.col("first") + F.col("windows") + window_words - 1).alias("until"))

    stretches = seeds.where("source = doc_id AND open").groupBy("row_key").agg(F.collect_set(F.struct("anchor", "first", "windows")).alias("stretches"))
    windows = saved(docs.join(stretches, "row_key")
                    .mapInPandas(_open_windows(window_words), "row_key long, doc_id long, anchor long, words long, first long"), "windows")
    earliest = windows.groupBy("anchor", "words").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("_most")).where("source < _most")
    earliest = saved(earliest.drop("_most"), "earliest-windows")
    single = windows.join(earliest, ["anchor", "words"]).where("source < doc_id").select("row_key", "first", (F.col("first") + window_words).alias("until"))
    return extended.union(whole).union(single)


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the words in ``spans``, the rest one space apart; without spans, texts as they are."""
    def cut(text: str | None, found) -> str | None:
        if found is None:
            return text
        words = text.encode().split()
        change = np.zeros(len(words) + 1, np.int64)
        for s in found:
            change[s["first"]] += 1
            change[s["until"]] -= 1
        return b" ".join(w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered).decode()

    return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)


def without_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """``docs`` without the passages of at least ``window_words`` words that stand in an earlier document.

    A word goes if it lies in a run of ``window_words`` words that also occurs in a document with
    a smaller doc_id.  All is judged on the texts as given, not on what is left of them.  Adds
    n_words (before) and n_removed.  A text that loses nothing stays as it is; another keeps its
    other words, one space apart.  Null and short texts and rows without a doc_id lose nothing
    and take nothing from others.  Rows that repeat a doc_id are judged alike.
    """
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    long_enough = keyed.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("_row_key").alias("row_key"), "doc_id", "text")
    spans = repeated_spans(long_enough, window_words).groupBy(F.col("row_key").alias("_row_key")).agg(F.collect_set(F.struct("first", "until")).alias("_spans"))
    found = keyed.join(spans, "_row_key", "left")
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    cut = found.withColumn("n_words", word_count(F.col("text"))).withColumn("text", without_spans("text", "_spans"))
    return cut.withColumn("n_removed", F.col("n_words") - word_count(F.col("text"))).select(*names, "n_words", "n_removed")
