"""Drop lines that an earlier document already holds, such as menus, notices and licence lines."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from creditlens.session import saved

KEY = ["high", "low"]  # the two halves of a line's 128-bit hash


def _line_keys(least_chars: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each line long enough to count, with the hash of its trimmed, lower-case text."""
        for frame in frames:
            hashes, lines, counts = [], [], []
            for text in frame["text"]:
                found = 0
                for k, line in enumerate(text.encode().lower().split(b"\n")):
                    line = line.strip()
                    if len(line) >= least_chars and (line.isascii() or len(line.decode()) >= least_chars):
                        hashes.append(xxhash.xxh3_128_digest(line))
                        lines.append(k)
                        found += 1
                counts.append(found)
            high, low = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
            yield pd.DataFrame({"high": high, "low": low, "doc_id": np.repeat(frame["doc_id"].to_numpy(), counts),
                                "row_key": np.repeat(frame["row_key"].to_numpy(), counts), "line": np.array(lines, np.int32)})

    return run


def _later_lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of one slice whose key an earlier document of the slice holds, as (row_key, line).

    Rows arrive sorted by key, doc_id and line.  The first key of a slice may have begun in the
    slice before, and its last key may go on in the next.  So the lines of the first key's first
    document come with their key and doc_id, to be decided later, and so does the last key with
    its first document, without a line.
    """
    last = None  # key and first document of the key that the last frame ended with
    opening = None  # the slice's first key
    for frame in frames:
        if not len(frame):
            continue
        high, low, doc = (frame[c].to_numpy() for c in (*KEY, "doc_id"))
        opening = opening or (high[0], low[0])
        starts = np.ones(len(frame), bool)
        starts[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        first = doc[np.maximum.accumulate(np.where(starts, np.arange(len(frame)), 0))]
        if last and last[:2] == (high[0], low[0]):
            first[:np.append(np.flatnonzero(starts[1:]) + 1, len(frame))[0]] = last[2]
        last = (high[-1], low[-1], first[-1])
        unsure = (high == opening[0]) & (low == opening[1]) & (doc == first)
        out = frame[(doc != first) | unsure]
        yield out.assign(**{c: out[c].astype("Int64").where(unsure[out.index]) for c in (*KEY, "doc_id")})
    if last:
        yield pd.DataFrame([(*last, None, None)], columns=[*KEY, "doc_id", "row_key", "line"]).astype("Int64")


@F.pandas_udf(BinaryType())
def _keep_bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    def bitmap(n: int, lines) -> bytes:
        keep = np.ones(n, bool)
        if lines is not None:
            keep[lines] = False
        return zlib.compress(np.packbits(keep, bitorder="little").tobytes())

    return pd.Series([bitmap(n, lines) for n, lines in zip(n_lines, dropped)], dtype=object)


@F.pandas_udf(StringType())
def kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of a text whose bit in ``keep`` is set, joined by line feeds; null counts as empty."""
    def cut(text: str | None, bits: bytes) -> str:
        lines = (text or "").split("\n")
        kept = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), count=len(lines), bitorder="little")
        return (text or "") if kept.all() else "\n".join(line for line, k in zip(lines, kept.tolist()) if k)

    return pd.Series([cut(t, k) for t, k in zip(text, keep)], dtype=object)


def row_key():
    """The key that finds a document's row in ``line_bitmaps``."""
    return F.xxhash64("doc_id", "text")


def line_bitmaps(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """Which lines of each document to keep: doc_id, row_key, n_lines, n_dropped, keep.

    Lines are compared without white space at their ends and with A-Z in lower case.  A line of at
    least ``least_chars`` characters stays only in the document with the smallest doc_id that holds
    it, there as often as it occurs.  ``keep`` has a bit for each line, 1 to keep it, the first
    line in the lowest bit, compressed with zlib; ``kept_lines`` applies it.

    A null or empty text is one empty line.  Documents without a doc_id lose no lines and take none
    from others.  Rows that repeat a doc_id are one document to the rule, each with a bitmap of its
    own; rows that repeat the text too share one.  An empty table gives an empty result.

    The hashes of all lines are range-partitioned together with document and position, so a line
    that is in most documents fills many slices.  Each slice streams past its first occurrences,
    and one or two keys a slice are compared with the neighbouring slices afterwards.
    """
    keyed = docs.select("doc_id", row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "high long, low long, doc_id long, row_key long, line int"
    keys = saved(keyed.where("doc_id IS NOT NULL").mapInPandas(_line_keys(least_chars), schema), "line-keys")
    order = [*KEY, "doc_id", "line", "row_key"]
    later = saved(keys.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_later_lines, schema), "later-lines")

    unsure = later.where("high IS NOT NULL")
    first = unsure.groupBy(*KEY).agg(F.min("doc_id").alias("_first"))
    spanning = unsure.where("line IS NOT NULL").join(first, KEY).where("_first < doc_id").select("row_key", "line")
    dropped = (later.where("high IS NULL").select("row_key", "line").union(spanning)
               .groupBy("row_key").agg(F.collect_set("line").alias("_dropped")))
    rows = keyed.select("doc_id", "row_key", F.size(F.split("text", "\n")).cast("long").alias("n_lines")).dropDuplicates(["row_key"])
    return rows.join(dropped, "row_key", "left").select(
        "doc_id", "row_key", "n_lines", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        _keep_bitmap("n_lines", "_dropped").alias("keep"))


def without_repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``docs`` without the lines that ``line_bitmaps`` drops, with n_lines (before) and n_dropped added."""
    names = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    bitmaps = saved(line_bitmaps(docs, least_chars), "line-bitmaps").select(F.struct("row_key", "n_lines", "n_dropped", "keep").alias("_bitmap"))
    return docs.join(bitmaps, row_key() == F.col("_bitmap.row_key")).select(
        *names, kept_lines("text", "_bitmap.keep").alias("text"), "_bitmap.n_lines", "_bitmap.n_dropped")
