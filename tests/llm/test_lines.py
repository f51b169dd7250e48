"""Repeated lines against brute force.  All texts are made up."""

import zlib

import pytest
from pyspark.sql import functions as F

from creditlens.llm.lines import line_bitmaps, row_key, without_repeated_lines

SCHEMA = "doc_id long, text string, row_key string, line int, keep string, n_lines string"
TEXTS = [
    "All rights reserved.\nfirst body line here\n\nshort\nALL RIGHTS RESERVED.", "\tall rights reserved. \r\nshort\n\nÉtés déjà là\n", None, "", "\n\n",
    "all rights\x0b\nétés déjà\nÉtés déjà là\nfirst body line here", "first body line here", "short\nshort", "x" * 300_000 + "\nall rights reserved.",
] + ["all rights reserved.\nnumber %d of the series\nall rights reserved." % (k % 7) for k in range(60)]
ROWS = [*enumerate(TEXTS), (1, TEXTS[1]), (1, "another text of one\nfirst body line here"), (None, "all rights reserved.")]


def _key(line):
    key = line.strip(" \t\n\x0b\x0c\r")
    return "".join(c.lower() if c.isascii() else c for c in key)


def _expected():
    first = {}
    for doc, text in ROWS:
        for line in (text or "").split("\n") if doc is not None else ():
            first[_key(line)] = min(doc, first.get(_key(line), doc))
    for doc, text in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(_key(x)) < 10 or first[_key(x)] == doc]
        yield doc, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(d, t, "a", 1, "b", "c") for d, t in ROWS], SCHEMA)


@pytest.mark.parametrize("partitions", [1, 40])
def test_repeated_lines_match_brute_force(spark, docs, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # with 40 slices the commonest line fills several
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _expected()))


def test_bitmaps_have_a_bit_for_each_line(docs):
    found = docs.select("doc_id", row_key().alias("row_key"), "text").dropDuplicates(["row_key"]).join(line_bitmaps(docs).drop("doc_id"), "row_key")
    rows = found.where("doc_id IN (0, 1)").where(~F.col("text").startswith("another")).orderBy("doc_id").collect()
    assert [zlib.decompress(r["keep"]) for r in rows] == [b"\x1f", b"\x1e"]


def test_no_documents(docs):
    assert without_repeated_lines(docs.where("false")).count() == 0
