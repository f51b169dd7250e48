"""Count tokens with a cache of counts, so that a text is only encoded the first time it is seen."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import saved

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
WORDS_KEPT = 500_000
STRETCH = re.compile(" *[^ ]+| +$")


class _WordCounts(dict):
    """Token counts of stretches of text, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], list]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        n = self[word] = len(self.encode(word)) if word else 1  # a last space by itself
        return n


def piece_counter(model: bytes) -> Callable[[Iterable[str]], list[int]]:
    """Token counts of whole texts under a SentencePiece model, without begin or end tokens.

    If no piece goes on past a space, the pieces of a text are those of its stretches "spaces,
    then word", and each distinct stretch is encoded once.  The library puts a space in front of
    what it encodes, which stands for the one that is cut off.  Texts with the library's own
    sign for a space, and models whose pieces or normalisation don't allow it, are encoded whole.
    """
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)
    probe = "  ﬁ  Ａ\t é "
    apart = sp.decode(sp.encode(probe)) == probe and not any(re.search("[^▁]▁", sp.id_to_piece(i)) for i in range(sp.get_piece_size()))
    known = _WordCounts(sp.encode)

    def count(text: str) -> int:
        if not apart or "▁" in text:
            return len(sp.encode(text))
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            first, *rest = STRETCH.findall(text)
            return known[first] + sum(known[s[1:]] for s in rest)
        return sum(map(known.__getitem__, text.split(" "))) if text else 0

    return lambda texts: [count(t) for t in texts]


def json_counter(model: bytes) -> Callable[[Iterable[str]], list[int]]:
    """Token counts of whole texts under a ``tokenizers`` file, without added special tokens, truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def _encoded(model: bytes, kind: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = {"model": piece_counter, "json": json_counter}[kind](model)
        for frame in frames:
            yield pd.DataFrame({"digest": frame["digest"], "n_tokens": count(frame["text"])})

    return run


def stored_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """(digest, n_tokens) in the cache for one tokenizer version; a cache that doesn't exist yet is empty."""
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    return rows.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8) and n_tokens of its whole text.

    ``tokenizer_file`` ends in .model (SentencePiece) or .json (tokenizers).  ``cache`` is a
    folder of stored counts by tokenizer digest and text digest.  Texts it lacks are encoded once
    each, however many rows repeat them, and appended to it.  Null texts count as empty ones.
    Repeated rows and rows without a doc_id are each returned.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    distinct = texts.groupBy("digest").agg(F.any_value("text").alias("text"))
    misses = distinct.join(stored_counts(spark, cache, version), "digest", "left_anti")
    counted = misses.mapInPandas(_encoded(model, tokenizer_file.rpartition(".")[2]), "digest binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    sizes = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(saved(stored_counts(spark, cache, version), "counts"), "digest").select("doc_id", "n_bytes", "n_tokens")
