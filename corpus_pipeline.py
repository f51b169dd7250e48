"""Turn raw documents into a training corpus: filter, deduplicate, mix and encode.

Each stage of ``STAGES`` takes (spark, docs, sf_dir) and returns a DataFrame, which is written and
read again as the next stage's ``docs``.  All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import mixing, passages, simhash
from creditlens.llm.pieces import sampled_pieces
from creditlens.llm.quality import quality_score
from creditlens.llm.queries import GOOD_ENOUGH
from creditlens.session import saved
from creditlens.sources.tables import load_table


def _resized(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars counted again, where a stage changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels table, doesn't reject."""
    score = quality_score(docs, load_table(spark, sf_dir, "labels"))
    return docs.where(score >= GOOD_ENOUGH)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group."""
    return simhash.without_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one holds; emptied ones go."""
    cut = passages.without_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    return _resized(cut.select(*docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the source mix uses them, in the order of its schedule."""
    return _resized(mixing.mixed_documents(docs))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled SentencePiece ids of each document, other ones each time it is used: doc_id, pieces, lossless."""
    return sampled_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), vary_copies=True)


STAGES = [
    ("quality classifier", good_text),
    ("simhash near-dedup", without_near_copies),
    ("substring dedup", without_repeated_passages),
    ("mixing sources", mixed_sources),
    ("sentencepiece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents table of ``sf_dir`` to the encoded corpus."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
