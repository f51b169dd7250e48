"""The operators applied to whole tables of a data folder, one function (spark, data_dir) -> DataFrame each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import language, lines, mixing, passages, simhash, vectors, whitening
from creditlens.llm.pieces import sampled_pieces as encode_sampled
from creditlens.llm.quality import quality_scores
from creditlens.llm.token_counts import token_counts as count_tokens
from creditlens.llm.toxicity import toxicity_scores
from creditlens.session import work_path
from creditlens.sources.tables import load_table

TOKEN_LIMIT = 4096
GOOD_ENOUGH = 0.3  # least quality score of a document worth keeping


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes: doc_id, size, source_size, target, taken, source, slot."""
    return mixing.mixed_words(load_table(spark, data_dir, "documents"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash group of every document: doc_id, fingerprint, component_id."""
    return simhash.simhash_groups(load_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows a context of 4096 tokens.

    The counts are kept in a new cache, so each run encodes every distinct text.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(load_table(spark, data_dir, "documents"), model, work_path(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones: doc_id, n_words, n_removed, kept_sha256."""
    cut = passages.without_repeated_passages(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest inner products for every vector whose vec_id is divisible by 100: query_id, rank, vec_id, score."""
    return vectors.top_inner_products(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies of every embedding: vec_id, n_links, component_id, kept."""
    return vectors.near_duplicate_vectors(load_table(spark, data_dir, "embeddings"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, for a fair look at the scores: one in five, by its doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _scored(spark: SparkSession, data_dir: str, scores, least: float) -> DataFrame:
    labels = load_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return scores(load_table(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic: doc_id, held_out, score, predicted."""
    return _scored(spark, data_dir, toxicity_scores, 0.5)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good text: doc_id, held_out, score, predicted."""
    return _scored(spark, data_dir, quality_scores, GOOD_ENOUGH)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, which decodes to its text: doc_id, pieces, lossless."""
    return encode_sampled(load_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page: page_id, lang, probability, declared."""
    return language.page_languages(load_table(spark, data_dir, "pages"), load_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines of earlier ones: doc_id, n_lines, n_dropped, kept_sha256."""
    cut = lines.without_repeated_lines(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 main directions of them all: vec_id, component, n, deviation, whitened, explained, identity_error.

    A deviation too large for a long is null.
    """
    rows = whitening.whiten(load_table(spark, data_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
